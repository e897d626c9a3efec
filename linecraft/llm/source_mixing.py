"""Mix documents of many sources to target weights.

Sizes are words. Sources in code-point order, null last, weigh 1, 2, 3,
repeating, and share the size of the whole corpus. No source is repeated more
than ``MAX_REPEATS`` times; what a capped source leaves is shared among the
others by weight until none is above its cap. A document is taken
floor(rate) times, plus once more with the rate's fraction as probability,
drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import WORD, read_documents, stored, whole_row

MAX_REPEATS = 3
SEED = 20_117


def source_targets(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target (in words).

    A source that takes λ words per unit of weight is capped once λ times its
    weight passes its cap. With the sources in order of cap over weight, the
    λ left to each source and those after it rises over the capped ones and
    falls after them, so the final λ is the largest. These windows see one
    row per source.
    """
    sizes = docs.groupBy("source").agg(F.sum(_size()).alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes
            .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("share", F.col("left") / F.sum("weight").over(rest))
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("share") * F.col("weight")).alias("target")))


def _size():
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def with_copies(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Each document once, in a struct ``doc``, with its size and its number of copies.

    Columns: doc (all input columns), size, source_size, target, copies.
    Null and empty texts have size 0; a source without words has target 0 and
    none of its documents is taken. Identical rows draw alike.
    """
    targets = stored(source_targets(docs, max_repeats), "mix-targets")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    draw = draw.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    rows = docs.select(whole_row(docs).alias("doc"),
                       F.col("source").alias("key"), _size().alias("size"), draw.alias("draw"))
    rate = F.when(F.col("source_size") > 0,
                  F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))
                  ).otherwise(0.0)
    whole = F.floor(rate)
    return (rows.join(targets, rows["key"].eqNullSafe(targets["source"]))
            .select("doc", "size", "source_size", "target",
                    (whole + (F.col("draw") < rate - whole).cast("long")).alias("copies")))


def mix_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the input's columns, each document as often as taken."""
    return (with_copies(docs, max_repeats, seed)
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("doc.*"))


def mixed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document, in words."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
