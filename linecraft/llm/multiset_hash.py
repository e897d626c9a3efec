"""Order-independent document fingerprints that can be updated in place.

A text is cut into paragraphs, long ones further at sentence ends. Each
paragraph is hashed to a wide vector, and a fingerprint is the sum of its
paragraphs' vectors modulo powers of two: reordering paragraphs changes
nothing, and adding or subtracting a paragraph's vector inserts or deletes
it. Twenty lanes hold three 20-bit counters each, one for every one of 60
hash bits; read as sums of +1 and -1 they estimate how much two texts share.
Three more lanes sum 60-bit hashes and decide equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import rank_id, read_documents, whole_row

PARAGRAPH_END = r"\n+|(?<=[.!?;:,])\s+"
COUNTER_BITS = 20
COUNTERS = sum(1 << (COUNTER_BITS * i) for i in range(3))
MODULUS_MASK = (1 << 60) - 1
# Bits of one paragraph hash that feed the counters, and the equality sums.
BIT_LANES, SUM_LANES = 20, 3


def _paragraph_hashes(text: Column) -> Column:
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.transform(parts, lambda p: F.xxhash64(p))


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(MODULUS_MASK))


def _lanes(hashes: Column) -> Column:
    """The summed vector of paragraphs given by their hashes."""
    def total(part):
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: _add(a, part(h)))

    def bits(j):
        return lambda h: F.shiftrightunsigned(h, j).bitwiseAND(F.lit(COUNTERS))

    def rehashed(seed):
        return lambda h: F.xxhash64(F.lit(seed), h).bitwiseAND(F.lit(MODULUS_MASK))

    return F.array(*[total(bits(j)) for j in range(BIT_LANES)],
                   *[total(rehashed(seed)) for seed in range(SUM_LANES)],
                   F.size(hashes).cast("long"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, the fingerprint vector of column ``text``.

    Null counts as empty; an empty text has the zero vector. The last element
    is the number of paragraphs.
    """
    hashes = f"_{name}_hashes"
    return (df.withColumn(hashes, _paragraph_hashes(F.col(text)))
            .withColumn(name, _lanes(F.col(hashes))).drop(hashes))


def insert(fingerprint: Column, other: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(fingerprint, other, _add)


def delete(fingerprint: Column, other: Column) -> Column:
    """The fingerprint without the paragraphs of ``other``, which it must hold."""
    return F.zip_with(fingerprint, other,
                      lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 15, "0")), "")


def _signed(fingerprint: Column) -> Column:
    """The 60 counters as sums of +1 and -1."""
    count = F.element_at(fingerprint, -1)
    top = F.lit((1 << COUNTER_BITS) - 1)
    return F.flatten(F.transform(F.slice(fingerprint, 1, BIT_LANES), lambda v: F.array(*[
        (F.shiftrightunsigned(v, COUNTER_BITS * i).bitwiseAND(top) * 2 - count).cast("double")
        for i in range(3)])))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else the cosine of the counters, at least 0."""
    zero = F.lit(0.0)

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), zero, lambda s, v: s + v)

    x, y = _signed(a), _signed(b)
    norms = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(norms > 0, dot(x, y) / norms).otherwise(zero)
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(cosine, zero), F.lit(1.0)))


def with_next(docs: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Add ``next_<name>`` of the following row in ``order``; the last row gets the first's.

    Rows are dealt to blocks that begin at quantiles of the order key. The
    first row of each block is also sent to the block before it, so every row
    finds its successor inside its own block, and no task sees more than a
    block. Only the block bounds pass through the driver. ``order`` must not
    hold nulls; ties are ordered by the carried values.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / blocks for i in range(1, blocks)]
    found = docs.agg(F.min(order).alias("low"),
                     F.percentile_approx(order, quantiles, 20 * blocks).alias("cuts")).first()
    bounds = sorted({found["low"], *(found["cuts"] or [])} - {None}) or [0]
    step = max(1, int(len(bounds) ** 0.5))
    key = F.col(order)

    def literal(values):
        return F.array(*[F.lit(v).cast("long") for v in values])

    row = whole_row(docs)
    coarse = F.size(F.filter(literal(bounds[::step]), lambda b: b <= key)) - 1
    fine = F.size(F.filter(F.slice(literal(bounds), F.col("coarse") * step + 1, F.lit(step)),
                           lambda b: b <= F.col(f"row.`{order}`"))) - 1
    before = F.when(F.col("own") == 0, len(bounds) - 1).otherwise(F.col("own") - 1)
    begins = F.element_at(literal(bounds), F.col("own") + 1) == F.col(f"row.`{order}`")
    places = F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("ghost")),
                     F.struct(before.alias("block"), F.lit(True).alias("ghost")))
    rows = (docs.select(row.alias("row"), coarse.alias("coarse"))
            .select("row", (F.col("coarse") * step + fine).alias("own"))
            .select("row", F.inline(F.when(begins, places).otherwise(F.slice(places, 1, 1)))))
    # One window gives all following values, so rows are shuffled and sorted once.
    values = [F.col(f"row.`{name}`") for name in carried]
    follow = Window.partitionBy("block").orderBy("ghost", F.col(f"row.`{order}`"), *values)
    following = F.lead(F.struct(*values)).over(follow)
    rows = rows.select("row", "ghost", following.alias("following")).where(~F.col("ghost"))
    return rows.select("row.*", *[F.col("following").getField(name).alias(f"next_{name}")
                                  for name in carried])


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edited text replaces the last half of the code points by as many from
    the start of the next document.
    """
    docs = read_documents(spark, tables_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        rank_id(F.col("doc_id"), F.col("text")).alias("rank"))
    rows = with_next(with_fingerprint(docs, "text", "vector"), "rank", ["text", "vector"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (rows.withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                F.substring("next_text", F.lit(1), half)))
            .select("doc_id", "n_chars", "vector", "next_vector", "edited"))
    rows = with_fingerprint(rows, "edited", "edited_vector")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
