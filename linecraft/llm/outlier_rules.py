"""Reject documents whose text statistics are outliers for their language and source.

Every text is described by counts of its words, symbols and repeats. Texts
that are too short or too repetitive fail at once. For the others, the counts
are transformed to about even spreads, and each group of a language and a
source gets a robust mean and covariance: the minimum-covariance-determinant
estimate, found by concentration steps. Each step keeps the COVERAGE share of
the group nearest to the last estimate and estimates anew from these rows.
Texts whose squared Mahalanobis distance exceeds CUTOFF are rejected.

A group of few texts has no estimate of its own that would hold. Its texts are
judged by the estimate of their language, or of all texts where the language
has few too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_documents, stored, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["x0", "x1", "x2", "x3", "x4"]
# Spread that each feature has at least, so that a value that most texts share
# does not make every other one an outlier.
LEAST_SPREAD = np.array([0.5, 0.05, 0.1, 0.12, 0.12])
COVERAGE, STEPS = 0.75, 4
# A covariance of the inner 75% of five normal variables is too small by this factor.
CONSISTENCY = 1.41
# Groups with fewer rows than this are judged by the next wider estimate.
MIN_GROUP = 30
CUTOFF = 40.0


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The five counts of a text, in the order of COUNTS; all 0 for null."""
    raw = text_bytes(text)
    words = raw.split()
    n = len(words)
    repeated = 0
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) < len(runs):
        times = Counter(runs)
        inside = np.zeros(n, bool)
        again = np.fromiter((times[r] > 1 for r in runs), bool, len(runs))
        for i in range(3):
            inside[i:i + len(runs)] |= again
        repeated = int(inside.sum())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    # A code point has one byte that is no continuation byte (0x80 to 0xBF).
    chars = len(text or "") - (len(raw) - sum(map(len, words)))
    return (n, chars, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t) for t in batch.column("text").to_pylist()],
                          np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), batch.column("source"),
             *[pa.array(c) for c in counts.T]], names=["doc_id", "lang", "source", *COUNTS])


def with_features(counted: DataFrame) -> DataFrame:
    """Add the base verdict and the transformed statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumns({
        "x0": F.log1p("n_words"),
        "x1": F.log1p(F.col("word_chars") / words),
        "x2": F.sqrt(F.col("n_symbols") / words),
        "x3": F.sqrt(F.col("n_dup_lines") / words),
        "x4": F.sqrt(F.col("n_repeat_words") / words)})


def _precisions(moments: pd.Series) -> pd.Series:
    """Row by row the inverse of a covariance given as its upper triangle."""
    p = len(FEATURES)
    out = []
    for upper in moments:
        covariance = np.zeros((p, p))
        covariance[np.triu_indices(p)] = np.asarray(upper, float)
        covariance = (covariance + np.triu(covariance, 1).T) * CONSISTENCY
        out.append(np.linalg.inv(covariance + np.diag(LEAST_SPREAD ** 2)).ravel())
    return pd.Series(out)


def _distance():
    """Squared Mahalanobis distance of x0 to x4 from ``center`` under ``precision``."""
    p = len(FEATURES)
    away = [F.col(x) - F.col("center")[i] for i, x in enumerate(FEATURES)]
    total = F.lit(0.0)
    for i in range(p):
        for j in range(p):
            total = total + away[i] * away[j] * F.col("precision")[i * p + j]
    return total


def _pools() -> list:
    """The keys of a row's group, of its language, and of all rows."""
    none = F.lit(None).cast("string")
    return [F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))
            for level, (lang, source) in enumerate(
                [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)])]


def _estimate(rows: DataFrame) -> DataFrame:
    """Per pool the mean and the inverse covariance of its rows, and their number."""
    p = len(FEATURES)
    upper = [F.covar_pop(FEATURES[i], FEATURES[j]) for i in range(p) for j in range(i, p)]
    found = rows.groupBy("pool").agg(
        F.array(*[F.avg(x) for x in FEATURES]).alias("center"),
        F.array(*upper).alias("upper"), F.count("*").alias("rows"))
    return stored(found.select("pool", "center", "rows", F.pandas_udf(
        _precisions, "array<double>")("upper").alias("precision")), "group-estimates")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Robust center and precision per language and source, per language, and of all rows.

    Starts from the medians with the least spreads, then concentrates. All
    rows take part in every step; only one row per pool is ever gathered.
    """
    rows = rows.select(F.explode(F.array(*_pools())).alias("pool"), *FEATURES)
    groups = rows.groupBy("pool").agg(
        F.array(*[F.percentile_approx(x, 0.5, 1000) for x in FEATURES]).alias("center"))
    start = [float(v) for v in np.diag(1 / LEAST_SPREAD ** 2).ravel()]
    groups = stored(groups.withColumn("precision", F.array(*map(F.lit, start))), "group-estimates")
    for _ in range(STEPS):
        measured = rows.join(groups, "pool").withColumn("distance", _distance())
        reach = stored(measured.groupBy("pool").agg(
            F.percentile_approx("distance", COVERAGE, 1000).alias("reach")), "group-reach")
        near = measured.select("pool", *FEATURES, "distance").join(reach, "pool").filter(
            "distance <= reach")
        groups = _estimate(near)
    return groups


def _with_estimate(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add center and precision of the narrowest pool of each row that has enough rows."""
    enough = (F.col("rows") >= MIN_GROUP * COVERAGE) | (F.col("pool.level") == 2)
    groups = groups.filter(enough).select("pool", F.struct("center", "precision").alias("found"))
    for level, pool in enumerate(_pools()):
        own = groups.filter(F.col("pool.level") == level).withColumnsRenamed(
            {"pool": f"pool{level}", "found": f"found{level}"})
        rows = rows.join(own, pool == F.col(f"pool{level}"), "left")
    found = F.coalesce("found0", "found1", "found2")
    return rows.withColumns({"center": found["center"], "precision": found["precision"]})


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, distance and kept for every document.

    Null texts count as empty and fail. Null languages and sources form groups
    of their own.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    texts = docs.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    rows = stored(with_features(texts.mapInArrow(_counted, schema)), "text-statistics")
    groups = robust_estimates(rows.filter("not base_failed"))
    # Without any estimate, no text has passed the base rule.
    out = _with_estimate(rows, groups).withColumn(
        "distance", F.coalesce(_distance(), F.lit(0.0)))
    return out.select("doc_id", *COUNTS, "base_failed", "distance",
                      (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents."""
    return judged(read_documents(spark, tables_dir))
