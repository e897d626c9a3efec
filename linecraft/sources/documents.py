"""Tables that store one whole document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import text_lines


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores if its scan has fewer
    partitions than cores (a table stored as one row group is read by one
    task); a larger input keeps its scan partitions and is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def split_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lines_out: str | None = None) -> DataFrame:
    """One row per line of each stored text: ``id_col, line_no, line``.

    Texts split at every CRLF, lone CR or LF; empty pieces are lines, also a
    trailing one after a final break. An empty text is one empty line; a
    null text has no lines. Other columns of ``docs`` are kept; with
    ``lines_out`` the number of lines of each text is added too.
    """
    others = [c for c in docs.columns if c != text_col]
    # A non-null text splits into at least one piece, so after dropping null
    # texts the outer explode yields the same rows; unlike the inner one it
    # gets no inferred pre-filter that would split every text twice.
    split_docs = docs.where(F.col(text_col).isNotNull()).select(
        *others, text_lines(F.col(text_col)).alias("_pieces"))
    extra = [F.size("_pieces").cast("bigint").alias(lines_out)] if lines_out else []
    exploded = split_docs.select(*others, *extra,
                                 F.posexplode_outer("_pieces").alias("_i", "line"))
    return exploded.select(*others, *([lines_out] if lines_out else []),
                           (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
