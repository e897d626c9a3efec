"""Queries over the file catalog and across all three input sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.text import is_hidden_name
from linecraft.operators.validate import bad_line_rows, late_versions, repeated_rows
from linecraft.session import fresh_folder
from linecraft.sources.catalog import current_files as resolve_current
from linecraft.sources.catalog import live_files
from linecraft.sources.line_tables import line_counts, read_line_bag
from linecraft.sources.tables import LINE_TABLE_OF_SET, load, load_lines

INPUT_SETS = ("corpus", "records", "numbers")


def current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every path that is not removed, hidden names kept:
    ``path, file_id, input_set, file_name, arrived_at, versions``."""
    return resolve_current(load(spark, tables_dir, "text_files"))


def late_files(spark: SparkSession, tables_dir: str, hours: float = 24.0) -> DataFrame:
    """File versions that arrived more than ``hours`` after their last
    modification: ``file_id, path, input_set, delay_hours``."""
    return late_versions(load(spark, tables_dir, "text_files"), hours)


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every live file of every input set: ``path, input_set, lines``
    (0 for files without rows)."""
    catalog = load(spark, tables_dir, "text_files")
    per_set = []
    for input_set in INPUT_SETS:
        files = live_files(catalog, [input_set])
        counts = line_counts(load_lines(spark, tables_dir, input_set), files)
        per_set.append(files.join(counts, "file_id", "left").select(
            "path", "input_set", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
    result = per_set[0]
    for part in per_set[1:]:
        result = result.unionByName(part)
    return result


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the live files of all three input sets, as a bag: ``line``."""
    catalog = load(spark, tables_dir, "text_files")
    parts = [read_line_bag(load_lines(spark, tables_dir, s), live_files(catalog, [s]))
             .select("line") for s in INPUT_SETS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the live records and numbers files tagged with their set:
    ``input_set, line``; repeats kept."""
    catalog = load(spark, tables_dir, "text_files")
    parts = [read_line_bag(load_lines(spark, tables_dir, s), live_files(catalog, [s]))
             .select(F.lit(s).alias("input_set"), "line") for s in ("records", "numbers")]
    return parts[0].unionByName(parts[1])


def _all_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [load(spark, tables_dir, table).select(F.lit(table).alias("source"), "file_id",
                                                   "byte_offset", "line")
             for table in LINE_TABLE_OF_SET.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows delivered more than once: ``source, file_id, byte_offset,
    copies``."""
    return repeated_rows(_all_line_rows(spark, tables_dir))


def quarantine_lines(spark: SparkSession, tables_dir: str,
                     output: str | None = None) -> DataFrame:
    """Set aside line rows that cannot be used: ``source, file_id, byte_offset,
    reason`` ('unknown_file' or 'null_line').

    They are written to the folder ``output``, by default a new one under the
    shared storage root, and read back. An existing folder is refused.
    """
    bad = bad_line_rows(_all_line_rows(spark, tables_dir), load(spark, tables_dir, "text_files"))
    output = output or fresh_folder(spark, "quarantined-lines")
    bad.write.parquet(output)
    return spark.read.schema(bad.schema).parquet(output)


def line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a replaced or removed file gained or lost against the version
    before: ``file_id, path, line, n_before, n_after``.

    Versions are compared as bags of lines. Each version's lines are read and
    counted once; they count as "after" for the version itself and as "before"
    for the one that follows it.
    """
    catalog = load(spark, tables_dir, "text_files").where(~is_hidden_name(F.col("file_name")))
    history = Window.partitionBy("input_set", "path").orderBy("arrived_at", "file_id")
    versions = catalog.select(
        "file_id", "input_set", "path", "file_name", "deleted",
        F.when(F.lag("file_id").over(history).isNotNull(), F.col("file_id")).alias("after_in"),
        F.lead("file_id").over(history).alias("before_in"))
    compared = versions.where(
        ~F.col("deleted") & F.coalesce("after_in", "before_in").isNotNull()).drop("deleted")
    parts = [read_line_bag(load_lines(spark, tables_dir, s),
                           compared.where(F.col("input_set") == F.lit(s))) for s in INPUT_SETS]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = lines.groupBy("after_in", "before_in", "path", "line").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("before_in").alias("file_id"), F.col("n").alias("before"), none.alias("after")),
        F.struct(F.col("after_in").alias("file_id"), none.alias("before"), F.col("n").alias("after")))
    return (counts.select("path", "line", F.inline(sides)).where(F.col("file_id").isNotNull())
            .groupBy("file_id", "path", "line")
            .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
            .where(F.col("n_before") != F.col("n_after")))
