"""Shortest patches between the versions of each file."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.sequences import common_subsequence
from linecraft.functions.text import is_hidden_name
from linecraft.plans.files import INPUT_SETS
from linecraft.session import fresh_folder
from linecraft.sources.line_tables import read_line_table
from linecraft.sources.tables import load, load_lines

PATCH_SCHEMA = "file_id long, op string, line_no long, line string"


def _kept_lines(lines: pd.DataFrame) -> pd.DataFrame:
    """Lines of one comparison that a shortest patch keeps, given those that both versions hold."""
    old, new = (part.sort_values("line_no") for part in (lines[lines["old"]], lines[~lines["old"]]))
    pairs = common_subsequence(old["digest"].tolist(), new["digest"].tolist())
    return pd.concat([part.iloc[[p[side] for p in pairs]] for side, part in enumerate((old, new))])[
        ["file_id", "old", "line_no"]]


def shortest_patches(lines: DataFrame) -> DataFrame:
    """Patches ``file_id, op, line_no, line`` from ``lines(file_id, old, line_no, from_end, line)``.

    ``old`` tells the older version's lines from the newer one's, ``line_no``
    counts from 1 and ``from_end`` from the last line on. A patch deletes older
    lines and inserts newer ones, each by its number in its own version, and is
    as short as any. Lines are compared byte for byte.

    Equal beginnings and ends are set aside by comparing lines of equal number,
    and so are lines that only one version holds. What is left of a comparison,
    digests of moved and repeated lines, goes to one task, so a patch of a huge
    file costs as much as was changed.
    """
    marked = lines.withColumn("digest", F.md5("line"))
    light = marked.drop("line")

    def equal_lines(place: str) -> DataFrame:
        """How many lines are equal before the first difference, counting by ``place``."""
        met = light.groupBy("file_id", place).agg(
            F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        differs = (F.col("n") < 2) | (F.col("low") != F.col("high"))
        return met.groupBy("file_id").agg(F.coalesce(
            F.min(F.when(differs, F.col(place))) - 1, F.max(place)).alias(f"same_{place}"))

    # An end may not reach into the beginning: of "a" and "a a", one line is kept.
    sizes = light.groupBy("file_id").agg(
        F.coalesce(F.max(F.when(F.col("old"), F.col("line_no"))), F.lit(0)).alias("n_old"),
        F.coalesce(F.max(F.when(~F.col("old"), F.col("line_no"))), F.lit(0)).alias("n_new"))
    frame = sizes.join(equal_lines("line_no"), "file_id").join(equal_lines("from_end"), "file_id")
    frame = frame.select("file_id", F.col("same_line_no").alias("head"), F.least(
        "same_from_end", F.least("n_old", "n_new") - F.col("same_line_no")).alias("tail"))
    changed = marked.join(frame, "file_id").where(
        (F.col("line_no") > F.col("head")) & (F.col("from_end") > F.col("tail"))).drop("head", "tail")

    shared = changed.groupBy("file_id", "digest").agg(
        F.count_if("old").alias("before"), F.count_if(~F.col("old")).alias("after")).where(
            "before > 0 and after > 0").select("file_id", "digest")
    kept = changed.select("file_id", "old", "line_no", "digest").join(
        shared, ["file_id", "digest"], "left_semi").groupBy("file_id").applyInPandas(
            _kept_lines, "file_id long, old boolean, line_no long")
    return changed.join(kept, ["file_id", "old", "line_no"], "left_anti").select(
        "file_id", F.when(F.col("old"), "delete").otherwise("insert").alias("op"), "line_no", "line")


def version_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All comparisons of neighbouring file versions, and the lines of both sides.

    Comparisons are ``file_id, path`` of the newer version; a path's first
    version has none. Removals count as versions without lines. Lines are as
    ``shortest_patches`` takes them.
    """
    catalog = load(spark, tables_dir, "text_files").where(~is_hidden_name(F.col("file_name")))
    history = Window.partitionBy("input_set", "path").orderBy("arrived_at", "file_id")
    versions = catalog.select(
        "file_id", "input_set", "path", "file_name", "deleted",
        F.lag("file_id").over(history).isNotNull().alias("compared"),
        F.lead("file_id").over(history).alias("next_id"))
    read = versions.where(~F.col("deleted") & (F.col("compared") | F.col("next_id").isNotNull()))
    lines = None
    for input_set in INPUT_SETS:
        part = read_line_table(load_lines(spark, tables_dir, input_set),
                               read.where(F.col("input_set") == input_set).drop(
                                   "deleted", "compared", "next_id"))
        part = part.select("file_id", "line_no", "file_lines", "line")
        lines = part if lines is None else lines.unionByName(part)
    sides = F.array(F.struct(F.when(F.col("compared"), F.col("file_id")).alias("newer"),
                             F.lit(False).alias("old")),
                    F.struct(F.col("next_id").alias("newer"), F.lit(True).alias("old")))
    placed = lines.join(read.select("file_id", F.inline(sides)), "file_id").where("newer is not null")
    return versions.where("compared").select("file_id", "path"), placed.select(
        F.col("newer").alias("file_id"), "old", "line_no",
        (F.col("file_lines") - F.col("line_no") + 1).alias("from_end"), "line")


def file_patches(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the patch of every file version against the one before, and report its size:
    ``file_id, path, n_kept, n_deleted, n_inserted``.

    The patches (see ``shortest_patches``) go to the folder ``output``, by
    default a new one under the shared storage root; an existing one is refused.
    """
    compared, lines = version_lines(spark, tables_dir)
    output = output or fresh_folder(spark, "file-patches")
    shortest_patches(lines).write.parquet(output)
    sizes = spark.read.schema(PATCH_SCHEMA).parquet(output).groupBy("file_id").agg(
        F.count_if(F.col("op") == "delete").alias("n_deleted"),
        F.count_if(F.col("op") == "insert").alias("n_inserted"))
    older = lines.where("old").groupBy("file_id").agg(F.count("*").alias("n_old"))
    n_old, n_deleted, n_inserted = (F.coalesce(c, F.lit(0)) for c in (
        "n_old", "n_deleted", "n_inserted"))
    return compared.join(sizes, "file_id", "left").join(older, "file_id", "left").select(
        "file_id", "path", (n_old - n_deleted).alias("n_kept"), n_deleted.alias("n_deleted"),
        n_inserted.alias("n_inserted"))
