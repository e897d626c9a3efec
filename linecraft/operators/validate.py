"""Validation reports over landed line tables and the file catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(rows: DataFrame, keys=("source", "file_id", "byte_offset")) -> DataFrame:
    """Keys delivered in more than one row, with the number of ``copies``.

    The count is pre-aggregated per task before the shuffle, so a key with
    a huge number of copies costs one row per task.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return counts.where(F.col("copies") > 1)


def bad_line_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct line rows whose file is not in the catalog ('unknown_file')
    or whose line is null ('null_line'): ``source, file_id, byte_offset,
    reason``."""
    known = catalog.select("file_id").distinct().withColumn("_known", F.lit(True))
    keyed = (rows.groupBy("source", "file_id", "byte_offset")
             .agg(F.max(F.col("line").isNull().cast("int")).alias("_null")))
    joined = keyed.join(known, "file_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(F.col("_null") == 1, F.lit("null_line")))
    return (joined.select("source", "file_id", "byte_offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_versions(catalog: DataFrame, hours: float = 24.0) -> DataFrame:
    """Non-removal versions with ``arrived_at`` more than ``hours`` after
    ``modified_at``: ``file_id, path, input_set, delay_hours``."""
    # The stored times are subtracted as they are: a conversion through the
    # session's time zone would shift delays across clock changes.
    gap = F.col("arrived_at") - F.col("modified_at")
    minutes = (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)) * 60
    minutes = minutes + F.extract(F.lit("MINUTE"), gap)
    micros = minutes * F.lit(60_000_000).cast("bigint") + (
        F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")
    delay = micros / F.lit(3_600_000_000.0)
    rows = catalog.where(~F.col("deleted") & F.col("modified_at").isNotNull())
    return (rows.select("file_id", "path", "input_set", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(hours))))
