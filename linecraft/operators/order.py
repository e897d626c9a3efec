"""Total orders: global gapless numbering and bounded top-k sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import storage_root


def global_row_number(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number all rows 1..N in ``order`` without gaps; ties get distinct numbers.

    The rows are range-partitioned and sorted by ``order`` plus a per-row
    tie breaker, so equal keys (even one value holding most rows) spread
    over many partitions. The sorted result is checkpointed, which fixes the
    partition boundaries for both later passes: one counts the rows of each
    partition (a table with one row per partition, small by construction)
    and one adds each row's partition offset to its index inside the
    partition. No step sends all rows to one task.
    """
    storage_root(df.sparkSession)
    tie = "_tie"
    sorted_rows = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(
        *order, F.col(tie)).drop(tie)
    fixed = sorted_rows.checkpoint(eager=True)
    counts = (fixed.groupBy(F.spark_partition_id().alias("pid")).count()
              .orderBy("pid").collect())
    starts = {}
    running = 0
    for row in counts:
        starts[row["pid"]] = running
        running += row["count"]
    n_parts = fixed.rdd.getNumPartitions()
    offsets = [starts.get(i, 0) for i in range(n_parts)] or [0]
    pid = F.spark_partition_id()
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    return fixed.withColumn(pos, (offset + index_in_partition + 1).cast("bigint"))


def smallest(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    Spark keeps only ``k`` rows per partition before merging, so no stage
    holds more than ``k`` rows per task after the scan.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
