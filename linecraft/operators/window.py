"""Window operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
The operators here split each group into blocks of bounded size, work per
block, and stitch blocks together with a small table of block offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: Sequence[str], order: str | Sequence[Column], value: str,
                out: str, exclusive: bool = False, total_out: str | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``,
    with one window per key. Use it where a key is bounded in size (one
    stored document, one block of a file); ``blocked_running_sum`` splits
    keys that are not."""
    order = [order] if isinstance(order, str) else list(order)
    part = Window.partitionBy(*keys)
    total = F.sum(value).over(part.orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow))
    if exclusive:
        total = total - F.col(value)
    result = df.withColumn(out, total.cast("bigint"))
    if total_out:
        result = result.withColumn(total_out, F.sum(value).over(part).cast("bigint"))
    return result


def block_offsets(df: DataFrame, keys: Sequence[str], block: str, value: str) -> DataFrame:
    """Per ``keys`` and ``block``: ``_off``, the sum of ``value`` in the key's earlier
    blocks, and ``_tot``, its sum in all blocks."""
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("_bt"))
    key_part = Window.partitionBy(*keys)
    before = key_part.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, block, F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
                         F.sum("_bt").over(key_part).alias("_tot"))


def blocked_running_sum(df: DataFrame, keys: Sequence[str], order: str | Sequence[Column],
                        value: str, block: Column, out: str, exclusive: bool = False,
                        single_block: Column | None = None,
                        total_out: str | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``.

    ``block`` must never decrease as ``order`` grows within a key (for
    example ``order`` divided by a block width); it bounds the rows one
    window task holds. Each (keys, block) gets an in-block running sum, and
    the sum of all earlier blocks of its key is added from a table with one
    row per block. With ``exclusive`` the row's own value is left out.
    ``order`` (a column name or a list of sort columns) must be unique
    within a key.

    ``single_block`` may flag rows whose key is known to lie in one block
    (it must be a property of the key); those rows need no offset, so only
    the other keys feed the offset table, which then stays small and is
    joined without moving the large side. ``total_out`` adds each key's
    grand total of ``value``.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    if single_block is not None:
        # Every row of a single-block key goes to block 0; this also keeps the
        # flag in both branches of the plan, so they share one shuffle.
        block = F.when(single_block, F.lit(0)).otherwise(block)
    blocked = df.withColumn("_blk", block)
    block_part = Window.partitionBy(*keys, "_blk")
    in_block = block_part.orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                     Window.currentRow)
    summed = blocked.withColumn("_in", F.sum(value).over(in_block))
    if total_out:
        summed = summed.withColumn("_bsum", F.sum(value).over(block_part))
    spanning = blocked if single_block is None else blocked.where(~single_block)
    offsets = block_offsets(spanning, keys, "_blk", value)
    how = "inner" if single_block is None else "left"
    result = summed.join(offsets, on=[*keys, "_blk"], how=how)
    total = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_in")
    if exclusive:
        total = total - F.col(value)
    result = result.withColumn(out, total.cast("bigint"))
    if total_out:
        result = result.withColumn(total_out,
                                   F.coalesce(F.col("_tot"), F.col("_bsum")).cast("bigint"))
    return result.drop("_blk", "_in", "_off", "_tot", "_bt", "_bsum")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    pos: str = "pos", spread_by: str | None = None, spread: int = 16) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``pos``.

    With ``spread_by``, each group is first cut into ``spread`` slices by a
    hash of that column and the top ``k`` of every slice is kept; the final
    ranking then sees at most ``spread * k`` rows per group, so one large
    group is ranked by many tasks. This is exact: the top ``k`` of a group
    are among the top ``k`` of their slices. ``order`` must be a total order
    within a group for positions to be unique.
    """
    group = list(group)
    rows = df
    if spread_by is not None:
        rows = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(spread)))
        by_slice = Window.partitionBy(*group, "_slice").orderBy(*order)
        rows = (rows.withColumn("_r", F.row_number().over(by_slice))
                .where(F.col("_r") <= k).drop("_r", "_slice"))
    by_group = Window.partitionBy(*group).orderBy(*order)
    return (rows.withColumn(pos, F.row_number().over(by_group).cast("bigint"))
            .where(F.col(pos) <= k))
