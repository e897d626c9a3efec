"""Joins of points with the intervals that hold them, without a range join.

Whole numbers (such as days) are covered by aligned blocks of 1, 2, 4, ...
numbers. An interval is the union of at most two blocks of each size, and a
point lies in exactly one block of each size, so the two meet in equal blocks,
and what intervals contribute can be summed up for each block beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks of 2 ** 0 to 2 ** 16 numbers: days for some 180 years.
LEVELS = 17


def interval_blocks(first: Column, last: Column, levels: int = LEVELS) -> Column:
    """The blocks ``struct(level, block)`` that make up ``first..last``, both included.

    Empty for an empty interval. Bounds must not be negative; blocks of the
    largest size may repeat as often as needed.
    """
    def inside(size: int, block: Column) -> Column:
        return (block * size >= first) & ((block + 1) * size <= last + 1)

    found = []
    for level in range(levels):
        size = 1 << level
        low, high = F.ceil(first / size), F.floor((last + 1) / size) - 1
        if level == levels - 1:
            blocks = F.when(low <= high, F.sequence(low, high)).otherwise(F.array_repeat(low, 0))
        else:
            blocks = F.filter(F.array_distinct(F.array(low, high)), lambda b: inside(size, b) & ~inside(
                2 * size, F.floor(b / 2)))
        found.append(F.transform(blocks, lambda b: F.struct(
            F.lit(level).alias("level"), b.cast("long").alias("block"))))
    return F.flatten(F.array(*found))


def point_blocks(point: Column, levels: int = LEVELS) -> Column:
    """The blocks ``struct(level, block)`` that hold ``point``, one of each size."""
    return F.array(*[F.struct(F.lit(level).alias("level"),
                              F.shiftright(point.cast("long"), level).alias("block"))
                     for level in range(levels)])
