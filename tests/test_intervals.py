"""Blocks of intervals and points meet exactly where the interval holds the point."""

import pytest
from pyspark.sql import functions as F

from linecraft.operators.intervals import interval_blocks, point_blocks


@pytest.mark.parametrize("levels", [1, 3, 17])
def test_points_meet_the_intervals_that_hold_them(spark, levels):
    bounds = spark.range(23).crossJoin(spark.range(23).withColumnRenamed("id", "last"))
    blocks = bounds.select("*", F.inline(interval_blocks(F.col("id"), F.col("last"), levels)))
    points = spark.range(25).select(F.col("id").alias("p"),
                                    F.inline(point_blocks(F.col("id"), levels)))
    met = blocks.join(points, ["level", "block"]).select("id", "last", "p").collect()
    assert sorted(map(tuple, met)) == [
        (a, b, p) for a in range(23) for b in range(23) for p in range(a, b + 1)]
