"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.session import MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; counting stops beyond."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger side is returned unmarked, so the join shuffles both sides (and
    adaptive execution may still split skewed partitions).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
