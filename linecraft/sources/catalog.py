"""The file catalog: which file versions exist, and which are live.

A catalog row describes one version of a file seen in an input folder:
``file_id, input_set, path, file_name, modified_at, arrived_at, deleted``.
A path may have several versions and removal notices; the current version
of a path is its row with the latest ``arrived_at`` (ties: larger
``file_id``). A path is live when its current row is not a removal; hidden
names (starting with '_' or '.') are skipped by folder readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import is_hidden_name


def current_files(catalog: DataFrame) -> DataFrame:
    """Current version of every path whose current row is not a removal.

    Returns ``path, file_id, input_set, file_name, arrived_at, versions``;
    ``versions`` counts all rows of the path, removals included. One
    aggregation with map-side combining: no window over a path.
    """
    latest = F.max_by(F.struct("file_id", "input_set", "file_name", "arrived_at", "deleted"),
                      F.struct("arrived_at", "file_id"))
    per_path = catalog.groupBy("path").agg(latest.alias("cur"), F.count(F.lit(1)).alias("versions"))
    return (per_path.where(~F.col("cur.deleted"))
            .select("path", "cur.file_id", "cur.input_set", "cur.file_name", "cur.arrived_at",
                    F.col("versions").cast("bigint").alias("versions")))


def under_folders(path_col: str, folders: Sequence[str] | None):
    """Predicate: the path lies inside one of ``folders`` (all paths if None)."""
    if not folders:
        return F.lit(True)
    cond = F.lit(False)
    for folder in folders:
        cond = cond | F.col(path_col).startswith(folder.rstrip("/") + "/")
    return cond


def live_files(catalog: DataFrame, input_sets: Sequence[str] | None = None,
               folders: Sequence[str] | None = None) -> DataFrame:
    """Live, visible file versions: ``file_id, input_set, path, file_name``.

    Per path the current version is resolved among the rows of the chosen
    input sets; removed paths and hidden names are dropped. ``folders``
    limits the result to paths below the given input folders.
    """
    rows = catalog
    if input_sets:
        rows = rows.where(F.col("input_set").isin(list(input_sets)))
    rows = rows.where(under_folders("path", folders))
    current = current_files(rows)
    return (current.where(~is_hidden_name(F.col("file_name")))
            .select("file_id", "input_set", "path", "file_name"))


def visible_versions(catalog: DataFrame, input_sets: Sequence[str] | None = None) -> DataFrame:
    """Every non-hidden, non-removal file version, superseded ones included."""
    rows = catalog.where(~F.col("deleted") & ~is_hidden_name(F.col("file_name")))
    if input_sets:
        rows = rows.where(F.col("input_set").isin(list(input_sets)))
    return rows.select("file_id", "input_set", "path", "file_name", "arrived_at")
