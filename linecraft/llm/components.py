"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of ``links(a, b)``.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. Trees
    flatten in about log(size) rounds. Minima are pre-aggregated, so a node
    with very many links is no burden, and each round is written to shared
    storage.
    """
    edges = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _tie(both, F.col("v") > F.col("u"))
        edges = stored(_tie(edges, F.lit(True)), "links")
        now = edges.agg(F.count("*"), F.sum(F.crc32(F.concat_ws(",", "u", "v")))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _tie(edges: DataFrame, which) -> DataFrame:
    """Link u's chosen neighbours, and u, to the smallest of u and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    tied = edges.filter(which).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.union(lowest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
