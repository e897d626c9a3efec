"""Approximate search for the vectors of largest inner product.

Vectors are kept in posting lists, one for each centroid. Centroids come from a
sample that is halved again and again, so lists hold about equally many vectors.
A vector near the boundary of lists goes to several of them. A query visits the
lists whose centroids are nearly as near as the nearest one; nearness to
centroids is found by walking a graph of neighbouring centroids that every task
holds in memory.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import stored
from linecraft.session import table_path

# Vectors for each list; the most values of the sample, and of all centroids.
LIST_SIZE, SAMPLE_VALUES, CENTROID_VALUES = 128, 8_000_000, 2_000_000
# The most vectors of a list that one task compares; longer lists are cut in blocks.
BLOCK_SIZE = 20_000
NEIGHBOURS, ENTRIES, BATCH = 24, 64, 2048
# A vector is copied to lists up to this many times as far as its nearest, at most COPIES.
BOUNDARY_RATIO, COPIES = 1.1, 2
# A query visits lists up to this many times as far as the nearest, at most LISTS.
SEARCH_RATIO, LISTS = 1.2, 128


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` parts of the sample, equally large up to rounding."""
    draw, means, work = np.random.default_rng(7), [], [(sample, count)]
    while work:
        part, count = work.pop()
        if count == 1:
            means.append(part.mean(axis=0))
            continue
        a, b = part[draw.choice(len(part), 2, replace=False)]
        for _ in range(4):
            side = part @ (a - b) > (a - b) @ (a + b) / 2
            if side.all() or not side.any():
                break
            a, b = part[side].mean(axis=0), part[~side].mean(axis=0)
        cut = len(part) * (count // 2) // count
        order = np.argpartition(part @ (a - b), cut)
        work += [(part[order[:cut]], count // 2), (part[order[cut:]], count - count // 2)]
    return np.array(means, dtype=np.float32)


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own ``points``, or to all."""
    product = (queries @ points.T if points.ndim == 2
               else np.einsum("qd,qnd->qn", queries, points))
    return ((queries ** 2).sum(1)[:, None] + (points ** 2).sum(-1) - 2 * product).clip(0)


@dataclass
class CentroidGraph:
    """Centroids and, for each, the numbers of its nearest ones and a few far ones."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def of(cls, centroids: np.ndarray, longest: float) -> CentroidGraph:
        near = min(NEIGHBOURS, len(centroids))
        far = np.random.default_rng(8).integers(0, len(centroids), (len(centroids), 4))
        links = [np.argpartition(_distances(centroids[i:i + BATCH], centroids), near - 1)[:, :near]
                 for i in range(0, len(centroids), BATCH)]
        return cls(centroids, np.hstack([np.concatenate(links), far]), longest)

    def lifted(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors with the component that makes them equally long; none for queries."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(
            (self.longest - (vectors ** 2).sum(1)).clip(0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32)

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the nearest centroids found, nearest first.

        All points walk at once: each step follows the links of the nearest
        centroid that a point has not left yet, until its best ones are all done.
        """
        total, rows = len(self.centroids), np.arange(len(points))[:, None]
        width = min(total, count + 16)
        entries = np.linspace(0, total - 1, min(total, max(ENTRIES, width))).astype(int)
        known = _distances(points, self.centroids[entries])
        first = np.argsort(known, axis=1)[:, :width]
        found, far = entries[first], np.take_along_axis(known, first, 1)
        done = np.zeros(found.shape, dtype=bool)
        seen = np.zeros((len(points), total), dtype=bool)
        seen[rows, entries] = True
        while not done.all():
            step = np.where(done, np.inf, far).argmin(axis=1)
            done[rows[:, 0], step] = True
            links = self.links[found[rows[:, 0], step]]
            new = _distances(points, self.centroids[links])
            new[seen[rows, links]] = np.inf
            # A link can be listed twice; only the first counts.
            order = np.argsort(links, axis=1, kind="stable")
            ordered = np.take_along_axis(links, order, 1)
            again = np.zeros(links.shape, dtype=bool)
            np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
            new[again] = np.inf
            seen[rows, links] = True
            found, far = np.hstack([found, links]), np.hstack([far, new])
            done = np.hstack([done, np.isinf(new)])
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            found, far, done = (np.take_along_axis(a, best, 1) for a in (found, far, done))
        return found[:, :count], np.sqrt(far[:, :count])


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _posted(shared, queries: bool, blocks: int):
    """Deals vectors, or queries, to the blocks of their lists."""
    ratio, most = (SEARCH_RATIO, LISTS) if queries else (BOUNDARY_RATIO, COPIES)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                points = graph.lifted(_matrix(batch.column("embedding")), queries)
                lists, far = graph.nearest(points, min(most, len(graph.centroids)))
                row, place = np.nonzero(np.isfinite(far) & (far <= ratio * far[:, :1]))
                chosen = lists[row, place]
                if queries:
                    block = np.tile(np.arange(blocks), len(row))
                    row, chosen = row.repeat(blocks), chosen.repeat(blocks)
                else:
                    block = batch.column("id").to_numpy()[row] % blocks
                out = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen, pa.int64()), pa.array(block, pa.int64()), *out.columns],
                    names=["list", "block", *out.schema.names])
    return post


def _compare(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors of a block with the largest products, for each query."""
    asked, ids = queries["id"].to_numpy(), vectors["ids"].to_pylist()
    found = []
    if len(asked) and len(ids):
        left, right = (_matrix(t["embedding"].combine_chunks()) for t in (queries, vectors))
        for start in range(0, len(asked), BATCH // 4):
            part = left[start:start + BATCH // 4]
            rough = part @ right.T
            place = max(len(ids) - k - 1, 0)
            least = np.partition(rough, place, axis=1)[:, place]
            query, vector = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
            exact = np.einsum("nd,nd->n", part[query], right[vector])
            found += [(q, v, s) for q, at, s in zip(asked[start + query].tolist(), vector.tolist(),
                                                    exact.tolist()) for v in ids[at] if v != q]
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                     "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither null nor zero, of finite components only.

    Of vectors of different lengths, the most frequent length takes part.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), "embedding").where(
        F.col("id").isNotNull() & F.forall("embedding", lambda v: v.isNotNull()
                                           & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(
        F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length["length"] if length else 0))


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``rows(vec_id, embedding)`` of each query, found approximately.

    Returns ``query_id, rank, vec_id, score``: score is the inner product in
    double precision; equal ones go by smaller ``vec_id``. Rows with the query's
    own id do not count, and repeated rows count once. See ``usable_vectors`` for
    rows and queries that take no part. Other columns are ignored.
    """
    spark = rows.sparkSession
    # Equal vectors are one entry of the index. Those with the k + 1 smallest ids
    # are all that can ever be among the k nearest.
    same = Window.partitionBy("embedding").orderBy("id")
    vectors = stored(
        usable_vectors(rows).withColumn("_place", F.dense_rank().over(same))
        .where(F.col("_place") <= k + 1).groupBy("embedding")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select(F.col("ids")[0].alias("id"), "ids", "embedding"), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") ** 2)
    size = vectors.agg(F.count("*").alias("n"), F.max(squares).alias("longest"),
                       F.max(F.size("embedding")).alias("length")).first()
    length = size["length"] or 1
    sample = (vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_VALUES // length)
              .select("embedding").toArrow()["embedding"].combine_chunks())
    graph = CentroidGraph(np.zeros((1, 1)), np.zeros((1, 1)), size["longest"] or 0.0)
    count = max(1, min(size["n"] // LIST_SIZE, CENTROID_VALUES // length, len(sample) // 2))
    points = graph.lifted(_matrix(sample)) if len(sample) else np.zeros((1, length + 1))
    graph = CentroidGraph.of(balanced_centroids(points, count), graph.longest)
    shared = spark.sparkContext.broadcast(graph)
    blocks = 1 + size["n"] * COPIES // (count * BLOCK_SIZE)

    kind = vectors.schema["embedding"].dataType.simpleString()
    posted = vectors.mapInArrow(_posted(shared, False, blocks),
                                f"list long, block long, id long, ids array<long>, embedding {kind}")
    asked = usable_vectors(queries).distinct().mapInArrow(
        _posted(shared, True, blocks), f"list long, block long, id long, embedding {kind}")
    key = ["list", "block"]
    found = asked.groupBy(*key).cogroup(posted.groupBy(*key)).applyInArrow(
        lambda q, v: _compare(q, v, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of each stored vector whose id 20 divides."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0), 20)
