"""Link documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from PartEnum signatures. Sets of like size form bands, within
which a similarity bounds the number of differing shingles. The domain of
shingles is cut into groups of PARTS partitions, so many that some group holds
at most SPARE differences, and one signature is made for each choice of PARTS
minus SPARE partitions of a group. Two sufficiently similar sets therefore
share a signature. One of very few shingles would also join texts that merely
quote the same passage, so it is left out. In return small sets are signed
under several cuts of the domain. Large sets need only their first GROUPS
groups: hashing spreads the differences, so about half of all groups agree,
and two similar sets share no signature with a chance below one in a billion.

Documents that share signatures, directly or through others, form a cell. In
each cell the sets are compared exactly, in blocks of bounded size, so that
no pair of documents ever becomes a row. Large cells are first cut by the
sizes of their sets. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import (hash_words, rank_id, read_documents, stored, text_bytes,
                                  whole_row)
from linecraft.llm.components import connected_components
from linecraft.operators.joins import broadcast_if_small

PARTS, SPARE = 3, 1
# Groups of partitions that each set is signed by in a band.
GROUPS = 36
# Sizes in a band differ by at most the similarity to the power of -BAND_WIDTH.
BAND_WIDTH = 2
BLOCK = 1024
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
NODE_FIELDS = "rank long, mark long, n_shingles long, node long"
FIRST_NULL_RANK = 1 << 62


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_B
    return x ^ (x >> np.uint64(27))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashed word shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = hash_words(text_bytes(text).lower().split())
    n = max(1, len(hashes) - words + 1) if len(hashes) else 0
    width = min(words, len(hashes))
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = _mix(out * MIX_A + hashes[i:i + n])
    return np.unique(out)


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Band number and largest size of each band in which a set of ``size`` is looked for.

    That is its own band, and the next if it may hold a partner.
    """
    low, number = 1, 0
    while True:
        high = max(low, int(low * (100 / percent) ** BAND_WIDTH))
        if size <= high:
            break
        low, number = high + 1, number + 1
    found = [(number, high)]
    if size * 100 >= (high + 1) * percent:
        found.append((number + 1, max(high + 1, int((high + 1) * (100 / percent) ** BAND_WIDTH))))
    return found


class Signatures:
    """Makes PartEnum signatures for sets of similarity ``percent`` / 100 or more."""

    def __init__(self, percent: int):
        self.percent = percent
        self.plans: dict[int, list[tuple[int, int, int, int, int]]] = {}

    def plan(self, size: int) -> list[tuple[int, int, int, int, int]]:
        """Cuts of the domain: band, cut, groups, groups signed, least shingles of a signature."""
        if size not in self.plans:
            plans = []
            for band, high in bands(size, self.percent):
                most = 2 * high * (100 - self.percent) // (100 + self.percent)
                groups = most // (SPARE + 1) + 1
                least = max(1, high * (PARTS - SPARE) // (groups * PARTS * 2))
                if most:  # otherwise only equal sets are similar enough
                    plans += [(band, cut, groups, min(groups, GROUPS - cut * groups), least)
                              for cut in range(math.ceil(GROUPS / groups))]
            self.plans[size] = plans
        return self.plans[size]

    def of(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The index of a set, and a signature of it, for all signatures of all sets."""
        plans = [(i, len(s), *p) for i, s in enumerate(sets) if len(s) for p in self.plan(len(s))]
        if not plans:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        which, sizes, band, cut, groups, signed, least = np.array(plans, np.int64).T
        values = np.concatenate([sets[i] for i in which])
        salt = _mix((cut + 1).astype(np.uint64) * MIX_A)
        place = _mix(values ^ np.repeat(salt, sizes)) >> np.uint64(32)
        place = (place * np.repeat(groups * PARTS, sizes).astype(np.uint64)) >> np.uint64(32)
        place = place.astype(np.int64)
        used = place < np.repeat(signed * PARTS, sizes)
        starts = np.cumsum(signed) - signed
        slot = (place + np.repeat(starts * PARTS, sizes))[used]
        values, slots = values[used], int(signed.sum()) * PARTS
        # A partition's content is the sum of its shingles' hashes, in two exact halves.
        low = np.bincount(slot, values & np.uint64(0xFFFFFFFF), slots).astype(np.uint64)
        high = np.bincount(slot, values >> np.uint64(32), slots).astype(np.uint64)
        content = _mix(low * MIX_A + high).reshape(-1, PARTS)
        held = np.bincount(slot, minlength=slots).reshape(-1, PARTS)
        group = np.arange(len(content)) - np.repeat(starts, signed)
        label = np.repeat((band << 32) + (cut << 16), signed) + group
        owner, least = np.repeat(which, signed), np.repeat(least, signed)
        owners, signatures = [], []
        for code, chosen in enumerate(combinations(range(PARTS), PARTS - SPARE)):
            out = _mix((label * 64 + code).astype(np.uint64) * MIX_A)
            for part in chosen:
                out = _mix(out * MIX_A + content[:, part])
            telling = held[:, chosen].sum(axis=1) >= least
            owners.append(owner[telling])
            signatures.append(out[telling])
        return np.concatenate(owners), np.concatenate(signatures)


def _hashed_sets(batches: Iterator[pa.RecordBatch], words: int):
    """Slices of the batches' documents with their shingle sets and a hash of each set."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ranks = part.column("rank").to_numpy()
            sets = [shingles(t, words) for t in part.column("text").to_pylist()]
            nodes = np.array([_mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            # An empty set is a node of its own, since it is linked with nothing.
            full = np.array([len(s) > 0 for s in sets])
            nodes = np.where(full, nodes, _mix(ranks.astype(np.uint64) * MIX_A))
            yield part, sets, nodes.view(np.int64)


def _describe(words: int):
    """Per document its number of shingles and a hash of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, nodes in _hashed_sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [part.column("rank"), part.column("mark"),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes)],
                names=["rank", "mark", "n_shingles", "node"])
    return run


def _sign(words: int, percent: int):
    """One row for each signature of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for _, sets, nodes in _hashed_sets(batches, words):
            owner, found = signatures.of(sets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[owner]), pa.array(found.view(np.int64))],
                names=["node", "signature"])
    return run


def _held_by(code: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A number for each shingle that tells which sets hold it."""
    marks = _mix((owner + 1).astype(np.uint64) * MIX_A)
    low, high = (np.bincount(code, half) for half in (
        marks & np.uint64(0xFFFFFFFF), marks >> np.uint64(32)))
    return _mix(low.astype(np.uint64) * MIX_A + high.astype(np.uint64))


def block_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect, within one block, all sets that similar sets connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], (np.cumsum(times > 1) - 1)[code[shared]]
    # Shingles that the same sets hold, as those of a common passage, count at once.
    alike = np.unique(_held_by(code, owner), return_inverse=True, return_counts=True)[1:]
    lead = np.zeros(len(alike[1]), np.int64)
    lead[alike[0]] = np.arange(len(alike[0]))
    chosen = lead[alike[0][code]] == code
    owner, code, weight = owner[chosen], alike[0][code[chosen]], alike[1].astype(np.float32)
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    step = 2048
    for low in range(0, len(weight), step):
        a, b = np.searchsorted(code, [low, low + step])
        held = np.zeros((len(sets), min(step, len(weight) - low)), np.float32)
        held[owner[a:b], code[a:b] - low] = 1
        common += (held * weight[low:low + step]) @ held.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, left = [], np.ones(len(sets), bool)
    while left.any():
        seed = int(np.argmax(left))
        left[seed] = False
        front = [seed]
        while front:
            reached = np.flatnonzero(alike[front].any(axis=0) & left)
            left[reached] = False
            links += [(int(nodes[seed]), int(nodes[r])) for r in reached]
            front = reached.tolist()
    return links


def _compare(words: int, percent: int):
    """Links of blocks whose rows (block key, node, text) arrive together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets, seen = None, [], [], set()

        def links():
            found = block_links(np.array(nodes), sets, percent) if len(nodes) > 1 else []
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                              names=["a", "b"])

        for batch in batches:
            for at, node, text in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                if at != key:
                    yield links()
                    key, nodes, sets, seen = at, [], [], set()
                if node not in seen:  # repeated rows of one document
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingles(text, words))
        yield links()
    return run


def _by_size(members: DataFrame, percent: int) -> DataFrame:
    """Cut cells that exceed a block into slices of sets of like size.

    The sizes of similar sets lie in the same or in neighbouring slices, as a
    slice is a little wider than the similarity allows them to differ. Each
    set also joins the next slice, where it meets the larger ones.
    """
    width = math.log(100 / percent) + 1e-6
    slice_no = F.floor(F.log("n_shingles") / F.lit(width)).cast("int")
    large = members.groupBy("cell").agg((F.count("*") > BLOCK).alias("large"))
    return members.join(large, "cell").withColumn("slice", F.explode(
        F.when(F.col("large"), F.array(slice_no, slice_no + 1)).otherwise(F.array(F.lit(0)))))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: rank, mark, n_shingles, component, component_mark.

    ``component`` is the smallest rank (see ``rank_id``) that similar documents
    lead to, the document itself included. Null texts and texts without words
    are linked with nothing. Rows are told apart by rank and by ``mark``, a hash
    of the text, so rows of one doc_id may hold different texts.
    """
    texts = _ranked_texts(docs).select("rank", "mark", "text")
    described = stored(texts.mapInArrow(_describe(words), NODE_FIELDS), "shingle-sets")
    # The signatures are the bulk of the data: they are made from the texts
    # again rather than stored, and shuffled once.
    signed = texts.mapInArrow(_sign(words, percent), "node long, signature long")
    first = F.min("node").over(Window.partitionBy("signature"))
    cells = connected_components(signed.select(F.col("node").alias("b"), first.alias("a")))
    cells = stored(cells.withColumnRenamed("component", "cell"), "cells")

    classes = described.groupBy("node").agg(
        F.min(F.struct("rank", "mark")).alias("first"), F.first("n_shingles").alias("n_shingles"))
    members = _by_size(classes.join(cells, "node"), percent)
    sizes = members.groupBy("cell", "slice").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, ["cell", "slice"]).select(
        "first.*", "node", "cell", "slice", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = stored(members.select("rank", "mark", "node", F.xxhash64(
        "cell", "slice", F.least("own", "other"), F.greatest("own", "other")).alias("block")),
        "cell-members")
    # Few texts are in a cell; sending the list of them out leaves the others in place.
    links = (texts.join(broadcast_if_small(members), ["rank", "mark"])
             .select("block", "node", "text").repartition("block").sortWithinPartitions("block")
             .mapInArrow(_compare(words, percent), "a long, b long"))
    linked = connected_components(links)

    smallest = classes.join(linked, "node").groupBy("component").agg(F.min("first").alias("lead"))
    named = stored(linked.join(smallest, "component").select("node", "lead"), "components")
    lead = F.coalesce("lead", "first")
    return (described.join(classes.select("node", "first"), "node").join(named, "node", "left")
            .select("rank", "mark", "n_shingles", lead["rank"].alias("component"),
                    lead["mark"].alias("component_mark")))


def _ranked_texts(docs: DataFrame) -> DataFrame:
    """The text of each row with its rank and mark, and the whole row as ``doc``."""
    return docs.select(rank_id(F.col("doc_id"), F.col("text")).alias("rank"),
                       F.xxhash64("text").alias("mark"), "text", whole_row(docs).alias("doc"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The input without near duplicates: the document of the smallest id of each group.

    Of rows with equal id and text one stays. Null texts and texts without words
    are no duplicates of others. All columns are kept.
    """
    key = ["rank", "mark"]
    found = stored(similar_documents(docs, words, percent), "similar-documents")
    others = found.where("rank <> component or mark <> component_mark").select(*key).distinct()
    kept = _ranked_texts(docs).join(broadcast_if_small(others), key, "left_anti")
    repeated = found.groupBy(*key).count().where("count > 1").select(*key)
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        kept = kept.join(repeated, key, "left_anti").unionByName(
            kept.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85% of their four-word shingles."""
    found = similar_documents(read_documents(spark, tables_dir), words=4, percent=85)
    return found.select(
        F.when(F.col("rank") < FIRST_NULL_RANK, F.col("rank")).alias("doc_id"), "n_shingles",
        F.when(F.col("component") < FIRST_NULL_RANK, F.col("component")).alias("component_id"))
