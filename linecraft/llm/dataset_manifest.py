"""A Merkle manifest of a dataset, with a proof for every row.

Each document is a leaf. The leaves of a group (a language) form a tree whose
root is the group's subroot, and the subroots form the tree of the whole
dataset. A proof lists, level by level, what stands before and after a node in
its run; folding a leaf with its proof gives the root, so a changed row shows.

Leaves are cut into aligned blocks, one partition of work each. What lies above
the blocks comes by a butterfly exchange: in each round, the blocks that differ
in one digit of their number swap subtree roots, and each of them hashes the
common ancestor itself. So every block gains one level of its proof a round,
and after the last round holds all of it and the root; nothing is passed down,
and no task sees more than a block or a few roots. Blocks missing at the end of
a group take part without a root, which keeps all exchanges aligned.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from linecraft.llm.common import stored
from linecraft.operators.joins import broadcast_if_small
from linecraft.operators.order import global_row_number

FANOUT = 2
# A block holds FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column,
                text: Column) -> Column:
    """The SHA-256 of a document's values, each led by its length in bytes; ``-`` for null."""
    values = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
        for v in values]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _levels(size: Column, fanout: int) -> Column:
    """Levels above ``size`` nodes until one is left."""
    return F.size(F.filter(F.array(*[F.lit(fanout ** i) for i in range(63) if fanout ** i < 1 << 62]),
                           lambda power: power < size))


def _hash_runs(nodes: list[str], fanout: int) -> list[str]:
    return [hashlib.sha256("".join(nodes[i:i + fanout]).encode()).hexdigest()
            for i in range(0, len(nodes), fanout)]


def _block_root(rows: pa.Table, fanout: int) -> pa.Table:
    """One row for a block: its subtree's root."""
    rows = rows.sort_by("_index")
    nodes = rows["_node"].to_pylist()
    for _ in range(rows["_inner"][0].as_py()):
        nodes = _hash_runs(nodes, fanout)
    first = rows.slice(0, 1).select(["_group", "_block", "_rounds"])
    return first.append_column("_root", pa.array(nodes, pa.string()))


def _block_proofs(rows: pa.Table, fanout: int) -> pa.Table:
    """The rows of a block with their proofs inside it."""
    rows = rows.sort_by("_index")
    nodes, levels = rows["_node"].to_pylist(), rows["_inner"][0].as_py()
    at = np.arange(len(nodes))
    before = np.empty((len(nodes), levels), dtype=object)
    after = before.copy()
    for level in range(levels):
        runs = [i - i % fanout for i in range(len(nodes))]
        left = np.array(["".join(nodes[r:i]) for i, r in enumerate(runs)], dtype=object)
        right = np.array(["".join(nodes[i + 1:r + fanout]) for i, r in enumerate(runs)],
                         dtype=object)
        before[:, level], after[:, level] = left[at], right[at]
        nodes, at = _hash_runs(nodes, fanout), at // fanout
    siblings = pa.StructArray.from_arrays(
        [pa.array(s.ravel(), pa.string()) for s in (before, after)], ["before", "after"])
    offsets = pa.array(np.arange(rows.num_rows + 1) * levels, pa.int32())
    return rows.select(["_group", "_block", "_row"]).append_column(
        "_proof", pa.ListArray.from_arrays(offsets, siblings))


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Swap roots until each block has the group's root and its proof up to it."""
    rounds = blocks.agg(F.max("_rounds")).first()[0] or 0
    places = blocks.groupBy("_group").agg(F.max("_rounds").alias("_rounds")).select(
        "_group", "_rounds", F.explode(F.sequence(
            F.lit(0), F.pow(F.lit(fanout), F.col("_rounds")).cast("long") - 1)).alias("_block"))
    state = places.join(blocks.drop("_rounds"), ["_group", "_block"], "left").select(
        "*", F.col("_root").isNotNull().alias("_real"), F.array().cast(PROOF_TYPE).alias("_upper"))
    for level in range(rounds):
        low, high = fanout ** level, fanout ** (level + 1)
        digit = F.floor(F.col("_block") / low) % fanout
        partners = Window.partitionBy("_group", F.floor(F.col("_block") / high),
                                      F.col("_block") % low)
        swapped = state.withColumn("_digit", digit).withColumn("_met", F.array_sort(
            F.collect_list(F.struct("_digit", "_root")).over(partners)))

        def roots(which):
            met = F.filter("_met", lambda m: which(m["_digit"]) & m["_root"].isNotNull())
            return F.array_join(F.transform(met, lambda m: m["_root"]), "")

        siblings = F.struct(roots(lambda d: d < F.col("_digit")).alias("before"),
                            roots(lambda d: d > F.col("_digit")).alias("after"))
        together = roots(lambda d: d >= 0)
        active = F.col("_rounds") > level
        state = swapped.select(
            "_group", "_block", "_rounds", "_real",
            F.when(active, F.when(together != "", F.sha2(together, 256)))
            .otherwise(F.col("_root")).alias("_root"),
            F.when(active, F.concat("_upper", F.array(siblings)))
            .otherwise(F.col("_upper")).alias("_upper"))
    return state.where("_real").select("_group", "_block", "_root", "_upper")


def with_proofs(rows: DataFrame, group: list[str], order: list[str], node: str,
                fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``root`` and ``proof`` of the tree over each group's rows.

    The leaves are the digests in column ``node``; a group's leaves ascend by
    ``order``, nulls first, then by their digest. Every ``fanout`` consecutive
    nodes, or what is left at the end, become one, until one remains. A single
    leaf is its own root with an empty proof. Rows whose group is null form a
    group. Other columns are kept, except any named ``root`` or ``proof``.
    """
    carried = [c for c in rows.columns if c not in ("root", "proof")]
    table = rows.select(F.struct(*[F.col(f"`{c}`") for c in group]).alias("_group"),
                        F.struct(*[F.col(f"`{c}`") for c in order]).alias("_order"),
                        F.col(node).alias("_node"),
                        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_row"))
    table = global_row_number(table, [F.col(c) for c in ("_group", "_order", "_node")], "_pos")
    sizes = table.groupBy("_group").agg(F.min("_pos").alias("_first"), F.count("*").alias("_size"))
    sizes = sizes.withColumn("_levels", _levels(F.col("_size"), fanout))
    inner = F.least(F.col("_levels"), F.lit(block_levels))
    leaves = table.join(broadcast_if_small(sizes), "_group").select(
        "_group", "_node", "_row", (F.col("_pos") - F.col("_first")).alias("_index"),
        inner.alias("_inner"), (F.col("_levels") - inner).alias("_rounds"))
    leaves = leaves.withColumn("_block", F.floor(F.col("_index") / fanout ** block_levels))

    key = [leaves.schema["_group"], StructField("_block", LongType())]
    roots = leaves.select("_group", "_block", "_index", "_inner", "_rounds", "_node").groupBy(
        "_group", "_block").applyInArrow(
            lambda block: _block_root(block, fanout),
            StructType([*key, StructField("_rounds", IntegerType()),
                        StructField("_root", StringType())]))
    upper = _exchange(stored(roots, "block-roots"), fanout)
    lower = leaves.groupBy("_group", "_block").applyInArrow(
        lambda block: _block_proofs(block, fanout),
        StructType([*key, leaves.schema["_row"],
                    StructField("_proof", StructType.fromDDL(f"p {PROOF_TYPE}")["p"].dataType)]))
    return lower.join(upper, ["_group", "_block"]).select(
        "_row.*", F.col("_root").alias("root"), F.concat("_proof", "_upper").alias("proof"))


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id",
             leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all rows) and ``proof`` up to it.

    Groups ascend by name, null first. See ``with_proofs`` for the trees. No rows
    give no rows; repeated rows are leaves of their own.
    """
    inner = with_proofs(rows.drop("subroot"), [group], [order], leaf)
    inner = stored(inner.withColumnRenamed("root", "subroot"), "group-proofs")
    subroots = inner.select(group, "subroot").distinct().withColumn("_all", F.lit(0))
    outer = with_proofs(subroots, ["_all"], [group], "subroot").select(
        F.col(group).alias("_of"), "root", F.col("proof").alias("_upper"))
    return inner.join(broadcast_if_small(outer), inner[group].eqNullSafe(outer["_of"])).withColumn(
        "proof", F.concat("proof", "_upper")).drop("_of", "_upper")
