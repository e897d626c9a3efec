"""Merkle manifests against trees built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from linecraft.llm.dataset_manifest import (fold_proof, leaf_digest, manifest, proof_digest,
                                            with_proofs)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(leaves, fanout=2):
    """The root, and the siblings of each leaf from the bottom up."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % fanout
            siblings[leaf] += [n for k, n in enumerate(nodes[run:run + fanout], run) if k != place]
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, block_levels", [(2, 2), (3, 1), (2, 12)])
def test_proofs_match_trees_built_by_level(spark, fanout, block_levels):
    sizes = {"a": 1, "b": 2, "c": 5, "d": 37, None: 16}
    rows = [(g, i, digest(f"{g}{i}"), 7) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "g string, i int, node string, _block int")
    found = with_proofs(table, ["g"], ["i"], "node", fanout, block_levels)
    found = found.select("g", "i", "root", "_block", fold_proof(F.col("node"), F.col("proof")).alias(
        "folded"), proof_digest(F.col("proof")).alias("siblings")).collect()
    assert len(found) == len(rows) and all(r["folded"] == r["root"] for r in found)
    for group, size in sizes.items():
        root, siblings = brute_tree([digest(f"{group}{i}") for i in range(size)], fanout)
        for row in (r for r in found if r["g"] == group):
            assert row["root"] == root and row["_block"] == 7
            assert row["siblings"] == digest("".join(siblings[row["i"]]))


def leaves_of(docs):
    return docs.withColumn("leaf", leaf_digest(*[F.col(c) for c in (
        "doc_id", "source", "lang", "n_chars", "text")]))


def test_manifest_of_odd_documents(odd_documents):
    docs = leaves_of(odd_documents.withColumn("lang", F.when(F.col("doc_id") < 5, "en")))
    rows = manifest(docs).collect()
    assert len(rows) == 10 and len({r["root"] for r in rows}) == 1
    assert next(r["leaf"] for r in rows if r["doc_id"] == 2) == digest("1:21:a2:en1:00:")
    groups = []
    for lang in (None, "en"):
        leaves = sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"])
                        for r in rows if r["lang"] == lang)
        groups.append(brute_tree([leaf for _, _, leaf in leaves])[0])
        assert {r["subroot"] for r in rows if r["lang"] == lang} == {groups[-1]}
    assert rows[0]["root"] == digest("".join(groups))


def test_changed_rows_do_not_verify(documents):
    docs = leaves_of(documents([(i, f"text {i}", "s") for i in range(20)]))
    changed = manifest(docs).withColumn("seen", F.when(F.col("doc_id") == 3, F.sha2("leaf", 256))
                                        .otherwise(F.col("leaf")))
    folded = fold_proof(F.col("seen"), F.col("proof"))
    assert [r["doc_id"] for r in changed.where(folded != F.col("root")).collect()] == [3]
    assert manifest(docs.limit(0)).collect() == []
