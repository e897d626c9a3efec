"""Following rows, edited texts and likeness of fingerprints against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from linecraft.llm.multiset_hash import (edited_fingerprints, likeness, with_fingerprint,
                                         with_next)


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_each_row_meets_the_next_one(spark, n):
    rows = [(i * i, f"t{i}", i, 5, 6) for i in range(n)]
    table = spark.createDataFrame(
        rows[::-1], "k long, text string, v int, _block int, block int").repartition(3)
    found = with_next(table, "k", ["text", "v"]).collect()
    assert sorted(map(tuple, found)) == sorted(
        (*row, *after[1:3]) for row, after in zip(rows, rows[1:] + rows[:1]))


def test_rows_are_shuffled_once(documents):
    docs = documents([(i, f"text {i}", "s") for i in range(50)])
    plan = with_next(docs, "doc_id", ["text", "source"])._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1


def test_edited_texts(spark, tmp_path, odd_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", "text").coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(
        str(tmp_path / "documents.parquet")).collect()}
    found = {r["doc_id"]: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
    assert found[1]["fingerprint"] == found[2]["fingerprint"]  # null reads as empty


def test_likeness_grows_with_what_texts_share(spark):
    lines = [f"line {i} of many" for i in range(400)]
    texts = [("\n".join(lines), "\n".join(reversed(lines))),
             ("\n".join(lines), "\n".join(lines[:300] + [f"new {i}" for i in range(100)])),
             ("\n".join(lines), "\n".join(f"new {i}" for i in range(400))), ("", "x"), ("", "")]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, a string, b string")
    table = with_fingerprint(with_fingerprint(table, "a", "x"), "b", "y")
    same, most, none, one_empty, empty = (r[0] for r in table.orderBy("i").select(
        likeness(F.col("x"), F.col("y"))).collect())
    assert same == empty == 1.0 and one_empty == 0.0
    assert most == pytest.approx(0.75, abs=0.2) and none < 0.4
