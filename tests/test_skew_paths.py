"""The skew-safe paths give the same results as the plain ones.

The test tables hold no file large enough to span a numbering block, so a
tiny block width forces every file through the block-offset path.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linecraft.operators.aggregate import collect_postings
from linecraft.operators.order import global_row_number
from linecraft.operators.window import blocked_running_sum, top_k_per_group
from linecraft.plans import corpus, corpus_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_line_numbers_with_tiny_blocks(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    df = corpus.read_documents(spark, tables_dir, block_bytes=64)
    assert_same(df, tables_dir, corpus_sql.READ_DOCUMENTS_SQL)


def test_running_count_with_tiny_blocks(spark, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    df = corpus.running_count(spark, tables_dir, block_bytes=64)
    assert_same(df, tables_dir, corpus_sql.RUNNING_COUNT_SQL)


def test_blocked_sum_equals_plain_sum(spark):
    rows = [(k, o, v) for k in ("a", "b") for o, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6])]
    rows.append(("c", 100, 7))
    df = spark.createDataFrame(rows, "k string, o long, v long")
    blocked = blocked_running_sum(df, ["k"], "o", "v", block=F.floor(F.col("o") / 3),
                                  out="s", total_out="t")
    got = sorted(tuple(r) for r in blocked.select("k", "o", "s", "t").collect())
    want = []
    for key in ("a", "b", "c"):
        part = sorted((o, v) for k, o, v in rows if k == key)
        total = sum(v for _, v in part)
        run = 0
        for o, v in part:
            run += v
            want.append((key, o, run, total))
    assert got == sorted(want)


def test_global_row_number_with_one_dominant_value(spark):
    values = [32] * 300 + list(range(100)) + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "value long").repartition(7)
    numbered = global_row_number(df, [F.col("value")]).collect()
    positions = sorted(r["pos"] for r in numbered)
    assert positions == list(range(1, len(values) + 1))
    by_pos = [r["value"] for r in sorted(numbered, key=lambda r: r["pos"])]
    assert by_pos == sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


def test_top_k_per_group_with_slices(spark):
    rows = [("g", f"w{i:03d}", i % 17) for i in range(200)] + [("h", "x", 1)]
    df = spark.createDataFrame(rows, "g string, w string, n long")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("w")], 5, spread_by="w", spread=4)
    got = sorted((r["g"], r["pos"], r["w"]) for r in top.collect())
    want = []
    for g in ("g", "h"):
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(part)]
    assert got == sorted(want)


@pytest.mark.parametrize("by_count", [True, False])
def test_sliced_postings_equal_plain_ones_for_a_hot_word(spark, by_count):
    rows = ([("hot", f"d{i % 37}", i) for i in range(600)]
            + [("cold", "d1", 3), ("cold", "d0", 3), ("rare", "d9", 1)])
    df = spark.createDataFrame(rows, "word string, doc string, n long").repartition(5)
    plain = {r["word"]: r["postings"] for r in
             collect_postings(df, by_count=by_count).collect()}
    sliced = {r["word"]: r["postings"] for r in
              collect_postings(df, by_count=by_count, slices=4).collect()}
    assert sliced == plain
    key = (lambda p: (-p[1], p[0])) if by_count else (lambda p: (p[0], p[1]))
    want = sorted(((d, n) for w, d, n in rows if w == "hot"), key=key)
    assert [(p["doc"], p["n"]) for p in sliced["hot"]] == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ranked_postings_with_tiny_doc_blocks(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    assert_same(corpus.ranked_postings(spark, tables_dir, doc_block=2), tables_dir,
                corpus_sql.SORT_POSTINGS_SQL)
