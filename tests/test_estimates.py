"""Estimating queries against exact brute-force answers, and the strict parse."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linecraft.plans import corpus, corpus_sql, numbers_sql
from tests.compare import duckdb_rows


# Every integer value of the live numbers files, repeats kept.
_VALUES_SQL = f"SELECT value FROM ({numbers_sql.PARSE_INTEGERS_DROP_SQL})"


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_words_within_five_percent(spark, tables_dir):
    exact = len(duckdb_rows(tables_dir, corpus_sql.WORD_COUNT_SQL))
    estimate = corpus.approx_distinct_words(spark, tables_dir).first()["estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_words_reports_heavy_hitters(spark, tables_dir):
    counts = {w: n for (w, n), _ in duckdb_rows(tables_dir, corpus_sql.WORD_COUNT_SQL).items()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in corpus.heavy_hitters(spark, tables_dir).collect()}
    assert {w for w, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert not {w for w in got if counts[w] < 0.004 * total}
    assert all(abs(est - counts[w]) <= 0.01 * counts[w] for w, est in got.items())


def _numbers_tables(folder, lines: list[str | None]) -> str:
    """A made-up catalog with one numbers file holding ``lines``."""
    when = datetime.datetime(2020, 1, 1)
    os.makedirs(folder)
    pq.write_table(pa.table({
        "file_id": pa.array([7], pa.int64()), "input_set": ["numbers"],
        "path": ["/in/numbers/n.txt"], "file_name": ["n.txt"], "line_sep": ["\n"],
        "modified_at": [when], "arrived_at": [when], "deleted": [False]}),
        os.path.join(folder, "text_files.parquet"))
    pq.write_table(pa.table({
        "file_id": pa.array([7] * len(lines), pa.int64()),
        "byte_offset": pa.array(range(len(lines)), pa.int64()),
        "line": pa.array(lines, pa.string())}), os.path.join(folder, "number_lines.parquet"))
    return str(folder)
