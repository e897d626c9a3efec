"""Word indexes are worked out where a file's lines are: words with positions are not shuffled."""

from __future__ import annotations

import datetime

import pytest

from linecraft.plans import corpus
from linecraft.sources.line_tables import BLOCK_BYTES
from linecraft.sources.tables import load
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, at = str(tmp_path_factory.mktemp("tables")), datetime.datetime(2024, 1, 1)
    spark.createDataFrame(
        [(i, "corpus", f"/in/{i}", str(i), at, at, False) for i in (1, 2)],
        "file_id long, input_set string, path string, file_name string, modified_at timestamp_ntz, "
        "arrived_at timestamp_ntz, deleted boolean").write.parquet(f"{folder}/text_files.parquet")
    spark.createDataFrame(
        [(1, 0, "b a  b"), (1, 7, ""), (1, 8, "a b"), (1, 8, "a b"), (2, 0, "c\ra a"), (2, 90, None)],
        "file_id long, byte_offset long, line string").write.parquet(f"{folder}/text_lines.parquet")
    return folder


def word_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "word" in line.split("hashpartitioning(")[1]
               for line in plan.splitlines())


@pytest.mark.parametrize("query,shuffles", [
    (corpus.running_count, 0),
    (corpus.term_frequency_by_line, 0),
    (corpus.word_line_index, 0),
    (corpus.inverted_index, 1),
], ids=lambda x: getattr(x, "__name__", None))
def test_positions_are_not_shuffled_by_word(spark, tables, query, shuffles):
    assert word_shuffles(query(spark, tables)) == shuffles


def test_words_are_counted_in_each_line(spark, tables):
    assert set(spark_rows(corpus.term_frequency_by_line(spark, tables))) == {
        ("a", "/in/1", 1, 1), ("b", "/in/1", 1, 2), ("a", "/in/1", 3, 1), ("b", "/in/1", 3, 1),
        ("c", "/in/2", 1, 1), ("a", "/in/2", 2, 2)}


@pytest.mark.parametrize("query", [corpus.inverted_index, corpus.word_line_index],
                         ids=lambda query: query.__name__)
def test_files_that_span_blocks_give_the_same_index(spark, tables, query):
    assert spark_rows(query(spark, tables, block_bytes=4)) == spark_rows(query(spark, tables))


@pytest.fixture(scope="module")
def large_files(spark, tmp_path_factory):
    """Twenty files of almost a block each, and one that spans three blocks."""
    folder, at = str(tmp_path_factory.mktemp("large")), datetime.datetime(2024, 1, 1)
    spark.createDataFrame(
        [(i, "corpus", f"/in/{i}", str(i), at, at, False) for i in range(21)],
        "file_id long, input_set string, path string, file_name string, modified_at timestamp_ntz, "
        "arrived_at timestamp_ntz, deleted boolean").write.parquet(f"{folder}/text_files.parquet")
    ends = [(i, BLOCK_BYTES - 1) for i in range(20)] + [(20, BLOCK_BYTES), (20, 2 * BLOCK_BYTES)]
    spark.createDataFrame(
        [(i, at, "a b") for i, at in ends] + [(i, 0, "a") for i in range(21)],
        "file_id long, byte_offset long, line string").write.parquet(f"{folder}/text_lines.parquet")
    return folder


@pytest.mark.parametrize("query", [
    corpus.running_count, corpus.term_frequency_by_line, corpus.word_line_index,
], ids=lambda query: query.__name__)
def test_more_text_is_dealt_to_more_tasks(spark, large_files, query):
    assert query(spark, large_files).rdd.getNumPartitions() >= 20


def test_weights_add_up_the_blocks_of_a_file(spark, large_files):
    found = {(r["word"], r["doc"]): (r["n"], r["df"])
             for r in corpus.word_weights(spark, large_files).collect()}
    assert len(found) == 42
    assert found["a", "/in/20"] == (3, 21) and found["b", "/in/20"] == (2, 21)
    assert found["a", "/in/0"] == (2, 21)
