"""Small document tables for the operators' tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids int, rank int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text, source); it has two extra columns
    whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", s, None if t is None else len(t), 7, 8) for i, t, s in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls, empty and blank texts, repeated rows, a repeated id, and a long text."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(20_000))
    return documents([(1, None, None), (2, "", "a"), (3, " \t\n", "a"), (None, "one two", "b"),
                      (None, "one two", "b"), (4, "one two three", "b"), (4, "one two three", "b"),
                      (4, "another text", None), (5, long, "c"), (6, "ß\0😀 é", "c")])
