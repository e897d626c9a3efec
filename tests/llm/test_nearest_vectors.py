"""Vector search against the inner products of all pairs."""

import numpy as np
import pytest

from linecraft.llm import nearest_vectors
from linecraft.llm.nearest_vectors import nearest_vectors as search

SCHEMA = "vec_id long, embedding array<float>, ids int, list int"


def brute_search(rows, queries, k):
    """The k best (query, rank, id, score) of each query, ties by id."""
    found = []
    for q, x in queries:
        scores = {(-float(np.dot(np.float64(x), np.float64(y))), i) for i, y in rows if i != q}
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def as_rows(found):
    return sorted((r["query_id"], r["rank"], r["vec_id"], pytest.approx(r["score"]))
                  for r in found.collect())


def test_small_tables_are_searched_exactly(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-2, 3, 4).astype(np.float32).tolist()) for i in range(1, 120)]
    rows = [(i, x) for i, x in rows if any(x)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 2.0, 3.0]), (203, [1.0] * 3),
           (204, [float("nan")] * 4), (205, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4), rows[0]]
    table = spark.createDataFrame([(i, x, 1, 2) for i, x in rows + odd], SCHEMA)
    found = search(table, table.where("vec_id % 5 = 0 or vec_id > 199"), 7)
    assert as_rows(found) == brute_search(rows, [r for r in rows if r[0] % 5 == 0], 7)


def test_most_neighbours_are_found_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 40)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 24))
    values = centres[draw.integers(0, 60, 6000)] + draw.normal(size=(6000, 24)) * 0.6
    values[:2000] = values[0]  # one vector makes up a third of all rows
    rows = list(enumerate(values.astype(np.float32).tolist()))
    table = spark.createDataFrame([(i, x, 1, 2) for i, x in rows], SCHEMA)
    found = search(table, table.where("vec_id % 100 = 0"), 10).collect()
    expected = {r[:3:2] for r in brute_search(rows, rows[::100], 10)}
    assert len(found) == len(expected)
    assert len({(r["query_id"], r["vec_id"]) for r in found} & expected) >= 0.95 * len(expected)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0], 1, 2)], SCHEMA)
    assert search(table, table).collect() == []
    assert search(table.limit(0), table).collect() == []
