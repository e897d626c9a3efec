"""Patches are as short as a full comparison allows, and give the newer version."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from linecraft.functions import sequences
from linecraft.plans import patches


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("bits", [1 << 30, 20])
def test_common_subsequences_are_longest(monkeypatch, bits):
    monkeypatch.setattr(sequences, "TABLE_BITS", bits)
    draw = random.Random(bits)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randint(0, 25)) for _ in range(2))
        found = sequences.common_subsequence(a, b)
        assert [a[i] for i, _ in found] == [b[j] for _, j in found]
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
        assert len(found) == common_length(a, b)


def patched(old, patch):
    """The newer version's lines, from the older one's and a patch."""
    dropped = {n for op, n, _ in patch if op == "delete"}
    inserted = {n: line for op, n, line in patch if op == "insert"}
    kept = iter([line for n, line in enumerate(old, 1) if n not in dropped])
    size = len(old) - len(dropped) + len(inserted)
    return [inserted[n] if n in inserted else next(kept) for n in range(1, size + 1)]


def assert_shortest(versions, rows):
    found = defaultdict(list)
    for r in rows:
        found[r["file_id"]].append((r["op"], r["line_no"], r["line"]))
    for file_id, (old, new) in versions.items():
        assert patched(old, found[file_id]) == new
        assert len(found[file_id]) == len(old) + len(new) - 2 * common_length(old, new)


def test_patches_of_small_changes(spark):
    draw, versions = random.Random(4), {0: (["a"], ["a", "a"]), 1: ([], ["x"]), 2: (["x", ""], [])}
    for file_id in range(3, 40):
        old = draw.choices(["a", "b", "", "c", "A"], k=draw.randint(1, 15))
        new = [draw.choice("abz") if draw.random() < 0.2 else line for line in old
               if draw.random() > 0.2] + draw.choices("ab", k=draw.randint(0, 2))
        versions[file_id] = old, new
    rows = [(f, old, n, len(side) - n + 1, line) for f, pair in versions.items()
            for side, old in zip(pair, (True, False)) for n, line in enumerate(side, 1)]
    table = spark.createDataFrame(
        rows, "file_id long, old boolean, line_no long, from_end long, line string")
    assert_shortest(versions, patches.shortest_patches(table).collect())


def test_patches_of_stored_versions(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    found = patches.file_patches(spark, tables, str(tmp_path / "patches")).collect()
    compared, lines = patches.version_lines(spark, tables)
    versions = {r["file_id"]: ([], []) for r in compared.collect()}
    for r in sorted(lines.collect(), key=lambda r: r["line_no"]):
        versions[r["file_id"]][not r["old"]].append(r["line"])
    rows = spark.read.parquet(str(tmp_path / "patches")).collect()
    assert_shortest(versions, rows)
    assert len(found) == len(versions) > 3
    for r in found:
        old, new = versions[r["file_id"]]
        assert (r["n_kept"] + r["n_deleted"], r["n_kept"] + r["n_inserted"]) == (len(old), len(new))
        assert r["n_kept"] == common_length(old, new)
