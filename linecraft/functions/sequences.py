"""A longest common subsequence of two lists, in memory that grows with their length."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np

# Bits of table that are kept at once; longer lists are halved first.
TABLE_BITS = 1 << 30


def _rows(a: Sequence[Hashable], b: Sequence[Hashable]):
    """For each item of ``b``, the bits of ``a`` at which the best length does not grow."""
    places: dict[Hashable, int] = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for item in b:
        met = row & places.get(item, 0)
        row = (row + met | row - met) & every
        yield row


def _lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> np.ndarray:
    """The best length of all of ``b`` with each beginning of ``a``."""
    row = (1 << len(a)) - 1
    for row in _rows(a, b):
        pass
    packed = np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), dtype=np.uint8)
    grown = 1 - np.unpackbits(packed, bitorder="little")[:len(a)].astype(np.int64)
    return np.concatenate([[0], np.cumsum(grown)])


def common_subsequence(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of a longest common subsequence, in order."""
    if not a or not b:
        return []
    if len(a) * len(b) > TABLE_BITS and len(b) > 1:
        middle = len(b) // 2
        before = _lengths(a, b[:middle])
        after = _lengths(a[::-1], b[middle:][::-1])[::-1]
        cut = int((before + after).argmax())
        return common_subsequence(a[:cut], b[:middle]) + [
            (cut + i, middle + j) for i, j in common_subsequence(a[cut:], b[middle:])]
    table = [row.to_bytes(len(a) // 8 + 1, "little") for row in _rows(a, b)]

    def level(i: int, j: int) -> int:
        return table[j][i >> 3] >> (i & 7) & 1

    found, i, j = [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if level(i, j):
            i -= 1
        elif j and not level(i, j - 1):
            j -= 1
        else:
            found.append((i, j))
            i, j = i - 1, j - 1
    return found[::-1]
