"""Byte-level BPE encoding and decoding with a given vocabulary file.

The pairs of adjacent symbols of a piece of text are the leaves of a segment
tree of minima over (rank, position). Its root is the leftmost pair of the
lowest rank, which is merged; the three leaves that this changes are updated
up to the root, until no pair can be merged. Pieces of like length are merged
together, one tree per row of a numpy array, and each distinct piece is
merged once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_documents

# How byte-level vocabularies of this kind cut a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                       r"|\s+(?!\S)|\s+")
# Pieces never reach over a change from a visible character to white space, so
# these longer runs can be remembered whole.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_PAIR = np.iinfo(np.int64).max
# Distinct runs that a Python worker remembers, characters encoded at once, and
# rows taken from a batch at once.
MAX_REMEMBERED = 250_000
SLICE_CHARS = 1_000_000
SLICE_ROWS = 500


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class _Numbers(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class BytePairs:
    """A vocabulary with its merges; encodes and decodes lists of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab, to_byte = data["model"]["vocab"], byte_symbols()
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        pieces = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()
                  if token not in self.specials}
        pieces |= {i: token.encode() for token, i in self.specials.items()}
        self.size = max(pieces) + 1
        table = [pieces.get(i, b"") for i in range(self.size)]
        self.token_length = np.array([len(t) for t in table])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.byte_id = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.byte_id[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        # Ranks of all pairs of bytes; number 256 is no byte.
        every = np.append(self.byte_id, -1)
        self.byte_ranks = self._ranks(every[:, None], every[None, :])
        self.split_specials = regex.compile(
            "(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.known = _Numbers()
        self.starts, self.lengths, self.uses = np.zeros((3, 0), np.int64)
        self.ids = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Forget the runs that were met once, or all but the half used most."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > MAX_REMEMBERED // 2:
            order = np.argsort(-self.uses[kept], kind="stable")[:MAX_REMEMBERED // 2]
            kept = np.sort(kept[order])
        runs = list(self.known)
        self.known = _Numbers((runs[i], k) for k, i in enumerate(kept.tolist()))
        self.ids = self.ids[_ranges(self.starts[kept], self.lengths[kept])]
        # Uses fade, so that runs of earlier texts make way.
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _remember(self, runs: list[str]) -> None:
        """Encode runs that ``known`` has just numbered; equal pieces are merged once."""
        # A word of letters, with or without a space before it, is one piece.
        whole = np.fromiter((r.isalpha() or r[1:].isalpha() and r[0] == " " or r in self.specials
                             for r in runs), bool, len(runs))
        words, pieces = list(compress(runs, whole)), _Numbers()
        codes, ends = [], [0]
        for run in compress(runs, ~whole):
            codes += map(pieces.__getitem__, PIECES.findall(run))
            ends.append(len(codes))
        ids, sizes = self.merge(words + list(pieces))
        begins = np.cumsum(sizes) - sizes
        codes = np.array(codes, np.int64) + len(words)
        stops = np.append(0, np.cumsum(sizes[codes]))[ends]
        held = int(sizes[:len(words)].sum())
        starts, lengths = np.empty((2, len(runs)), np.int64)
        starts[whole], lengths[whole] = begins[:len(words)], sizes[:len(words)]
        starts[~whole], lengths[~whole] = held + stops[:-1], np.diff(stops)
        self.starts = np.append(self.starts, len(self.ids) + starts)
        self.lengths = np.append(self.lengths, lengths)
        self.uses = np.append(self.uses, np.zeros(len(runs), np.int64))
        self.ids = np.concatenate([self.ids, ids[:held], ids[_ranges(begins[codes], sizes[codes])]])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; -1 on a side means no symbol."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in a row, and how many each piece has."""
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in raw])
        width = np.maximum(2, 1 << np.ceil(np.log2(sizes)).astype(int))
        rows, found, lengths = [], [], []
        for size in np.unique(width).tolist():
            alike = np.flatnonzero(width == size)
            most = max(1, 1_000_000 // size)
            for i in range(0, len(alike), most):
                part = alike[i:i + most]
                ids, counts = self._merge([raw[r] for r in part.tolist()], size)
                rows.append(part)
                found.append(ids)
                lengths.append(counts)
        rows, found, lengths = map(np.concatenate, (rows, found, lengths))
        order = np.argsort(rows)
        starts = np.cumsum(lengths) - lengths
        for row, text in enumerate(pieces):
            if text in self.specials:
                found[starts[order[row]]] = self.specials[text]
                lengths[order[row]] = 1
        return found[_ranges(starts[order], lengths[order])], lengths[order]

    def _merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of at most ``size`` bytes, a power of two."""
        n, place = len(pieces), np.arange(size, dtype=np.int32)
        raw = np.frombuffer(b"".join([p.ljust(size, b"\0") for p in pieces]), np.uint8)
        lengths = np.array([len(p) for p in pieces])[:, None]
        # A row of symbols has one spare column before and after, for "no symbol".
        wide = size + 2
        ids = np.full((n, wide), -1, np.int32)
        symbols = np.full((n, size + 1), 256, np.int16)
        np.copyto(symbols[:, :-1], raw.reshape(n, size), where=place < lengths)
        ids[:, 1:-1] = np.append(self.byte_id, -1)[symbols[:, :-1]]
        after = np.tile(np.minimum(np.arange(1, wide + 1, dtype=np.int32), wide - 1), (n, 1))
        before = np.tile(np.maximum(np.arange(-1, wide - 1, dtype=np.int32), 0), (n, 1))
        rank = self.byte_ranks[symbols[:, :-1], symbols[:, 1:]]
        levels = [np.where(rank < NO_PAIR, rank * size + place, NO_PAIR)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        root = levels[-1].ravel()
        ids, after, before = ids.ravel(), after.ravel(), before.ravel()
        levels = [level.ravel() for level in levels]
        rows = np.flatnonzero(root < NO_PAIR)
        while len(rows):
            rank, at = np.divmod(root[rows], size)
            base = rows * wide
            at += base + 1
            gone = base + after[at]
            follower, leader = base + after[gone], base + before[at]
            ids[at] = self.merged[rank]
            ids[gone] = -1
            after[at] = follower - base
            before[follower] = at - base
            symbol = ids[at]
            # The pairs that begin at the leader, at the merged symbol and where one is gone.
            self._update(levels, size, rows, leader - base - 1, self._ranks(ids[leader], symbol))
            self._update(levels, size, rows, at - base - 1, self._ranks(symbol, ids[follower]))
            self._update(levels, size, rows, gone - base - 1, np.full(len(rows), NO_PAIR))
            rows = rows[root[rows] < NO_PAIR]
        kept = ids.reshape(n, wide) >= 0
        return ids[kept.ravel()], kept.sum(axis=1)

    @staticmethod
    def _update(levels: list[np.ndarray], size: int, rows: np.ndarray, place: np.ndarray,
                rank: np.ndarray) -> None:
        """Set one leaf in each row's tree and the minima above it; place -1 is no leaf."""
        if place.min() < 0:
            inside = place >= 0
            rows, place, rank = rows[inside], place[inside], rank[inside]
        node = rows * size + place
        levels[0][node] = np.where(rank < NO_PAIR, rank * size + place, NO_PAIR)
        for below, level in zip(levels, levels[1:]):
            level[node >> 1] = np.minimum(below[node], below[node ^ 1])
            node >>= 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; strings of special tokens are pieces of their own."""
        if not any(s in text for s in self.specials):
            return PIECES.findall(text)
        found = []
        for i, part in enumerate(self.split_specials.split(text)):
            found += [part] if i % 2 else PIECES.findall(part)
        return found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        ids, counts, part, chars = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], 0
        for i, text in enumerate(texts):
            part.append(text or "")
            chars += len(part[-1])
            if chars >= SLICE_CHARS or i == len(texts) - 1:
                found = self._encode(part)
                ids.append(found[0])
                counts.append(found[1])
                part, chars = [], 0
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > MAX_REMEMBERED:
            self._forget()
        runs, ends = [], [0]
        for text in texts:
            special = any(s in text for s in self.specials)
            runs += self.pieces(text) if special else RUNS.findall(text)
            ends.append(len(runs))
        codes = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        if len(self.known) > len(self.lengths):
            self._remember(list(islice(self.known, len(self.lengths), None)))
        self.uses += np.bincount(codes, minlength=len(self.uses))
        lengths = self.lengths[codes]
        stops = np.append(0, np.cumsum(lengths))
        return self.ids[_ranges(self.starts[codes], lengths)], np.diff(stops[ends])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of rows of ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.token_length[ids]
        data = self.token_bytes[_ranges(self.token_start[ids], lengths)].tobytes()
        stops = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(stops, stops[1:])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of ``path``, loaded once per Python worker."""
    return BytePairs(path)


def default_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, path: str) -> Column:
    """The token ids of a text column, as array<int>; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [byte_pairs(path).encode(texts.slice(i, SLICE_ROWS).to_pylist())
                 for i in range(0, max(1, len(texts)), SLICE_ROWS)]
        counts = np.concatenate([c for _, c in parts])
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets),
                                        pa.array(np.concatenate([i for i, _ in parts])))

    return ids_of(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids; null and empty arrays give an empty text."""
    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(rows), SLICE_ROWS):
            part = rows.slice(i, SLICE_ROWS)
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found.append(pa.array(byte_pairs(path).decode(part.flatten().to_numpy(), counts),
                                  pa.string()))
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return text_of(ids)


def tokenized(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with their token ids, in a column ``ids`` (replaced if there is one)."""
    return docs.withColumn("ids", encode(F.col("text"), path or default_vocabulary()))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, number of tokens, and digests of the ids and of the text decoded from them."""
    path = path or default_vocabulary()
    rows = tokenized(docs.select("doc_id", "text"), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read_documents(spark, tables_dir))
