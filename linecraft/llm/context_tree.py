"""Language-model scores of texts by context-tree weighting.

A text is a sequence of words, lower-cased in A-Z, each ended by a space, and
an end sign. Each byte is eight binary decisions. In every context, that is
the last bytes of the text, across words, a decision has a
Krichevsky-Trofimov estimate from its counts, and the context tree mixes the
estimates of all depths by how well each depth coded the training texts.

The tree has every context of every training text. Texts are counted and scored
in blocks, which are stored once. The distinct contexts of a block are dealt out
to shelves by their last TOP bytes, so a shelf holds whole subtrees, weighted in
one task. Only the contexts of up to TOP bytes, whose number is bounded, are
gathered to join the subtrees. Words are counted on shelves of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import fold, read_documents, stored, text_bytes

DEPTH, TOP = 7, 3
# Bytes of text in a block, in a part of it that is sorted at once, and for each shelf.
BLOCK_BYTES, PART_BYTES, SHELF_BYTES = 12_000_000, 1_000_000, 4_000_000
MAX_SHELVES = 4096
HELD_OUT_FOLD, FOLDS = 2, 7
END = b"\0"
# Counts below this have their estimates worked out once.
FEW = 256
U8 = np.uint64(8)
# For hashes of words: a number for each byte, and the factor from one place to the next.
BYTE_NUMBERS = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
REST = np.uint64(8 * (8 - TOP))
LOW = np.uint64(255)


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words, then the end sign."""
    words = text_bytes(text).lower().split()
    if END in words:
        words = [w if w != END else b"\0\0" for w in words]
    return [*words, END]


def followers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with its context, and the text that it is in.

    The highest byte of a value is the one just before the coded byte, the next
    the one before that, and the lowest the coded byte. So values that share an
    ending of their contexts are neighbours. Before a text are end signs.
    """
    values, sizes, _, _ = _coded(_normalised(texts))
    return values, np.repeat(np.arange(len(sizes)), sizes)


def _normalised(texts: list[str | None]) -> pa.Array:
    """Texts as they are coded, after the end signs that stand before them."""
    return pa.array([END * DEPTH + b" ".join(tokens(t)) for t in texts], pa.binary())


def _coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The values of ``followers`` with their number in each text, and hashes of all tokens
    with theirs."""
    stops = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[stops[0]:stops[-1]]
    stops = stops.astype(np.int64) - stops[0]
    # Read backwards, the eight bytes before a byte are one big-endian number.
    before = np.ndarray(len(data), ">u8", data[::-1].tobytes() + bytes(8), 1, (1,))[::-1]
    coded = np.ones(len(data), bool)
    coded[(stops[:-1, None] + np.arange(DEPTH)).ravel()] = False
    values = before.astype(np.uint64)
    values &= ~LOW
    values |= data

    space = data == ord(" ")
    spaces = np.flatnonzero(space)
    first = np.sort(np.append(stops[:-1] + DEPTH, spaces + 1))
    last = np.sort(np.append(stops[1:], spaces))
    starts = np.append(0, first)
    place = np.arange(len(data), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(data))))
    factors = np.cumprod(np.full(int(place.max(initial=0)) + 1, FACTOR))
    until = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_NUMBERS[data] * factors[place], out=until[1:])
    hashes = until[last] - until[first]
    hashes ^= hashes >> np.uint64(32)
    n_tokens = np.diff(np.searchsorted(spaces, stops)) + 1
    return values[coded], np.diff(stops) - DEPTH, hashes, n_tokens


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    x = x.astype(float)
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - shift


def _block(n: np.ndarray) -> np.ndarray:
    """Log probability of sequences with n[:, 0] zeros and n[:, 1] ones under the KT estimate."""
    return (_log_gamma(n[:, 0] + 0.5) + _log_gamma(n[:, 1] + 0.5) - np.log(np.pi)
            - _log_gamma(n.sum(axis=1) + 1))


@cache
def _few_blocks() -> np.ndarray:
    """``_block`` of all pairs of counts below FEW."""
    return _block(np.indices((FEW, FEW)).reshape(2, -1).T).reshape(FEW, FEW)


def _blocks(counts: np.ndarray) -> np.ndarray:
    """``_block`` of whole counts, most of which are few."""
    few = np.minimum(counts, FEW - 1).astype(np.int32)
    out = _few_blocks().ravel()[few[:, 0] * FEW + few[:, 1]]
    many = np.flatnonzero((counts[:, 0] >= FEW) | (counts[:, 1] >= FEW))
    out[many] = _block(counts[many])
    return out


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place of each value among them.

    The stable sort is the quick one for values that consist of sorted runs.
    """
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.ones(len(values), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(first) - 1
    return ordered[first], place


def _shorter(nodes: np.ndarray) -> np.ndarray:
    """The same decisions in the contexts that are one byte shorter."""
    return ((nodes >> np.uint64(16)) << U8) | (nodes & LOW)


def _prefix(values: np.ndarray, bit: int) -> np.ndarray:
    """The bits of the coded byte before ``bit``, after a leading 1."""
    return np.uint64(1 << bit) | ((values & LOW) >> np.uint64(8 - bit))


class Level:
    """Decisions in contexts of one depth: counts, weighted log probability, and the share of
    the weight that stays at this depth."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, below: np.ndarray | None = None):
        self.nodes, inverse = _distinct(nodes)
        size = len(self.nodes)
        self.counts = np.stack([np.bincount(inverse, counts[:, i], size) for i in (0, 1)], 1)
        self.mixed = _blocks(self.counts)
        self.stay = np.ones(size)
        if below is not None:
            self.weigh(np.bincount(inverse, below, size))

    def weigh(self, below: np.ndarray) -> None:
        """Mix the estimates of this depth with what all longer contexts make of the same texts."""
        alone = self.mixed - np.log(2)
        self.mixed = np.logaddexp(alone, below - np.log(2))
        self.stay = np.exp(alone - self.mixed)

    def above(self) -> Level:
        return Level(_shorter(self.nodes), self.counts, self.mixed)

    def mix(self, base: np.ndarray, weight: np.ndarray, shorter: np.ndarray) -> tuple:
        """What this depth leaves to longer contexts, and the probability of a one.

        A decision not seen in a context is taken by a shorter one.
        """
        total = self.counts[:, 0] + self.counts[:, 1]
        one = weight * ((self.counts[:, 1] + 0.5) / (total + 1))
        return (base + self.stay * one, weight * (1 - self.stay),
                np.where(total > 0, base + one, shorter))


def _sums(n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs that start at ``first``."""
    until = np.append(0.0, np.cumsum(n))
    return np.diff(until[np.append(first, len(n))])


class Branches(Level):
    """A level of a subtree, from its sorted contexts with their coded bytes.

    Decisions on one bit are runs of these values, so they need no sorting.
    """

    def __init__(self, values: np.ndarray, n: np.ndarray):
        self.values, self.n = values, n
        self.first, self.place, nodes, zeros, ones = [], [], [], [], []
        size = 0
        for bit in range(8):
            start = np.ones(len(values), bool)
            key = values >> np.uint64(8 - bit)
            np.not_equal(key[1:], key[:-1], out=start[1:])
            first = np.flatnonzero(start)
            self.first.append(first)
            self.place.append(np.cumsum(start, dtype=np.int32) + np.int32(size - 1))
            size += len(first)
            nodes.append((values[first] & ~LOW) | _prefix(values[first], bit))
            one = n * ((values >> np.uint64(7 - bit)) & np.uint64(1)).astype(float)
            ones.append(_sums(one, first))
            zeros.append(_sums(n, first) - ones[-1])
        self.nodes = np.concatenate(nodes)
        self.counts = np.stack([np.concatenate(zeros), np.concatenate(ones)], 1)
        self.mixed = np.where(self.counts[:, 0] + self.counts[:, 1] > 0, _blocks(self.counts), 0)
        self.stay = np.ones(size)

    def above(self) -> Branches:
        shorter, inverse = _distinct(_shorter(self.values))
        upper = Branches(shorter, np.bincount(inverse, self.n, len(shorter)))
        self.parent = np.concatenate(
            [place[inverse[first]] for place, first in zip(upper.place, self.first)])
        upper.weigh(np.bincount(self.parent, self.mixed, len(upper.nodes)))
        return upper


def subtree(values: np.ndarray, n: np.ndarray) -> list[Branches]:
    """Levels TOP to DEPTH from counts of distinct, sorted contexts with their coded bytes.

    Values with a count of zero change no estimate.
    """
    levels = [Branches(values, n.astype(float))]
    while len(levels) <= DEPTH - TOP:
        levels.insert(0, levels[0].above())
    return levels


class Crown:
    """The contexts of fewer than TOP bytes, and what they leave to those of TOP bytes."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, mixed: np.ndarray):
        levels = [Level(_shorter(nodes), counts, mixed)]
        while len(levels) < TOP:
            levels.insert(0, levels[0].above())
        size = len(levels[0].nodes)
        left = levels[0].mix(np.zeros(size), np.ones(size), np.full(size, 0.5))
        self.levels = [(levels[0].nodes, left)]
        for upper, lower in zip(levels, levels[1:]):
            at = np.searchsorted(upper.nodes, _shorter(lower.nodes))
            left = lower.mix(*[part[at] for part in left])
            self.levels.append((lower.nodes, left))

    def leaves(self, nodes: np.ndarray) -> list[np.ndarray]:
        """What is left to decisions in contexts of TOP bytes by the longest known shorter ones."""
        out = [np.zeros(len(nodes)), np.ones(len(nodes)), np.full(len(nodes), 0.5)]
        rest = np.arange(len(nodes))
        for known, left in reversed(self.levels):
            nodes = _shorter(nodes)
            if len(known) and len(rest):
                at = np.minimum(np.searchsorted(known, nodes), len(known) - 1)
                hit = known[at] == nodes
                for whole, part in zip(out, left):
                    whole[rest[hit]] = part[at[hit]]
                rest, nodes = rest[~hit], nodes[~hit]
        return out

    def log_probability(self, values: np.ndarray, levels: list[Branches]) -> np.ndarray:
        """log10 of the probability of each coded byte in its context."""
        known = levels[-1]
        if not np.array_equal(values, known.values):
            every, place = _distinct(np.append(known.values, values))
            n = np.bincount(place[:len(known.n)], known.n, len(every))
            return self.log_probability(every, subtree(every, n))[place[len(known.n):]]
        left = levels[0].mix(*self.leaves(levels[0].nodes))
        for level in levels[1:]:
            left = level.mix(*[part[level.parent] for part in left])
        out = np.ones(len(values))
        for bit, place in enumerate(known.place):
            one = left[2][place]
            out *= np.where((values >> np.uint64(7 - bit)) & np.uint64(1), one, 1 - one)
        return np.log10(out)


def _squeezed(values: np.ndarray) -> bytes:
    """The array compressed byte by byte, since sorted values share their high bytes."""
    raw = values.view(np.uint8)
    planes = b"".join(raw[i::values.itemsize].tobytes() for i in range(values.itemsize))
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueezed(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(planes, np.uint8).reshape(size, -1)
    raw = np.empty(planes.size, np.uint8)
    for i, plane in enumerate(planes):
        raw[i::size] = plane
    return raw.view(kind)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of about BLOCK_BYTES of text, each compressed as a whole."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            part = batch.slice(start, 100)
            texts = _normalised(part.column("text").to_pylist())
            held.append(pa.RecordBatch.from_arrays(
                [part.column("doc_id"), texts, part.column("learned")], names=["doc_id", "text", "learned"]))
            size += texts.nbytes
            if size >= BLOCK_BYTES:
                yield _text_block(held, size)
                held, size = [], 0
    if held:
        yield _text_block(held, size)


def _text_block(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    table, sink = pa.Table.from_batches(held).combine_chunks(), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays(
        [pa.array([size], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
        names=["size", "texts"])


def _parts(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    """The texts in parts of about PART_BYTES."""
    texts = texts.combine_chunks()
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // PART_BYTES
    starts = np.unique(part, return_index=True)[1].tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, stop - start)


def _by_shelf(keys: np.ndarray, shelves: int) -> tuple[np.ndarray, np.ndarray]:
    """The shelf of each key, and the order that puts shelves together."""
    shelf = ((keys * FACTOR >> np.uint64(32)) % np.uint64(shelves)).astype(np.uint16)
    return shelf, np.argsort(shelf, kind="stable")


def _shelved(values: np.ndarray, keys: np.ndarray, n: np.ndarray, block: int, shelves: int,
             words: bool) -> pa.Table:
    """Sorted values and their counts, one row for each shelf. Shelves of words are negative."""
    shelf, order = _by_shelf(keys, shelves)
    values, n = values[order], n[order].astype(np.uint32)
    found, start = np.unique(shelf[order], return_index=True)
    pieces = list(zip(start.tolist(), [*start[1:].tolist(), len(values)]))
    numbers = found.astype(np.int32)
    return pa.table({
        "shelf": pa.array(-1 - numbers if words else numbers),
        "block": pa.array(np.full(len(found), block, np.int64)),
        "contexts": pa.array([_squeezed(values[a:b]) for a, b in pieces], pa.binary()),
        "n": pa.array([n[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in pieces], pa.binary())})


def _summed(values: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, with the sums of their counts."""
    keys = np.concatenate(values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(np.concatenate(n)[order], first)


def _block_counts(table: pa.Table, shelves: int) -> Iterator[pa.Table]:
    """The distinct contexts and words of a block, with their counts in its training texts."""
    block, found = table.column("block")[0].as_py(), ([], [], [], [])
    for known in (True, False):
        for part in _parts(table.filter(pc.equal(table.column("learned"), known)).column("text")):
            values, _, words, _ = _coded(part)
            for i, keys in enumerate((values, words)):
                distinct, n = np.unique(keys, return_counts=True)
                found[2 * i].append(distinct)
                found[2 * i + 1].append((n * known).astype(np.uint32))
    contexts, n = _summed(*found[:2])
    yield _shelved(contexts, contexts >> REST, n, block, shelves, False)
    words, n = _summed(*found[2:])
    yield _shelved(words, words, n, block, shelves, True)


def _block_contexts(table: pa.Table) -> pa.Table:
    """The distinct contexts of a block of plain texts."""
    texts = _normalised(table.column("text").to_pylist())
    return next(_block_counts(table.set_column(table.column_names.index("text"), "text", texts), 1))


def _opened(data: bytes, block: int) -> pa.Table:
    table = pa.ipc.open_stream(data).read_all()
    return table.append_column("block", pa.array(np.full(table.num_rows, block, np.int64)))


def _counted(shelves: int):
    """Contexts and words of each block, by shelf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                for table in _block_counts(_opened(texts.as_buffer(), block), shelves):
                    yield from table.to_batches()
    return run


def _chunks(batches: Iterator[pa.RecordBatch]):
    """Each shelf of sorted rows: its number, blocks, where these end, distinct values, the
    place of each block's values among them, and counts."""
    rows = (row for batch in batches for row in zip(*[batch.column(i).to_pylist() for i in range(4)]))
    for shelf, group in groupby(rows, lambda row: row[0]):
        _, blocks, contexts, counts = zip(*group)
        n = np.concatenate([np.frombuffer(c, np.uint8).reshape(4, -1) for c in counts], 1)
        distinct, place = _distinct(np.concatenate([_unsqueezed(c, np.uint64) for c in contexts]))
        total = np.bincount(place, np.ascontiguousarray(n.T).view(np.uint32).ravel(), len(distinct))
        yield shelf, blocks, np.cumsum([len(c) // 4 for c in counts]), distinct, place, total


SHELF = ("shelf int, contexts binary, n binary, blocks array<long>, members array<binary>, "
         "known long, total long, node binary, counts binary, mixed binary")


def _shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shelf: distinct values, counts, which values each block has, and the
    decisions in contexts of TOP bytes, weighted over all longer ones."""
    for shelf, blocks, stops, distinct, place, total in _chunks(batches):
        members = []
        for own in np.split(place, stops[:-1]):
            member = np.zeros(len(distinct), bool)
            member[own] = True
            members.append(_squeezed(np.packbits(member)))
        roots = [None] * 3
        if shelf >= 0:
            root = subtree(distinct[total > 0], total[total > 0])[0]
            roots = [root.nodes.tobytes(), root.counts.tobytes(), root.mixed.tobytes()]
        row = [shelf, _squeezed(distinct), _squeezed(total.astype(np.int64)), blocks, members,
               int((total > 0).sum()), int(total.sum()), *roots]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary()),
                 pa.int64(), pa.int64(), *[pa.binary()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)],
                                         names=[part.split()[0] for part in SHELF.split(", ")])


def _answers(crown: Crown):
    """For each block its contexts' log probabilities and its words' counts, in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shelf, contexts, n, blocks, members in zip(*[c.to_pylist() for c in batch.columns]):
                values, answer = _unsqueezed(contexts, np.uint64), _unsqueezed(n, np.int64)
                if shelf >= 0:
                    answer = crown.log_probability(values, subtree(values, answer)).astype(np.float32)
                own = [np.unpackbits(_unsqueezed(m, np.uint8), count=len(values)).view(bool)
                       for m in members]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shelf] * len(blocks), pa.int32()), pa.array(blocks, pa.int64()),
                     pa.array([_squeezed(answer[member]) for member in own], pa.binary())],
                    names=["shelf", "block", "answers"])
    return run


def _in_order(keys: np.ndarray, shelves: int, answers: pa.Table, kind: type) -> np.ndarray:
    """The answer for each of a block's sorted values."""
    out = np.empty(len(keys), kind)
    out[_by_shelf(keys, shelves)[1]] = np.concatenate(
        [_unsqueezed(a, kind) for a in answers.column("answers").to_pylist()])
    return out


def _sorted_part(keys: np.ndarray, sizes: np.ndarray) -> tuple:
    """Distinct keys, how often each occurs, and the texts of all keys in sorted order."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.int32), owner


def _merged(parts: list[tuple]) -> np.ndarray:
    """The distinct keys of all parts. Sorting them takes less memory than a hash table."""
    keys = np.concatenate([part[0] for part in parts])
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _block_scores(shelves: int):
    """Token counts, what the words add to the base, and the score of each text of a block."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        table = _opened(blocks.column("texts")[0].as_buffer(), 0)
        contexts, words, n_tokens = [], [], []
        for part in _parts(table.column("text")):
            values, sizes, hashes, n = _coded(part)
            contexts.append(_sorted_part(values, sizes))
            words.append(_sorted_part(hashes, n))
            n_tokens.append(n)
        of_words = pc.less(answers.column("shelf"), 0)
        distinct = _merged(contexts)
        logs = _in_order(distinct >> REST, shelves, answers.filter(pc.invert(of_words)).sort_by("shelf"),
                         np.float32)
        score = _text_sums(contexts, distinct, logs)
        distinct = _merged(words)
        n = _in_order(distinct, shelves, answers.filter(of_words).sort_by([("shelf", "descending")]),
                      np.int64)
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.concatenate(n_tokens),
                         "n_known": _text_sums(words, distinct, n > 0).astype(np.int64),
                         "base": _text_sums(words, distinct, np.log10(n + 1.0)), "score": score})
    return run


def _text_sums(parts: list[tuple], distinct: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """The sum of the answers to all keys of each text."""
    return np.concatenate([
        np.bincount(owner, np.repeat(answers[np.searchsorted(distinct, keys)], times))
        for keys, times, owner in parts])


def scored(docs: DataFrame, learned) -> DataFrame:
    """doc_id, token counts, base_score and score of every document.

    ``learned`` selects the training texts.
    ``base_score`` is that of single words with one added to each count. Null
    and empty texts have the end sign only.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = stored(texts.mapInArrow(_text_blocks, "size long, texts binary").withColumn(
        "block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    shelves = min(size // SHELF_BYTES + 1, MAX_SHELVES)
    counted = blocks.select("block", "texts").mapInArrow(
        _counted(shelves), "shelf int, block long, contexts binary, n binary")
    table = stored(counted.repartition("shelf").sortWithinPartitions("shelf").mapInArrow(
        _shelves, SHELF), "contexts")
    tokens_known = table.filter("shelf < 0").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("known"), F.lit(0)).alias("v")).first()
    roots = table.filter("shelf >= 0").select("node", "counts", "mixed").toPandas()
    node, counts, mixed = [np.frombuffer(b"".join(roots[name]), kind) for name, kind in
                           (("node", np.uint64), ("counts", float), ("mixed", float))]
    answers = table.select("shelf", "contexts", "n", "blocks", "members").mapInArrow(
        _answers(Crown(node, counts.reshape(-1, 2), mixed)), "shelf int, block long, answers binary")
    found = blocks.select("block", "texts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _block_scores(shelves), "doc_id long, n_tokens long, n_known long, base double, score double")
    share = F.log10(F.lit(float(tokens_known["n"] + tokens_known["v"] + 1)))
    return found.select("doc_id", "n_tokens", "n_known",
                        F.lit(tokens_known["n"]).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those outside the held-out fold."""
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    found = scored(read_documents(spark, tables_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
