"""Cheapest repair of the turn structure of conversations.

A sound conversation has an optional system turn and then user and assistant
turns in alternation. Turns can be kept (K, free), given the role that fits
(R, 1), deleted (D, 2) or inserted without text (I, 5). Blank turns and
repetitions must be deleted; a truncated turn that stays costs 5 more. Of the
cheapest repairs, the one whose edits are alphabetically first is taken.

Every turn is a symbol of its role and fault, and what a run of symbols does is
a matrix: the cost and edits that lead from each state of the structure to each
other one. Pairs of symbols that recur, in any conversation of a block, become
rules of a Re-Pair grammar; a rule's matrix is the min-plus product of its
parts' and is computed once. Edits are kept as ropes: an entry only remembers
the state between its two parts.

Ties need no texts either. An edit belongs to the turn it changes, inserted
turns to the next one, so the edits of a turn are never the beginning of other
edits of it, and different end states have different edits. A matrix therefore
ranks the entries of each row, and ranks decide ties of longer runs.

Turns are sorted over all tasks, so a very long conversation is shared by many;
the matrices of its parts are joined at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import WORD, stored

# States of a conversation: nothing yet, after system, after user, after assistant.
STATES = 4
ROLES = ("s", "u", "a")
AFTER_KEPT = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})
AFTER_FITTING = (2, 2, 3, 2)
FITTING_ROLE = ("user", "user", "assistant", "user")
CLOSING = ("", "II", "I", "")
LEGAL_PAIRS = ((0, 1), (1, 2), (2, 1))
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
# Symbols: role (system, user, assistant, other), plus 4 if truncated; 8 must go.
MUST_DELETE = 8
NEVER = 1 << 58

# Turns that a task handles at once, and the most rules of their grammar.
BLOCK_TURNS, MAX_RULES = 1 << 17, 256

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _symbol_edits(symbol: int, state: int) -> dict[int, tuple[int, str]]:
    """Cheapest cost and edits of one turn from ``state`` to each state after it."""
    found: dict[int, tuple[int, str]] = {}
    for inserted in range(STATES):
        base, edits = inserted * INSERT_COST, "I" * inserted
        options = [(base + DELETE_COST, edits + "D", state)]
        if symbol != MUST_DELETE:
            stay = base + TRUNCATED_COST * (symbol // 4)
            options.append((stay + REROLE_COST, edits + "R", AFTER_FITTING[state]))
            if state in AFTER_KEPT[symbol % 4]:
                options.append((stay, edits + "K", AFTER_KEPT[symbol % 4][state]))
        for cost, text, after in options:
            found[after] = min(found.get(after, (NEVER, "")), (cost, text))
        state = AFTER_FITTING[state]
    return found


def _row_ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each entry among those of its matrix row."""
    return keys.argsort(axis=-1, kind="stable").argsort(axis=-1, kind="stable")


def _joined(cost_a, rank_a, cost_b, rank_b):
    """Min-plus products of matrices: cost, rank and the state between the parts."""
    costs = np.minimum(cost_a[:, :, :, None] + cost_b[:, None, :, :], NEVER)
    between = (costs * STATES + rank_a[:, :, :, None]).argmin(axis=2)
    cost = np.take_along_axis(costs, between[:, :, None, :], axis=2)[:, :, 0]
    rows = np.arange(len(cost))[:, None, None]
    order = (np.take_along_axis(rank_a, between, axis=2) * STATES
             + rank_b[rows, between, np.arange(STATES)])
    return cost, _row_ranks(order + (cost >= NEVER) * STATES ** 2), between


class _Grammar:
    """Symbols, rules and the matrices of both."""

    def __init__(self):
        shape = (MUST_DELETE + 1, STATES, STATES)
        self.cost = np.full(shape, NEVER, dtype=np.int64)
        self.edits, ranked = {}, np.full(shape, 99)
        for symbol in range(MUST_DELETE + 1):
            for state in range(STATES):
                found = _symbol_edits(symbol, state)
                for place, after in enumerate(sorted(found, key=lambda s: found[s][1])):
                    self.cost[symbol, state, after] = found[after][0]
                    self.edits[symbol, state, after] = found[after][1]
                    ranked[symbol, state, after] = place
        self.rank = _row_ranks(ranked)
        self.between = np.zeros(shape, dtype=np.int64)
        self.parts = [(-1, -1)] * len(self.cost)

    def add(self, left: np.ndarray, right: np.ndarray) -> int:
        """Add a rule for each pair of parts; returns the first one's number."""
        first = len(self.parts)
        new = _joined(self.cost[left], self.rank[left], self.cost[right], self.rank[right])
        self.cost, self.rank, self.between = (
            np.concatenate(p) for p in zip((self.cost, self.rank, self.between), new))
        self.parts.extend(zip(left.tolist(), right.tolist()))
        return first

    def text(self, node: int, start: int, end: int) -> str:
        """The edits of a node between two states, remembered for all conversations."""
        key = (node, start, end)
        if key not in self.edits:
            (left, right), middle = self.parts[node], int(self.between[key])
            self.edits[key] = self.text(left, start, middle) + self.text(right, middle, end)
        return self.edits[key]

    def reduce(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One node for each run of symbols; ``last`` marks where runs end."""
        size = MUST_DELETE + 1 + MAX_RULES
        for _ in range(MAX_RULES):
            pairs = (symbols[:-1] * size + symbols[1:])[~last[:-1]]
            if not len(pairs):
                break
            uses = np.bincount(pairs)
            left, right = divmod(int(uses.argmax()), size)
            at = np.flatnonzero((symbols[:-1] == left) & (symbols[1:] == right) & ~last[:-1])
            if left == right:
                at = at[_places(np.diff(at, prepend=-9) != 1) % 2 == 0]
            if len(at) < 2:
                break
            rule = self.add(np.array([left]), np.array([right]))
            symbols, last = _replace(symbols, last, at, rule)
        while not last.all():
            start = np.concatenate([[True], last[:-1]])
            at = np.flatnonzero((_places(start) % 2 == 0) & ~last)
            pairs, which = np.unique(np.stack([symbols[at], symbols[at + 1]]), axis=1,
                                     return_inverse=True)
            symbols, last = _replace(symbols, last, at, self.add(*pairs) + which.ravel())
        return symbols


def _places(start: np.ndarray) -> np.ndarray:
    """Each element's place in its run, from 0; ``start`` marks where runs begin."""
    at = np.arange(len(start))
    return at - np.maximum.accumulate(np.where(start, at, 0))


def _replace(symbols, last, at, new):
    """Put ``new`` for the symbols at ``at`` and after them."""
    symbols, last = symbols.copy(), last.copy()
    symbols[at], last[at] = new, last[at + 1]
    return np.delete(symbols, at + 1), np.delete(last, at + 1)


PART_SCHEMA = """conv_id long, part long, whole boolean, blank long, duplicate long, truncated long,
    illegal long, first_role int, last_role int, turns long, first_turn long, last_turn long,
    cost array<long>, rank array<int>, audit array<string>"""


def _closed(cost: np.ndarray, rank: np.ndarray) -> tuple[int, int]:
    """Best last state and total cost, given the entries of the first state's row."""
    total = cost + np.array([len(t) * INSERT_COST for t in CLOSING])
    end = int(np.lexsort((rank, total))[0])
    return end, int(total[end])


def _parts(turns: pd.DataFrame, part: int) -> pd.DataFrame:
    """Summary and matrix of each conversation in a block of sorted turns.

    The first and last conversation may go on in other blocks and keep all
    matrix entries; the others are complete and keep their cost and edits.
    """
    conv, n, role = (turns[c].to_numpy() for c in ("conv_id", "n", "role_no"))
    blank, again, cut = (turns[c].to_numpy(bool) for c in ("blank", "again", "truncated"))
    dated, turn = turns["dated"].to_numpy(bool), turns["turn_no"].to_numpy()
    new = np.concatenate([[True], conv[1:] != conv[:-1]])
    starts, ends = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1

    before = np.concatenate([[0], role[:-1]])
    legal = np.isin(before * 4 + role, [a * 4 + b for a, b in LEGAL_PAIRS])
    fresh = dated & (new | (turn != np.roll(turn, 1)) | ~np.roll(dated, 1))
    kept = ~blank & ~again
    sums = {"blank": n * blank, "duplicate": (n - kept) * ~blank, "truncated": kept & cut,
            "illegal": n - 1 + (~new & ~legal), "turns": fresh}
    out = pd.DataFrame({"conv_id": conv[starts], "part": part,
                        **{k: np.add.reduceat(v.astype(np.int64), starts)
                           for k, v in sums.items()}})
    out["first_role"], out["last_role"] = role[starts], role[ends]
    # Turns without a number sort first.
    low = np.where(dated, turn, np.iinfo(np.int64).max)
    out["first_turn"] = np.minimum.reduceat(low, starts)
    out["last_turn"] = turn[ends]

    at = np.cumsum(n) - n
    symbols = np.full(int(n.sum()), MUST_DELETE, dtype=np.int64)
    symbols[at[kept]] = (role + 4 * cut)[kept]
    last = np.zeros(len(symbols), dtype=bool)
    last[(at + n - 1)[ends]] = True
    grammar = _Grammar()
    nodes = grammar.reduce(symbols, last)

    cost, rank = grammar.cost[nodes], grammar.rank[nodes]
    rows = {"whole": [], "cost": [], "rank": [], "audit": []}
    for k, node in enumerate(nodes.tolist()):
        whole = 0 < k < len(nodes) - 1
        if whole:
            end, total = _closed(cost[k, 0], rank[k, 0])
            found = [total], [0], [grammar.text(node, 0, end) + CLOSING[end]]
        else:
            found = cost[k].ravel().tolist(), rank[k].ravel().tolist(), [
                grammar.text(node, i, j) if cost[k, i, j] < NEVER else None
                for i in range(STATES) for j in range(STATES)]
        for name, value in zip(rows, (whole, *found)):
            rows[name].append(value)
    return out.assign(**rows)


def _parts_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to the parts of conversations, block by block."""
    columns = [c.split()[0] for c in PART_SCHEMA.split(",")]
    part = TaskContext.get().partitionId() << 32
    held, size = [], 0

    def finish():
        turns = pa.Table.from_batches(held).to_pandas()
        return pa.RecordBatch.from_pandas(
            _parts(turns, part)[columns], schema=_PART_ARROW, preserve_index=False)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= BLOCK_TURNS:
            yield finish()
            held, size, part = [], 0, part + 1
    if held:
        yield finish()


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
                "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
                "array<string>": pa.list_(pa.string())}
_PART_ARROW = pa.schema([(c.split()[0], _ARROW_TYPES[c.split()[1]])
                         for c in PART_SCHEMA.split(",")])

CHOICE_SCHEMA = """conv_id long, part long, entry int, closing string, total long, gaps long,
    blank long, duplicate long, truncated long, illegal long"""


def _choose(parts: pd.DataFrame) -> pd.DataFrame:
    """Which matrix entry each part of one conversation contributes, and its sums."""
    parts = parts.sort_values("part")
    shape = (1, STATES, STATES)
    costs = [np.array(c).reshape(shape) for c in parts["cost"]]
    ranks = [np.array(r).reshape(shape) for r in parts["rank"]]
    cost, rank, between = costs[0], ranks[0], []
    for c, r in zip(costs[1:], ranks[1:]):
        cost, rank, middle = _joined(cost, rank, c, r)
        between.append(middle[0, 0])
    state, total = _closed(cost[0, 0], rank[0, 0])
    closing, entries = CLOSING[state], []
    for middle in [*reversed(between), np.zeros(STATES, dtype=np.int64)]:
        entries.append(int(middle[state]) * STATES + state)
        state = int(middle[state])

    dated = parts[parts["turns"] > 0]
    turns = int(parts["turns"].sum())
    seams = zip(dated["last_turn"].tolist(), dated["first_turn"].tolist()[1:])
    turns -= sum(a == b for a, b in seams)
    gaps = dated["last_turn"].max() - dated["first_turn"].min() + 1 - turns if len(dated) else 0
    roles = zip(parts["last_role"].tolist(), parts["first_role"].tolist()[1:])
    illegal = int(parts["illegal"].sum()) + sum(pair not in LEGAL_PAIRS for pair in roles)
    return pd.DataFrame({
        "conv_id": parts["conv_id"], "part": parts["part"], "entry": entries[::-1],
        "closing": closing, "total": total, "gaps": int(gaps), "illegal": illegal,
        **{c: int(parts[c].sum()) for c in ("blank", "duplicate", "truncated")}})[
            [c.split()[0] for c in CHOICE_SCHEMA.split(",")]]


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with sort keys that are never null."""
    return rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").isNotNull().alias("dated"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn_no"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))


ORDER = ("conv_id", "dated", "turn_no", "role", "digest")


def _role_number(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    number = F.lit(len(ROLES))
    for i, letter in enumerate(ROLES):
        number = F.when(initial == letter, i).otherwise(number)
    return number


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows(conv_id, turn, role, text)``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    missing turn numbers, turns by their first fault, neighbouring roles that do
    not fit, and the repair's cost and edits. Turns are taken by number, those
    without one first, equal numbers by role and by a digest of the text. A null
    role or text reads as one space; turns without ``conv_id`` belong to no
    conversation. No rows give no rows; further columns are ignored.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    light = _turns(rows).select(
        *ORDER, _role_number(F.col("role")).alias("role_no"),
        (~F.col("text").rlike(WORD)).alias("blank"),
        (~end.isin(".", "!", "?")).alias("truncated"))
    # Equal turns meet as one row with a count, so no text is too frequent.
    turns = light.groupBy(*light.columns).agg(F.count("*").alias("n"))
    first = turns.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct("dated", "turn_no")).alias("first")).select(
            "conv_id", "role", "digest", "first.*", F.lit(False).alias("again"))
    turns = (turns.join(first, list(ORDER), "left")
             .withColumn("again", F.coalesce("again", F.lit(True)))
             .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).drop("role", "digest"))
    parts = stored(turns.mapInArrow(_parts_of_task, PART_SCHEMA), "conversation-parts")

    sums = ["blank", "duplicate", "truncated", "illegal"]
    gaps = F.when(F.col("turns") > 0, F.col("last_turn") - F.col("first_turn") + 1
                  - F.col("turns")).otherwise(0)
    whole = parts.where("whole").select(
        "conv_id", gaps.alias("gaps"), *sums, F.col("cost")[0].alias("cost"),
        F.col("audit")[0].alias("audit"))
    split = parts.where("not whole")
    chosen = split.drop("whole", "audit").groupBy("conv_id").applyInPandas(_choose, CHOICE_SCHEMA)
    pieces = chosen.join(split.select("conv_id", "part", "audit"), ["conv_id", "part"]).select(
        "conv_id", "gaps", *sums, "total", "closing",
        F.struct("part", F.get("audit", F.col("entry")).alias("edits")).alias("piece"))
    joined = pieces.groupBy("conv_id", "gaps", *sums, F.col("total").alias("cost"), "closing").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"))
    return whole.unionByName(joined.select(
        "conv_id", "gaps", *sums, "cost",
        F.concat(F.array_join("pieces.edits", ""), "closing").alias("audit")))


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted turns; each conversation's edits come before its turns."""
    conv, edits, at, state, place = None, "", 0, 0, 0
    out: list[tuple] = []

    def inserted():
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            out.append((conv, place, FITTING_ROLE[state], ""))
            at, state, place = at + 1, AFTER_FITTING[state], place + 1

    def flush():
        columns = list(zip(*out)) or [[]] * 4
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(),
                                                      pa.string()))],
            names=["conv_id", "position", "role", "text"])

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                inserted()
                conv, edits, at, state, place = conv_id, text, 0, 0, 0
                continue
            inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            if edit == "K":
                state = AFTER_KEPT[ROLES.index(role[0])][state]
            else:
                role, state = FITTING_ROLE[state], AFTER_FITTING[state]
            out.append((conv, place, role, text))
            place += 1
        yield flush()
    inserted()
    yield flush()


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id, position, role, text``, by the edits in ``audits``.

    ``audits`` comes from ``audit_conversations`` of the same rows. Each
    conversation streams through one task in order, a batch at a time.
    """
    turns = _turns(rows).select(*ORDER, F.lit(True).alias("is_turn"), "text")
    edits = audits.select("conv_id", F.lit(False).alias("dated"), F.lit(0).cast("long").alias("turn_no"),
                          F.lit("").alias("role"), F.lit("").alias("digest"),
                          F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    return (turns.unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])
            .select("conv_id", "is_turn", "role", "text")
            .mapInArrow(_repaired_turns, "conv_id long, position long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update((f"{role}:{text}" if position == 0 else f"\n{role}:{text}").encode())
        yield _digest_batch(done)
    yield _digest_batch([(conv, digest.hexdigest())] if digest else [])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
        names=["conv_id", "repaired_sha256"])


def repair_report(rows: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, the digest of the repaired text.

    That text has a line ``role:text`` for each turn; without turns it is empty.
    """
    audits = stored(audit_conversations(rows), "conversation-audits")
    digests = repair_conversations(rows, audits).mapInArrow(
        _digests, "conv_id long, repaired_sha256 string")
    return audits.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
