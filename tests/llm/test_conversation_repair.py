"""Conversation repair against a search over all edits of each conversation."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from linecraft.llm import conversation_repair
from linecraft.llm.conversation_repair import (audit_conversations, repair_conversations,
                                               repair_report)

SCHEMA = "conv_id long, turn long, role string, text string, part int, n int"


def brute_repair(turns):
    """Faults and cheapest repair of (turn, role, text) rows, searched from the end."""
    turns = [(t, r or " ", " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1],
                              hashlib.md5(t[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    def after(done, role):
        """The shortest roles that go on like ``done`` and ``role``, None if nothing does."""
        both = done + role
        return (None if not re.fullmatch("s?(ua)*u?", both)
                else "ua" if both.endswith("ua") else both[-1])

    @lru_cache(None)
    def best(k, done, inserts=3):
        """Cost, edits and repaired turns from turn ``k`` on, after the roles ``done``."""
        options = []
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", done):
            options.append((0, "", ()))
        for name in ("user", "assistant"):
            if inserts and after(done, name[0]):
                cost, edits, rest = best(k, after(done, name[0]), inserts - 1)
                options.append((cost + 5, "I" + edits, ((name, ""),) + rest))
        if k < len(turns):
            _, role, text = turns[k]
            cost, edits, rest = best(k + 1, done)
            options.append((cost + 2, "D" + edits, rest))
            for name, edit, price in [(role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)]:
                if faults[k] not in ("blank", "duplicate") and after(done, name[0]):
                    cost, edits, rest = best(k + 1, after(done, name[0]))
                    price += 5 * (faults[k] == "truncated")
                    options.append((cost + price, edit + edits, ((name, text),) + rest))
        return min(options, default=(10 ** 9, "", ()))

    cost, audit, repaired = best(0, "")
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{r}:{x}" for r, x in repaired)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def made_up_conversations(n, longest, seed):
    """Invented turns with every kind of fault."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \t", None, "One. Two", "é?"]
    texts += [f"line {i}." for i in range(30)]
    for conv in range(n):
        for place in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            turn = draw.choice([place, place, place + draw.randint(0, 3), None])
            row = (conv, turn, role, draw.choice(texts), 1, 2)
            yield row
            if draw.random() < 0.1:
                yield row


@pytest.mark.parametrize("block", [1 << 17, 7])
def test_repairs_match_a_full_search(spark, monkeypatch, block):
    # Blocks of few turns cut conversations into parts; one task sees them all.
    rows = list(made_up_conversations(150, 12, seed=block))
    parts = conversation_repair._parts_of_task

    def in_blocks(batches):
        conversation_repair.BLOCK_TURNS = block
        for batch in parts(b.slice(i, block) for b in batches for i in range(0, b.num_rows, block)):
            yield batch

    monkeypatch.setattr(conversation_repair, "_parts_of_task", in_blocks)
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
               "repaired_sha256"]
    assert len(found) == 150
    for conv in range(150):
        expected = brute_repair([r[1:4] for r in rows if r[0] == conv])
        assert tuple(found[conv][c] for c in columns) == expected, conv


def test_repaired_turns_alternate_in_a_long_conversation(spark):
    rows = [(1, i, ["user", "user", "assistant"][i % 3], f"line {i}.", 0, 0) for i in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(turns)
    repaired = sorted(repair_conversations(turns, audits).collect(), key=lambda r: r["position"])
    assert [r["role"] for r in repaired] == ["user", "assistant"] * (len(repaired) // 2)
    assert len(repaired) >= 2000


def test_no_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "Hi.", 0, 0)], SCHEMA)
    assert repair_report(none).collect() == []
    assert repair_report(none.limit(0)).collect() == []
