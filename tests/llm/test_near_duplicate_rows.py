"""Rows that share an id, repeated rows and empty texts in the search for near duplicates."""

from collections import Counter

from linecraft.llm.shingle_join import one_of_each_group

TEXT = " ".join(f"word{i}" for i in range(60))


def test_rows_of_one_id_are_told_apart_by_their_text(documents):
    rows = [(1, TEXT, "a"), (1, "quite another text of its own, with words", "a"),
            (2, TEXT + " end", "b"), (3, "short", "b"), (3, "short", "b"), (None, TEXT, "c"),
            (4, None, "c"), (5, None, "c"), (6, "", None), (7, " ", None)]
    docs = documents(rows)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        (i, t) for i, t, _ in [*rows[:2], rows[3], *rows[6:]])
    assert one_of_each_group(docs.limit(0)).collect() == []
