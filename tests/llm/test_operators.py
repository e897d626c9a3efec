"""The document operators against brute-force answers, round trips and odd rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linecraft.llm import (bpe, context_tree, multiset_hash, outlier_rules, quality_classifier,
                           shingle_join, source_mixing, substring_dedup, token_counts, toxicity)
from pyspark.sql import functions as F

SPECIAL = list(" \t\n\r\x0b\x85\xa0abcéßΣ1½'’.,<|endoftext|>́　😀中")


def odd_texts(n, seed=5):
    draw = random.Random(seed)
    return ["", "<|endoftext|>x  <|endoftext|>", "a" * 3000] + [
        "".join(draw.choices(SPECIAL, k=draw.randint(1, 60))) for _ in range(n)]


def test_byte_pairs_match_the_library():
    path, texts = bpe.default_vocabulary(), odd_texts(3000)
    library = Tokenizer.from_file(path)
    ids, counts = bpe.BytePairs(path).encode(texts)
    found = np.split(ids, np.cumsum(counts)[:-1])
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [f.tolist() for f in found] == expected
    assert bpe.BytePairs(path).decode(ids, counts) == texts


def test_byte_pairs_match_the_library_when_runs_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 40)
    path, texts = bpe.default_vocabulary(), odd_texts(200) + ["the cat and the dog"] * 20
    pairs, library = bpe.BytePairs(path), Tokenizer.from_file(path)
    for text in texts + texts[::-1]:
        ids, _ = pairs.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_odd_rows(odd_documents):
    rows = bpe.token_digests(odd_documents).collect()
    texts = {r["doc_id"]: r for r in rows}
    assert len(rows) == 10 and texts[1]["n_tokens"] == texts[2]["n_tokens"] == 0
    assert texts[6]["decoded_sha256"] == hashlib.sha256("ß\0😀 é".encode()).hexdigest()


@pytest.mark.parametrize("chunk, overlap", [(32_768, 256), (40, 2)])
def test_token_counts_match_the_library(chunk, overlap):
    path, texts = token_counts.default_vocabulary(), odd_texts(1500) + [" ".join(odd_texts(200))]
    counter = token_counts.TokenCounter(path, chunk, overlap)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [counter.count(t) for t in texts] == [len(e) for e in expected]


def brute_components(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(documents, words, percent):
    draw, rows = random.Random(words), []
    for base in range(12):
        text = [f"b{base}w{draw.randint(0, 400)}" for _ in range(draw.choice([3, 8, 30, 120]))]
        for _ in range(12):
            copy = [w if draw.random() > 0.015 else "edit" for w in text]
            rows.append((len(rows), " ".join(copy), "s"))
    found = shingle_join.similar_documents(documents(rows), words, percent).collect()
    expected = brute_components([r[:2] for r in rows], words, percent)
    assert {r["rank"]: (r["n_shingles"], r["component"]) for r in found} == expected
    kept = shingle_join.one_of_each_group(documents(rows), words, percent)
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in expected.values()}


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_signatures(percent):
    draw, signatures = np.random.default_rng(percent), shingle_join.Signatures(percent)
    for union in [7, 10, 20, 41, 100, 500, 2000] * 20:
        values = draw.integers(0, 1 << 63, union).astype(np.uint64)
        common = -(-union * percent // 100)
        middle = int(draw.integers(common, union + 1))
        pair = [values[:middle], np.append(values[:common], values[middle:])]
        owner, found = signatures.of(pair)
        assert len(np.intersect1d(found[owner == 0], found[owner == 1])) > 5


def test_texts_that_share_a_passage_are_no_candidates():
    draw, signatures = np.random.default_rng(1), shingle_join.Signatures(80)
    passage = draw.integers(0, 1 << 63, 40).astype(np.uint64)
    sets = [np.append(passage, draw.integers(0, 1 << 63, 400).astype(np.uint64))
            for _ in range(300)]
    owner, found = signatures.of(sets)
    pairs = np.unique(np.stack([found, owner.astype(np.uint64)]), axis=1)[0]
    assert len(pairs) - len(np.unique(pairs)) < 100  # of 44,850 pairs


def test_large_cells_lose_no_link(documents, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    # Each text is the one before it with a tenth more words: a chain over many sizes.
    sizes = [int(40 * 1.1 ** i) for i in range(24)]
    rows = [(i, " ".join(words[:size]), "a") for i, size in enumerate(sizes)]
    monkeypatch.setattr(shingle_join, "BLOCK", 2)
    found = shingle_join.similar_documents(documents(rows), 5, 80).collect()
    assert {r["component"] for r in found} == {0} and len(found) == len(rows)


def test_repeated_passages(documents):
    passage = " ".join(f"shared{i}" for i in range(55)) + "."
    docs = documents([(1, "First own line.\n" + passage, "a"), (2, passage + "\nOther line.", "a"),
                      (3, "Short line.\nThird.", "a"), (4, "Short line.\nFourth.", "a")])
    rows = {r["doc"]["doc_id"]: r for r in substring_dedup.without_repeats(docs).collect()}
    assert rows[1]["removed"] == [] and rows[2]["text"] == "Other line."
    assert [tuple(s) for s in rows[2]["removed"]] == [(0, len(passage) + 1)]
    assert rows[3]["removed"] == rows[4]["removed"] == []


def test_passages_inside_edited_sentences(documents):
    own = [[f"own{d}x{i}" for i in range(90)] for d in range(3)]
    for size, ends in [(55, ()), (55, (22, 33)), (50, (9, 18, 27, 36, 45)), (90, (40,))]:
        passage = [f"p{i}" + "." * (i in ends) for i in range(size)]
        texts = [" ".join([*o[:40], *passage, *o[40:]]) + "." for o in own]
        rows = {r["doc"]["doc_id"]: r["text"].split() for r in substring_dedup.without_repeats(
            documents(list(zip(range(3), texts, "aaa")))).collect()}
        assert rows[0] == texts[0].split()
        for d in (1, 2):
            assert len([w for w in rows[d] if w[0] == "p"]) < 50
            assert [w.strip(".") for w in rows[d] if w[0] == "o"] == own[d]


def test_mixing_reaches_its_targets(documents):
    docs = documents([(i, "w " * (1 + i % 9), "abc"[min(2, i % 12)]) for i in range(3000)])
    rows = source_mixing.with_copies(docs).groupBy("doc.source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    sizes = {r["source"]: r["size"] for r in rows}
    # Share by weight; fix what passes its cap and share the rest again.
    weights, targets, left = {"a": 1, "b": 2, "c": 3}, {}, sum(sizes.values())
    while over := [s for s in weights if s not in targets and 3 * sizes[s] < left * weights[s] / sum(
            w for x, w in weights.items() if x not in targets)]:
        targets |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(targets.values())
    open_weight = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * w / open_weight for s, w in weights.items() if s not in targets}
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(targets)
    assert all(abs(r["taken"] - r["target"]) < 0.1 * r["target"] for r in rows)


def test_fingerprints(documents):
    docs = documents([(1, "One.\nTwo.\nThree.", "a"), (2, "Three.\nOne.\nTwo.", "a"),
                      (3, "Two.", "a"), (4, "One.\nThree.", "a"), (5, None, "a"), (6, "", "a")])
    v = {r["doc_id"]: r["v"] for r in multiset_hash.with_fingerprint(docs, "text", "v").collect()}
    assert v[1] == v[2] != v[3] and v[5] == v[6]
    pair = docs.sparkSession.createDataFrame(
        [(v[4], v[3], v[1])], "a array<long>, b array<long>, c array<long>")
    row = pair.select(multiset_hash.insert(F.col("a"), F.col("b")).alias("sum"),
                      multiset_hash.delete(F.col("c"), F.col("b")).alias("rest")).first()
    assert row["sum"] == v[1] and row["rest"] == v[4]


def test_language_model_is_normalised():
    values, _ = context_tree.followers(["the then a th", "then the end", None] * 3)
    levels = context_tree.subtree(*np.unique(values, return_counts=True))
    crown = context_tree.Crown(levels[0].nodes, levels[0].counts, levels[0].mixed)
    unseen, _ = context_tree.followers(["other thends"])
    for context in np.unique(np.append(values, unseen) & ~np.uint64(255)):
        logs = crown.log_probability(context | np.arange(256, dtype=np.uint64), levels)
        assert (10 ** logs).sum() == pytest.approx(1, abs=1e-5)


def test_language_model_estimates_of_few_and_many_counts():
    counts = np.array([[0, 0], [3, 1], [255, 255], [256, 0], [1, 10 ** 9]], float)
    level = context_tree.Level(np.array([9, 1, 5, 7, 3], np.uint64), counts)
    assert level.nodes.tolist() == [1, 3, 5, 7, 9]
    assert level.mixed == pytest.approx(context_tree._block(counts[[1, 4, 2, 3, 0]]), abs=1e-9)
    again = context_tree.Level(np.array([4, 2, 4], np.uint64), counts[:3])
    assert again.nodes.tolist() == [2, 4] and again.counts.tolist() == [[3, 1], [255, 255]]


def test_language_model_counts_contexts_of_learned_texts_only():
    texts, learned = ["a b a b", "a c", "d"], [True, False, True]
    found = context_tree._block_contexts(pa.table({"text": texts, "learned": learned, "block": [0] * 3}))
    *_, distinct, inverse, _ = next(context_tree._chunks(iter(found.to_batches())))
    n = np.concatenate([np.frombuffer(c, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                        for c in found.column("n").to_pylist()])
    values, _ = context_tree.followers([t for t, known in zip(texts, learned) if known])
    known, times = np.unique(values, return_counts=True)
    assert dict(zip(distinct[inverse][n > 0], n[n > 0])) == dict(zip(known, times))


def test_language_model_knows_word_order(documents, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 20_000)
    order = [f"{c}{d}" for c in "abcdefgh" for d in "xyz"]
    follow = [" ".join(order[(i + k) % 24] for k in range(60)) for i in range(400)]
    words = follow[0].split()
    random.Random(1).shuffle(words)
    docs = documents([*((i, t, "a") for i, t in enumerate(follow)), (900, " ".join(words), "a")])
    scores = {r["doc_id"]: r["score"] for r in context_tree.scored(
        docs, (F.col("doc_id") > 0) & (F.col("doc_id") < 900)).collect()}
    assert len(scores) == 401 and scores[900] < scores[0] - 20


def test_language_model_moves_each_text_once(documents, monkeypatch):
    draw = random.Random(2)
    words = ["the", "then", "other", "a", "é"]
    rows = [(i, " ".join(draw.choices(words, k=i % 40)), "a") for i in range(200)]
    found = []
    for partitions, shelf_bytes in ((1, 10 ** 9), (5, 500)):
        monkeypatch.setattr(context_tree, "SHELF_BYTES", shelf_bytes)
        scores = context_tree.scored(documents(rows).repartition(partitions), F.col("doc_id") % 3 > 0)
        plan = scores._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(") == 2  # the texts, and the answers to them
        found.append([tuple(r) for r in scores.orderBy("doc_id").collect()])
    assert len(found[0]) == 200
    for one, many in zip(*found):
        assert one == pytest.approx(many, rel=1e-6)


def test_language_model_base_scores(documents):
    rows = [(i, " ".join(f"w{(i * k) % 17}" for k in range(i % 13)), "a") for i in range(60)]
    counts = Counter(w for i, t, _ in rows if i % 2 for w in [*t.split(), "END"])
    total, distinct = sum(counts.values()), len(counts)
    for row in context_tree.scored(documents(rows), F.col("doc_id") % 2 == 1).collect():
        own = [*rows[row["doc_id"]][1].split(), "END"]
        assert row["n_tokens"] == len(own) and row["n_known"] == sum(counts[w] > 0 for w in own)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))


def test_text_counts():
    text = "a b c x a b c\n#1 line\n#1 line\n\n"
    assert outlier_rules.text_counts(text) == (11, 19, 2, 1, 6)
    assert outlier_rules.text_counts(None) == outlier_rules.text_counts("") == (0, 0, 0, 0, 0)


def test_small_groups_are_judged_too(documents):
    draw = random.Random(3)
    plain = [" ".join(f"w{draw.randint(0, 10 ** 6)}" for _ in range(draw.randint(80, 160)))
             for _ in range(70)]
    # Text made up for the test: every word is followed by symbols.
    noise = " ".join(f"w{i} #$%&|<>*#$%&|<>*" for i in range(60))
    rows = [(i, text, f"s{i % 10}") for i, text in enumerate([*plain, noise])]
    docs = documents([*rows, (71, plain[0] + " more", None)])
    kept = {r["doc_id"]: r["kept"] for r in outlier_rules.judged(docs).collect()}
    assert [i for i, keep in kept.items() if not keep] == [70] and len(kept) == 72
    # Languages that are small as well are judged by all documents.
    alone = docs.withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 9))
    kept = {r["doc_id"]: r["kept"] for r in outlier_rules.judged(alone).collect()}
    assert [i for i, keep in kept.items() if not keep] == [70] and len(kept) == 72


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality_classifier, "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, operator, label):
    folder = os.path.join(data_dir, "sf0.01")
    found = operator.scored_documents(spark, folder).filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    right = (found["predicted"] == found[label]).mean()
    assert right > 0.85 and found["score"].between(0, 1).all()


def test_repeats_do_not_hide_other_high_scores():
    class Lengths:
        def score_words(self, words):
            return np.array([len(w) for w in words], np.float32)

    text = "aaaa " * 100 + "bbb cc d"
    found = toxicity.DocumentScorer(Lengths()).features([text, "aaaa bbb cc d"])
    assert found[0].tolist() == found[1].tolist() == [4, 3, 2]


def test_odd_and_empty_tables(odd_documents):
    learned = F.col("doc_id") != 4
    runs = [lambda d: outlier_rules.judged(d), lambda d: context_tree.scored(d, learned),
            lambda d: token_counts.with_token_counts(d), lambda d: source_mixing.with_copies(d),
            lambda d: substring_dedup.cleaned_documents(d), lambda d: bpe.tokenized(d),
            lambda d: shingle_join.similar_documents(d)]
    for run in runs:
        assert run(odd_documents).count() == 10
        assert run(odd_documents.limit(0)).count() == 0
