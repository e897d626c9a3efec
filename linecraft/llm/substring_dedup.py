"""Remove passages that occurred earlier in the corpus.

A text is read as units: lines, cut further at sentence ends. Units are
normalised (lower case, single spaces) and hashed to 128 bits. Grouping the
digests finds the document that holds each unit first, by doc_id. In every
other document, and on a repeat inside one document, a run of such units is
removed if it has at least ``MIN_WORDS`` words; shorter repeats, such as
stock phrases, stay. Offsets of removed spans refer to the original text.

A passage may also start and end inside sentences that differ. So runs of
``GRAM`` words are hashed too, and of each ``PASSAGE`` words in a row at least
one such run is looked up, chosen by its hash and so alike in every document
(winnowing). Runs found earlier are cut, with the repeated units they touch,
so no ``PASSAGE`` words in a row that an earlier document holds stay whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import hash_words, rank_id, read_documents, whole_row

MIN_WORDS = 20
PASSAGE, GRAM = 50, 24
SEPARATOR = re.compile(r"\n|(?<=[.!?])[ \t]+")
SECOND_KEY = "passage-digest-2"
WORD = re.compile(r"\S+")


def _powers(base: int) -> np.ndarray:
    return np.array([pow(base, i, 1 << 64) for i in range(GRAM)], np.uint64)


BASES = _powers(0x9E3779B97F4A7C15), _powers(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread sums of hashes evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of each ``size`` values in a row."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def chosen_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the runs to look up, and both halves of their digests."""
    words = text.lower().split()
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_words(words)
    n = len(words) - GRAM + 1
    sums = np.zeros(n, np.uint64)
    for i, power in enumerate(BASES[0]):
        sums += hashes[i:i + n] * power
    grams = _mixed(sums)
    # A run is chosen if it has the least hash in any window around it.
    window = PASSAGE - GRAM + 1
    least = np.pad(_sliding(grams, window, np.minimum), window - 1)
    at = np.flatnonzero(_sliding(least, window, np.maximum) == grams)
    second = np.zeros(len(at), np.uint64)
    for i, power in enumerate(BASES[1]):
        second += hashes[at + i] * power
    return at, grams[at].view(np.int64), _mixed(second).view(np.int64)


def units_of(text: str) -> tuple[list[int], list[int], list[str], list[int]]:
    """Starts, ends (separator included), normalised texts and word counts of the units."""
    starts, ends, texts, words = [], [], [], []
    start = 0
    for stop, end in [m.span() for m in SEPARATOR.finditer(text)] + [(len(text),) * 2]:
        found = text[start:stop].lower().split()
        starts.append(start)
        ends.append(end)
        texts.append(" ".join(found))
        words.append(len(found))
        start = end
    return starts, ends, texts, words


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its units and chosen runs of words: rank, and both halves of the digest."""
    for batch in batches:
        ranks, counts, found = [], [], []
        grams = []
        for rank, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            units = set(units_of(text)[2]) - {""} if text else ()
            ranks.append(rank)
            counts.append(len(units))
            found.extend(units)
            if text:
                _, a, b = chosen_grams(text)
                grams.append((np.full(len(a), rank, np.int64), a, b))
        if grams:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*grams)],
                names=["rank", "a", "b"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(ranks, np.int64), counts)),
             pa.array(hash_words(found).view(np.int64)),
             pa.array(hash_words(found, SECOND_KEY).view(np.int64))],
            names=["rank", "a", "b"])


def repeated_grams(text: str, firsts: np.ndarray) -> list[tuple[int, int]]:
    """Spans of the chosen runs of words that occurred before; they may overlap."""
    at, grams, _ = chosen_grams(text)
    if not len(at):
        return []
    # On a repeat in the same text, the first occurrence stays whole.
    _, first, inverse = np.unique(grams, return_index=True, return_inverse=True)
    again = at[~np.isin(grams, firsts) | (at - at[first[inverse]] >= GRAM)]
    if not len(again):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    # The white space after a run goes with it.
    words.append((len(text), len(text)))
    return [(words[i][0], words[i + GRAM][0]) for i in again.tolist()]


def repeated_spans(text: str, firsts: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Spans of ``text`` to remove; ``firsts``: digests of units that it holds first."""
    starts, ends, texts, words = units_of(text)
    first = np.isin(hash_words(texts).view(np.int64), firsts)
    spans, seen, run, run_words = repeated_grams(text, firsts), set(), None, 0
    inside = merged(spans)
    begins = [start for start, _ in inside]
    for i, unit in enumerate([*texts, None]):
        if unit == "" or unit is not None and (not first[i] or unit in seen):
            run = i if run is None else run
            run_words += words[i]
            continue
        if run is not None:
            # The last cut that starts before the run's end is the one that may touch it.
            near = bisect_left(begins, ends[i - 1]) - 1
            if run_words >= min_words or run_words and near >= 0 and inside[near][1] > starts[run]:
                spans.append((starts[run], ends[i - 1]))
        run, run_words = None, 0
        seen.add(unit)
    return merged(spans)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, in a struct ``doc``, with their text less repeated passages.

    Columns: doc (the input row), text (cleaned), removed (an array of start
    and end in characters of the original text). Null texts stay null, with
    nothing removed. Rows that share a doc_id rank alike: what they hold first
    stays in each of them.
    """
    rows = docs.select(whole_row(docs).alias("doc"),
                       rank_id(F.col("doc_id"), F.col("text")).alias("rank"))
    units = rows.select("rank", "doc.text").mapInArrow(_digests, "rank long, a long, b long")
    firsts = (units.groupBy("a", "b").agg(F.min("rank").alias("rank"))
              .groupBy("rank").agg(F.collect_list("a").alias("firsts")))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def clean(texts: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, held in zip(texts, firsts):
            spans = repeated_spans(text, np.zeros(0, np.int64) if held is None else held,
                                   min_words) if text else []
            kept.append(_without(text, spans) if spans else text)
            removed.append([{"start": start, "end": end} for start, end in spans])
        return pd.DataFrame({"text": kept, "removed": removed})

    return (rows.join(firsts, "rank", "left")
            .withColumn("clean", clean("doc.text", "firsts"))
            .select("doc", "clean.text", "clean.removed"))


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


def cleaned_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The input with cleaned texts and, where there is such a column, new n_chars."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return without_repeats(docs, min_words).select(
        *[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds.

    Returns doc_id, the cleaned text, and the removed spans of the original.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "text", "removed")
