"""Queries over the live files of the corpus input set.

Each function takes a SparkSession and the folder of the landed tables
(``text_files`` catalog and ``text_lines`` line table) and returns a
DataFrame. Documents are named by their full path unless stated otherwise,
since base names repeat across folders. Queries that need no line numbers
read the lines as a bag, which skips the numbering window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.postings import format_postings, postings_from_ranked, ranked_posting
from linecraft.functions.text import words
from linecraft.operators.aggregate import (collect_postings, count_by, filter_min_count,
                                           line_word_counts, tokenize)
from linecraft.operators.index import inverted_index_totals as index_totals
from linecraft.operators.joins import broadcast_if_small
from linecraft.operators.order import global_row_number, smallest
from linecraft.operators.window import (block_offsets, blocked_running_sum, running_sum,
                                        top_k_per_group)
from linecraft.session import fresh_folder
from linecraft.sources.catalog import live_files
from linecraft.sources.line_tables import (BLOCK_BYTES, BLOCK_KEYS, line_counts, read_file_lines,
                                           read_line_bag, read_line_table, read_line_table_blocks,
                                           with_files)
from linecraft.sources.tables import load, load_lines

CORPUS = "corpus"

# Files per ranking block of a word's postings of equal count.
DOC_BLOCK = 1 << 16

# Words looked up by ``index_lookup`` when no list is given: a few corpus
# words, a date-like token, a capitalised variant and a word that is absent.
DEFAULT_LOOKUP_WORDS = ("zygrilio", "treskaiza", "dychaisy", "Zygrilio", "2012-1-15",
                        "no-such-word")


def corpus_files(spark: SparkSession, tables_dir: str,
                 folders: Sequence[str] | None = None) -> DataFrame:
    """Live, visible corpus files: ``file_id, input_set, path, file_name``."""
    return live_files(load(spark, tables_dir, "text_files"), [CORPUS], folders)


def corpus_lines(spark: SparkSession, tables_dir: str,
                 folders: Sequence[str] | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Numbered lines of the live corpus files (see ``read_line_table``)."""
    return read_line_table(load_lines(spark, tables_dir, CORPUS),
                           corpus_files(spark, tables_dir, folders), block_bytes)


def corpus_bag(spark: SparkSession, tables_dir: str,
               folders: Sequence[str] | None = None) -> DataFrame:
    """Unnumbered lines of the live corpus files (see ``read_line_bag``)."""
    return read_line_bag(load_lines(spark, tables_dir, CORPUS),
                         corpus_files(spark, tables_dir, folders))


def corpus_words(spark: SparkSession, tables_dir: str,
                 folders: Sequence[str] | None = None) -> DataFrame:
    """Word occurrences without positions: ``path, file_name, word``."""
    return tokenize(corpus_bag(spark, tables_dir, folders), keep=["path", "file_name"])


def corpus_tokens(spark: SparkSession, tables_dir: str,
                  folders: Sequence[str] | None = None) -> DataFrame:
    """Word occurrences with positions: ``path, line_no, word``."""
    return tokenize(corpus_lines(spark, tables_dir, folders), keep=["path", "line_no"])


def _line_word_counts(spark: SparkSession, tables_dir: str, folders: Sequence[str] | None = None,
                      block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, bool]:
    """Each line's word counts, and whether any file spans several offset blocks.

    Returns ``file_id, one_block, line_block, line_no, word, n``. Rows of a file and
    block are in one partition.
    """
    lines, multi = read_line_table_blocks(load_lines(spark, tables_dir, CORPUS),
                                          corpus_files(spark, tables_dir, folders), block_bytes)
    return line_word_counts(lines, keep=[*BLOCK_KEYS, "line_no"]), multi


def _by_span(counts: DataFrame, multi: bool) -> list[DataFrame]:
    """The rows of files that lie in one offset block, then those of files that span
    several, if there are any."""
    return [counts.where("one_block"), counts.where("NOT one_block")] if multi else [counts]


def _running_counts(spark: SparkSession, tables_dir: str, folders: Sequence[str] | None = None,
                    block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """The rows of ``_line_word_counts`` with ``n`` counted from the file's start, by span."""
    parts = []
    for i, counts in enumerate(_by_span(*_line_word_counts(spark, tables_dir, folders, block_bytes))):
        counts = counts.withColumnRenamed("n", "_c")
        run = running_sum(counts, keys=[*BLOCK_KEYS, "word"], order="line_no", value="_c", out="n")
        if i == 1:
            offsets = block_offsets(counts, ["file_id", "word"], "line_block", "_c")
            run = run.join(offsets, ["file_id", "word", "line_block"]).withColumn(
                "n", (F.col("n") + F.col("_off")).cast("bigint"))
        parts.append(run.select(*BLOCK_KEYS, "word", "line_no", "n"))
    return parts


def _with_docs(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rows`` with ``doc``, the path of their ``file_id``."""
    return with_files(rows, corpus_files(spark, tables_dir).select("file_id", F.col("path").alias("doc")))


def read_documents(spark: SparkSession, tables_dir: str,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Live corpus files as numbered lines: ``path, doc, line_no, line``."""
    return corpus_lines(spark, tables_dir, block_bytes=block_bytes).select(
        "path", F.col("file_name").alias("doc"), "line_no", "line")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of the live corpus: ``path, line_no, word``."""
    return corpus_tokens(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str,
               folders: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of every distinct word of the live corpus: ``word, n``."""
    return count_by(corpus_words(spark, tables_dir, folders).select("word"), ["word"])


def term_frequency_by_path(spark: SparkSession, tables_dir: str,
                           folders: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of each word per live corpus file: ``word, doc, n``."""
    return _with_docs(_file_word_counts(spark, tables_dir, folders), spark, tables_dir).select(
        "word", "doc", "n")


def _file_word_counts(spark: SparkSession, tables_dir: str,
                      folders: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of each word per live corpus file: ``file_id, word, n``."""
    return count_by(tokenize(corpus_bag(spark, tables_dir, folders), keep=["file_id"]),
                    ["file_id", "word"])


def term_frequency_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per line of each file: ``word, doc, line_no, n``."""
    counts, _ = _line_word_counts(spark, tables_dir)
    return _with_docs(counts, spark, tables_dir).select("word", "doc", "line_no", "n")


def running_count(spark: SparkSession, tables_dir: str,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cumulative count of each word per file after each line holding it:
    ``word, doc, line_no, n``."""
    run = reduce(DataFrame.unionByName,
                 _running_counts(spark, tables_dir, block_bytes=block_bytes))
    return _with_docs(run, spark, tables_dir).select("word", "doc", "line_no", "n")


def min_count_postings(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Per-file word counts of at least ``min_count``: ``word, doc, n``."""
    return filter_min_count(term_frequency_by_path(spark, tables_dir), "n", min_count)


def postings_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's per-file counts as one list sorted by doc:
    ``word, postings, n_docs``."""
    postings = collect_postings(term_frequency_by_path(spark, tables_dir), by_count=False)
    return postings.withColumn("n_docs", F.size("postings").cast("bigint"))


def ranked_postings(spark: SparkSession, tables_dir: str,
                    doc_block: int = DOC_BLOCK) -> DataFrame:
    """Each word's files ranked by count, highest first, ties by doc:
    ``word, pos, doc, n``.

    The rank is a running count in (n desc, doc) order per word, computed in
    blocks: rows of equal n are cut by the doc's place in the sorted list of
    files into ranges of ``doc_block`` files, so no block holds more than
    that many rows, even for a word found once in most files. The files are
    numbered by the skew-safe global numbering; the block table that adds
    each block's offset has one row per (word, block).
    """
    tf = term_frequency_by_path(spark, tables_dir).withColumn("_one", F.lit(1).cast("bigint"))
    docs = corpus_files(spark, tables_dir).select(F.col("path").alias("doc"))
    numbered = global_row_number(docs, [F.col("doc")], pos="_doc_no")
    tf = tf.join(broadcast_if_small(numbered), "doc")
    block = F.struct((-F.col("n")).alias("m"),
                     F.floor((F.col("_doc_no") - 1) / F.lit(doc_block)).alias("b"))
    ranked = blocked_running_sum(tf, keys=["word"], order=[F.col("n").desc(), F.col("doc")],
                                 value="_one", block=block, out="pos")
    return ranked.select("word", "pos", "doc", "n")


def inverted_index(spark: SparkSession, tables_dir: str,
                   folders: Sequence[str] | None = None, min_count: int = 2,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Running-count index over the live corpus, counts of ``min_count`` or
    more: ``word, postings`` of (doc = path, n).

    A word's counts in one file are gathered where the file's lines are, so only
    one row per word, file and block is shuffled.
    """
    gathered = reduce(DataFrame.unionByName, [
        filter_min_count(run, "n", min_count).groupBy(*BLOCK_KEYS, "word")
        .agg(F.collect_list("n").alias("counts"))
        for run in _running_counts(spark, tables_dir, folders, block_bytes)])
    by_word = _with_docs(gathered, spark, tables_dir).groupBy("word").agg(
        F.collect_list(F.struct("doc", "counts")).alias("files"))
    postings = F.flatten(F.transform("files", lambda f: F.transform(
        f["counts"], lambda n: ranked_posting(f["doc"], n))))
    return by_word.select("word", postings_from_ranked(postings).alias("postings"))


def inverted_index_totals(spark: SparkSession, tables_dir: str,
                          folders: Sequence[str] | None = None) -> DataFrame:
    """Conventional index: one (doc = path, total n) posting per word and
    file: ``word, postings``."""
    words = corpus_words(spark, tables_dir, folders).select("word", F.col("path").alias("doc"))
    return index_totals(words, doc="doc")


def inverted_index_totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals index naming documents by base name; files sharing a name in
    different folders form one document: ``word, postings``."""
    words = corpus_words(spark, tables_dir).select("word", F.col("file_name").alias("doc"))
    return index_totals(words, doc="doc")


def formatted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals index with postings rendered as 'doc:n;' text."""
    index = inverted_index_totals(spark, tables_dir)
    return index.select("word", format_postings(F.col("postings")).alias("postings"))


def index_lookup(spark: SparkSession, tables_dir: str,
                 words: Sequence[str] = DEFAULT_LOOKUP_WORDS) -> DataFrame:
    """Totals-index rows of the given words (exact match): ``word, postings``.

    The word filter runs on the word occurrences, before any shuffle, so
    only the looked-up words are counted.
    """
    occurrences = corpus_words(spark, tables_dir).where(F.col("word").isin(list(words)))
    return index_totals(occurrences.select("word", F.col("path").alias("doc")), doc="doc")


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every live corpus file (ties by word):
    ``doc, pos, word, n``."""
    tf = term_frequency_by_path(spark, tables_dir)
    top = top_k_per_group(tf, ["doc"], [F.col("n").desc(), F.col("word")], k,
                          spread_by="word")
    return top.select("doc", "pos", "word", "n")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word: ``pos, word, n``."""
    top = smallest(word_count(spark, tables_dir), [F.col("n").desc(), F.col("word")], k)
    return top.select("pos", "word", "n")


def number_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless numbering of all corpus lines by path, then line number:
    ``pos, path, line_no``."""
    lines = corpus_lines(spark, tables_dir).select("path", "line_no")
    return global_row_number(lines, [F.col("path"), F.col("line_no")]).select(
        "pos", "path", "line_no")


def sorted_words(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` smallest distinct words in byte order: ``pos, word``."""
    distinct_words = corpus_words(spark, tables_dir).select("word").distinct()
    return smallest(distinct_words, [F.col("word")], k).select("pos", "word")


def word_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense id 1..N for every distinct word, in byte order: ``word, id``."""
    distinct_words = corpus_words(spark, tables_dir).select("word").distinct()
    return global_row_number(distinct_words, [F.col("word")], pos="id").select("word", "id")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of live corpus files holding each word: ``word, n_docs``."""
    return count_by(term_frequency_by_path(spark, tables_dir), ["word"], n="n_docs")


def word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each word tells a live corpus file from the others:
    ``word, doc, n, df, weight``.

    ``weight`` is n * ln(N / df): ``df`` files hold the word, out of N files
    that hold any word. A word of every file weighs nothing.
    """
    # Three steps read the counts, so they are stored. Words are counted where the lines
    # of a file and block are; only files that span blocks need their counts added up.
    folder = fresh_folder(spark, "word-weights")
    lines = read_file_lines(load_lines(spark, tables_dir, CORPUS), corpus_files(spark, tables_dir))
    count_by(tokenize(lines, keep=BLOCK_KEYS), [*BLOCK_KEYS, "word"]).write.parquet(folder)
    whole, cut = _by_span(spark.read.parquet(folder).select("file_id", "one_block", "word", "n"), True)
    tf = whole.drop("one_block").unionByName(
        cut.groupBy("file_id", "word").agg(F.sum("n").alias("n")))
    n_files = tf.select("file_id").distinct().count()
    weighed = tf.join(broadcast_if_small(count_by(tf, ["word"], n="df")), "word")
    return _with_docs(weighed, spark, tables_dir).select(
        "word", "doc", "n", "df", (F.col("n") * F.log(F.lit(n_files) / F.col("df"))).alias("weight"))


def next_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word follows another in a line: ``word, next_word, n, share``.

    ``share`` is the part of the word's followers that ``next_word`` makes up.
    """
    lines = corpus_bag(spark, tables_dir).select(words(F.col("line")).alias("words"))
    lines = lines.where(F.size("words") > 1)
    followers = F.slice("words", F.lit(2), F.size("words") - 1)
    pairs = lines.select(F.posexplode(followers).alias("i", "next_word"), "words").select(
        F.get("words", F.col("i")).alias("word"), "next_word")
    counts = count_by(pairs, ["word", "next_word"])
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    return counts.join(totals, "word").select(
        "word", "next_word", "n", (F.col("n") / F.col("total")).alias("share"))


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live corpus file: ``doc, lines, tokens, distinct_words`` (zeros for
    files without rows)."""
    files = corpus_files(spark, tables_dir)
    lines = load_lines(spark, tables_dir, CORPUS)
    per_file_lines = line_counts(lines, files)
    tf = term_frequency_by_path(spark, tables_dir)
    per_file_words = tf.groupBy("doc").agg(F.sum("n").cast("bigint").alias("tokens"),
                                           F.count(F.lit(1)).cast("bigint").alias("distinct_words"))
    return (files.select("file_id", F.col("path").alias("doc"))
            .join(per_file_lines, "file_id", "left")
            .join(per_file_words, "doc", "left")
            .select("doc",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: live corpus ``files, lines, tokens, distinct_words``.

    Three single-row aggregates are stacked and folded into one row by a
    global aggregation.
    """
    files = corpus_files(spark, tables_dir)
    lines = load_lines(spark, tables_dir, CORPUS)
    zero = F.lit(None).cast("bigint")
    n_files = files.agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                        zero.alias("lines"), zero.alias("tokens"), zero.alias("distinct_words"))
    n_lines = line_counts(lines, files).agg(
        zero.alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        zero.alias("tokens"), zero.alias("distinct_words"))
    n_words = word_count(spark, tables_dir).agg(
        zero.alias("files"), zero.alias("lines"), F.sum("n").cast("bigint").alias("tokens"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_words"))
    stacked = n_files.unionByName(n_lines).unionByName(n_words)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("files", "lines", "tokens", "distinct_words")])


def word_line_index(spark: SparkSession, tables_dir: str,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Positional index: for each word and file, the ascending distinct line
    numbers holding it: ``word, doc, line_nos``."""
    parts = [counts.groupBy(*BLOCK_KEYS, "word").agg(F.sort_array(F.collect_list("line_no"))
                                                     .alias("line_nos"))
             for counts in _by_span(*_line_word_counts(spark, tables_dir, block_bytes=block_bytes))]
    if len(parts) > 1:
        parts[1] = parts[1].groupBy("file_id", "word").agg(
            F.sort_array(F.flatten(F.collect_list("line_nos"))).alias("line_nos"))
    rows = reduce(DataFrame.unionByName, [part.select("file_id", "word", "line_nos") for part in parts])
    return _with_docs(rows, spark, tables_dir).select("word", "doc", "line_nos")


def approx_distinct_words(spark: SparkSession, tables_dir: str,
                          relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words: ``estimate``."""
    words = corpus_words(spark, tables_dir)
    return words.agg(F.approx_count_distinct("word", relative_error).cast("double")
                     .alias("estimate"))


def heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all occurrences: ``word, n_est``.

    Counts come from the word count's map-side partial aggregation, so the
    reported counts are exact. The total number of occurrences is fetched
    first as a single number and becomes a literal threshold.
    """
    wc = word_count(spark, tables_dir)
    total = wc.agg(F.sum("n")).first()[0] or 0
    return (wc.where(F.col("n") >= F.lit(share * total))
            .select("word", F.col("n").cast("double").alias("n_est")))
