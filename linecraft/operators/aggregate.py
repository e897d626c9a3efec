"""Tokenizing, counting and grouping operators.

Every aggregation here is a Spark ``groupBy``: partial aggregation runs
before the shuffle, so a hot key (a very common word, a repeated line)
reaches the shuffle as one partial row per task, not as all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.postings import postings_from_sorted, ranked_posting
from linecraft.functions.text import WORD_SEPARATORS, words


def tokenize(df: DataFrame, line_col: str = "line", keep: Sequence[str] = (),
             word_col: str = "word") -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word_col``.

    The line is split at separator runs and the empty pieces at its ends
    are dropped after the explode, which keeps the step in generated code.
    """
    pieces = F.split(F.coalesce(F.col(line_col), F.lit("")), WORD_SEPARATORS, -1)
    return (df.select(*keep, F.explode(pieces).alias(word_col))
            .where(F.col(word_col) != F.lit("")))


def line_word_counts(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line and different word in it: the ``keep`` columns, ``word``
    and ``n``, its occurrences in the line.

    The words of a line are sorted, and each run of equal ones is counted, so
    nothing is shuffled or held beyond one line.
    """
    def runs(held: Column) -> Column:
        starts = F.filter(F.transform(held, lambda word, i: F.when(
            (i == 0) | (word != F.get(held, i - 1)), i)), lambda i: i.isNotNull())
        return _once(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(held, i).alias("word"),
            (F.coalesce(F.get(at, k + 1), F.size(held)) - i).cast("bigint").alias("n"))))

    # Unlike inline, this adds no filter that would work out the runs once more.
    counted = F.inline_outer(_once(F.array_sort(words(F.col(line_col))), runs))
    return df.select(*keep, counted).where(F.col("word").isNotNull())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, an array, with ``value`` worked out once however often it is used."""
    return F.flatten(F.transform(F.array(value), use))


def count_by(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Grouped row count; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(n))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicate removal over ``cols`` (all columns if None)."""
    return (df.select(*cols) if cols else df).distinct()


def term_frequency(tokens: DataFrame, doc: str = "doc", by_line: bool = False,
                   word: str = "word") -> DataFrame:
    """Occurrences of each word per document (or per document line): ``n``."""
    keys = [word, doc, "line_no"] if by_line else [word, doc]
    return count_by(tokens, keys)


def filter_min_count(df: DataFrame, n: str = "n", min_count: int = 2) -> DataFrame:
    """Rows whose count ``n`` is at least ``min_count``."""
    return df.where(F.col(n) >= F.lit(min_count))


def collect_postings(tf: DataFrame, key: str = "word", doc: str = "doc", n: str = "n",
                     by_count: bool = True, slices: int = 1) -> DataFrame:
    """Gather each key's (doc, n) rows into one list ``postings``.

    With ``by_count`` the list runs from the highest count down, ties by doc
    ascending; otherwise by doc ascending. The flat (key, doc, n) table
    stays the better form when one key's list is too large for one row.

    With ``slices`` > 1 each key's rows are first collected and sorted in
    that many slices (by a hash of doc and n) in separate tasks, and the
    key's task only merges the sorted runs, which the sort does in close to
    linear time; a hot key's sorting work is spread at the price of one
    more shuffle.
    """
    if by_count:
        item = ranked_posting(F.col(doc), F.col(n))
    else:
        item = F.struct(F.col(doc).alias("doc"), F.col(n).alias("n"))
    if slices > 1:
        part = F.pmod(F.xxhash64(F.col(doc), F.col(n)), F.lit(slices)).alias("_slice")
        runs = tf.groupBy(key, part).agg(F.sort_array(F.collect_list(item)).alias("_run"))
        items = runs.groupBy(key).agg(F.sort_array(F.flatten(F.collect_list("_run"))).alias("_i"))
    else:
        items = tf.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("_i"))
    postings = postings_from_sorted(F.col("_i")) if by_count else F.col("_i")
    return items.select(key, postings.alias("postings"))
