"""Queries over the ``documents`` table, which stores one text per row.

Texts are split into lines at CRLF, CR or LF; documents are named by
``doc_id``. A documents table stored in few large row groups is spread over
the cores before the texts are split (see ``spread_small_input``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.aggregate import count_by, tokenize
from linecraft.operators.index import inverted_index, inverted_index_totals
from linecraft.sources.documents import split_lines, spread_small_input
from linecraft.sources.tables import load


def _documents(spark: SparkSession, tables_dir: str, cols=("doc_id", "text")) -> DataFrame:
    return spread_small_input(load(spark, tables_dir, "documents").select(*cols))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every stored text: ``doc_id, line_no, line``."""
    return split_lines(_documents(spark, tables_dir))


def _document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = split_lines(_documents(spark, tables_dir)).withColumnRenamed("doc_id", "doc")
    return tokenize(lines, keep=["doc", "line_no"])


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all stored texts: ``word, n``."""
    docs = _documents(spark, tables_dir, ("text",))
    words = docs.select(F.explode(F.split(F.col("text"), r"[ \t\n\r\f]+", -1)).alias("word"))
    return count_by(words.where(F.col("word") != ""), ["word"])


def inverted_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-count index over the stored texts, counts of two or more:
    ``word, postings`` of (doc = doc_id, n)."""
    # A document is one row, so one (word, doc) window is bounded by the
    # size of a row and needs no blocks.
    return inverted_index(_document_tokens(spark, tables_dir), doc="doc", min_count=2)


def inverted_index_totals_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional index over the stored texts: ``word, postings``."""
    docs = _documents(spark, tables_dir)
    words = tokenize(docs.withColumnRenamed("doc_id", "doc"), line_col="text", keep=["doc"])
    return inverted_index_totals(words, doc="doc")


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of English documents together with those of
    even-numbered documents: ``line``."""
    docs = _documents(spark, tables_dir, ("doc_id", "text", "lang"))
    chosen = docs.where((F.col("lang") == F.lit("en")) | (F.col("doc_id") % 2 == 0))
    return split_lines(chosen.select("doc_id", "text")).select("line").distinct()
