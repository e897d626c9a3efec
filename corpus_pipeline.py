"""Prepare a corpus of documents for training a language model.

Each stage reads the documents that its predecessor wrote: toxic documents go,
one document of each group of near duplicates stays, passages that an earlier
document holds are cut out, sources are mixed to their target weights, and the
texts are encoded with a byte-level vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.llm import bpe, shingle_join, source_mixing, substring_dedup, toxicity
from linecraft.llm.common import read_documents, read_labels, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    return toxicity.clean_documents(docs, read_labels(spark, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word shingles."""
    return shingle_join.one_of_each_group(docs, words=5, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    return substring_dedup.cleaned_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target sizes."""
    return source_mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.tokenized(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and reread."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
