"""What the document operators share: reading, ranking and storing rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import fresh_folder, table_path

# A word is a run of characters other than the six ASCII white-space ones,
# which is also what bytes.split() returns.
WORD = r"[^\x20\x09-\x0D]+"

# Labels of this fold are never learned from.
HELD_OUT_FOLD, LABEL_FOLDS = 2, 4
# Labelled documents that a classifier is trained on, the first by a hash of their id.
MAX_TRAINING_DOCUMENTS = 5_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of labels: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def rank_id(doc_id: Column, text: Column) -> Column:
    """A non-null sort key: the id, or for a null id a large key from the text.

    Rows without an id thus rank after all others and spread over many keys.
    """
    spread = F.xxhash64(text).bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 62)
    return F.coalesce(doc_id.cast("long"), spread)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, safe from the names that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    most: int = MAX_TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Text and label of at most ``most`` documents outside the held-out fold."""
    learned = fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD
    known = labels.filter(learned & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return (docs.select("doc_id", "text").join(chosen, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most)
            .select("text", "label").toPandas())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared storage folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it chooses join strategies.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_words(words: list, key: str = "0123456789123456") -> np.ndarray:
    """Stable 64-bit hashes of strings or byte strings."""
    if not words:
        return np.zeros(0, np.uint64)
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, hash_key=key, categorize=False)


def text_bytes(text) -> bytes:
    """The UTF-8 bytes of a text, none for null."""
    return text.encode("utf-8", "surrogatepass") if text else b""
