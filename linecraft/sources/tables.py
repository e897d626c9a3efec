"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linecraft.session import table_path

# Schema of a line table: one row per delivered line of a file.
LINE_TABLE_SCHEMA = StructType([
    StructField("file_id", LongType(), True),
    StructField("byte_offset", LongType(), True),
    StructField("line", StringType(), True),
])

# The line table that holds the lines of each input set.
LINE_TABLE_OF_SET = {"corpus": "text_lines", "records": "record_lines", "numbers": "number_lines"}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_lines(spark: SparkSession, tables_dir: str, input_set: str) -> DataFrame:
    """The line table of an input set (``corpus``, ``records`` or ``numbers``)."""
    return load(spark, tables_dir, LINE_TABLE_OF_SET[input_set])
