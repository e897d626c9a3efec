"""A line table read as a stream, turned into the lines of its files.

Line rows land in a folder of Parquet files (``file_id, byte_offset,
line``), which Structured Streaming reads with a declared schema. Every
micro-batch reads the file catalog afresh, so the catalog may be one file that
is replaced or a folder that grows, and files may be catalogued before or after
their lines land. Rows of known files go on to the job; rows whose file is not
catalogued yet wait in a table and are tried again with every later batch.
Every visible file version counts, superseded ones included, while removal rows
carry no lines and hidden names are skipped.

A row may be passed on more than once, by a repeated delivery or a repeated
batch. A row repeating ``(file_id, byte_offset)`` counts once, which needs state
keyed by that pair, without the text, for the life of the stream; it is spread
over the shuffle partitions chosen at the query's first start (use the RocksDB
state store for large streams, see ``build_session``).

Rows are read as in the batch readers: null as empty, one trailing CR
dropped and the rest split at inner CRs. The byte-order mark is dropped
from the row at byte offset 0, the start of a file; a stream cannot wait
for a file's smallest delivered offset.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import cr_pieces, row_text
from linecraft.sources.catalog import visible_versions
from linecraft.sources.tables import LINE_TABLE_SCHEMA


def _stream_path(spark: SparkSession, source: str) -> str:
    """``source`` as a path the file stream source accepts.

    A folder (or glob) is used as it is; a single Parquet file becomes a
    glob matching just that file, since the source lists folders.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    files = spark.read.format("binaryFile").load(source).select("path").limit(2).collect()
    if len(files) == 1 and unquote(files[0]["path"]).endswith(f"/{name}"):
        return f"{folder}/{{{name}}}"
    return source


def read_line_rows(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw line rows from the Parquet files at ``source``."""
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, source))


def pass_on_rows(rows: DataFrame, catalog_path: str, input_set: str, known: str,
                 waiting: str) -> None:
    """Append the ``rows`` of visible files to the folder ``known``, as the catalog stands now,
    and write those of unknown files as the new folder ``waiting``."""
    catalog = rows.sparkSession.read.parquet(catalog_path)
    visible = visible_versions(catalog, [input_set]).select("file_id")
    rows = rows.select("file_id", "byte_offset", "line").persist()
    rows.join(visible, "file_id", "left_semi").write.mode("append").parquet(known)
    rows.join(catalog.select("file_id"), "file_id", "left_anti").write.mode("overwrite").parquet(
        waiting)
    rows.unpersist()


def read_known_rows(spark: SparkSession, known: str) -> DataFrame:
    """Streaming DataFrame of the rows that ``pass_on_rows`` appended."""
    return spark.readStream.schema(LINE_TABLE_SCHEMA).parquet(known)


def stream_lines(rows: DataFrame) -> DataFrame:
    """Lines of a streaming line table: ``file_id, byte_offset, line``.

    Several lines come out of a row holding inner CRs; all of them keep the
    row's ``file_id`` and ``byte_offset``.
    """
    delivered = rows.dropDuplicates(["file_id", "byte_offset"])
    first_row = F.col("byte_offset") == F.lit(0)
    return delivered.select(
        "file_id", "byte_offset",
        F.explode(cr_pieces(row_text(F.col("line"), first_row))).alias("line"))
