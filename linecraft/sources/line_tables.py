"""Reading files that were landed as line tables.

A line table holds one row per delivered line: ``file_id, byte_offset,
line``. Deliveries can repeat a row (same ``file_id, byte_offset``), arrive
out of order, or belong to superseded and hidden file versions. The readers
here turn such a table, plus the file catalog, into the lines of the live
files:

* rows repeating ``(file_id, byte_offset)`` count once;
* a null line reads as empty; the first row of a file loses a leading
  byte-order mark; every row loses one trailing CR (CRLF files);
* a row is split at each remaining CR (files with bare-CR line ends arrive
  as one row), and the resulting lines are numbered from 1 per file in
  ``byte_offset`` order.

Lines are shuffled once, by file and block of ``BLOCK_BYTES`` offsets, and
without the names of their file, which are added at the end. Removing repeated
deliveries, numbering and later counts per file and block all use that shuffle.
Numbering never groups a whole file in one task: what a block's numbers start at
comes from a table with one row per block. Since offsets are unique within a file, a
block holds at most ``BLOCK_BYTES`` rows, however large the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import cr_pieces, row_text
from linecraft.operators.joins import broadcast_if_small, fits_broadcast
from linecraft.operators.window import block_offsets, running_sum
from linecraft.session import storage_root
from linecraft.sources.catalog import live_files

# Width of a numbering block in bytes of file offset, and about as much text as one
# task works on (8 MiB). Split into words, a line takes some twenty times its size.
BLOCK_BYTES = 1 << 23

# What lines are dealt out by: windows and groups over these columns and more
# need no further shuffle.
BLOCK_KEYS = ("file_id", "one_block", "line_block")


def _file_catalog(lines: DataFrame, files: DataFrame, materialize: bool = False) -> DataFrame:
    """``files`` plus each file's first and last delivered offset.

    The first offset identifies the row that may carry a byte-order mark;
    both together tell whether a file spans several numbering blocks. Both
    tables have at most one row per listed file, so the size check on
    ``files`` bounds the broadcast of the result as well. With
    ``materialize`` the catalog is checkpointed, so a caller that reads it
    more than once scans the line table's offsets only once.
    """
    small = fits_broadcast(files)
    listed = F.broadcast(files) if small else files
    firsts = (lines.select("file_id", "byte_offset")
              .join(listed.select("file_id"), "file_id", "left_semi")
              .groupBy("file_id").agg(F.min("byte_offset").alias("first_offset"),
                                      F.max("byte_offset").alias("last_offset")))
    catalog = listed.join(firsts, "file_id", "left")
    if materialize:
        storage_root(catalog.sparkSession)
        catalog = catalog.checkpoint(eager=True)
    return F.broadcast(catalog) if small else catalog


def _block(offset, width: int = BLOCK_BYTES):
    return F.floor(offset / F.lit(width))


def _extent(catalog: DataFrame, width: int) -> tuple[bool, int]:
    """Whether some listed file has offsets in more than one block, and the bytes of all files."""
    multi = _block(F.col("first_offset"), width) != _block(F.col("last_offset"), width)
    found = catalog.agg(F.max(multi).alias("multi"),
                        F.sum(F.col("last_offset") - F.col("first_offset")).alias("size")).first()
    return bool(found["multi"]), found["size"] or 0


def _delivered_rows(lines: DataFrame, catalog: DataFrame, width: int = BLOCK_BYTES,
                    parts: int | None = None) -> DataFrame:
    """Distinct line rows of the catalogued files with their text cleaned up.

    Returns ``file_id, one_block, line_block, byte_offset, text``, dealt out by
    file and block. ``line_block`` is the row's offset block, or 0 for files that
    lie in one block (``one_block``). ``parts`` fixes the number of partitions;
    without it Spark may join small ones.
    """
    one_block = _block(F.col("first_offset"), width) == _block(F.col("last_offset"), width)
    rows = lines.join(catalog.select("file_id", "first_offset", one_block.alias("one_block")),
                      "file_id").select(
        "file_id", "one_block",
        F.when(F.col("one_block"), F.lit(0)).otherwise(_block(F.col("byte_offset"), width))
        .cast("bigint").alias("line_block"),
        "byte_offset", row_text(F.col("line"), F.col("byte_offset") == F.col("first_offset"))
        .alias("text"))
    return rows.repartition(*([parts] if parts else []), "file_id", "line_block").dropDuplicates(
        [*BLOCK_KEYS, "byte_offset"])


def with_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``files`` that belong to their ``file_id``."""
    return rows.join(broadcast_if_small(files), "file_id")


def read_line_bag(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the listed files without numbering: ``file_id, input_set,
    path, file_name, line`` and any further columns of ``files``. Cheaper than
    ``read_line_table`` when positions are not needed."""
    rows = with_files(_delivered_rows(lines, _file_catalog(lines, files)), files)
    extra = [c for c in files.columns if c not in ("file_id", "input_set", "path", "file_name")]
    return rows.select("file_id", "input_set", "path", "file_name", *extra,
                       F.explode(cr_pieces(F.col("text"))).alias("line"))


def read_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the listed files without numbering or names: ``file_id, one_block,
    line_block, line``. The lines of a file and block are in one partition, so groups
    over these columns and more need no further shuffle."""
    return _delivered_rows(lines, _file_catalog(lines, files)).select(
        *BLOCK_KEYS, F.explode(cr_pieces(F.col("text"))).alias("line"))


def line_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Number of lines of every listed file that has rows: ``file_id, lines``."""
    rows = _delivered_rows(lines, _file_catalog(lines, files))
    return rows.groupBy("file_id").agg(
        F.sum(F.size(cr_pieces(F.col("text")))).cast("bigint").alias("lines"))


def read_line_table_blocks(lines: DataFrame, files: DataFrame,
                           block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, bool]:
    """Numbered lines of the listed files, and whether any file spans blocks.

    Returns ``file_id, line_no, line, file_lines, line_block, one_block``:
    ``file_lines`` is the number of lines of the row's file, ``line_block`` the
    offset block the line came from (0 for files within one block) and
    ``one_block`` whether the file lies in one block. The lines of a file and
    block are in one partition, so windows and groups over ``file_id, one_block,
    line_block`` and more columns need no further shuffle. ``block_bytes`` is the
    block width.

    The number of partitions grows with the text: joined by their size as lines,
    partitions would no longer fit into memory as words.
    """
    catalog = _file_catalog(lines, files, materialize=True)
    multi, size = _extent(catalog, block_bytes)
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, size // BLOCK_BYTES + 1)
    pieces = F.size(cr_pieces(F.col("text"))).cast("bigint")
    rows = _delivered_rows(lines, catalog, block_bytes, parts).withColumn("_pieces", pieces)
    numbered = running_sum(rows, keys=BLOCK_KEYS, order="byte_offset",
                           value="_pieces", out="_start", exclusive=True, total_out="file_lines")
    if multi:
        # Only the files that span blocks are read for the blocks' offsets.
        spanning = catalog.where(_block(F.col("first_offset"), block_bytes)
                                 != _block(F.col("last_offset"), block_bytes))
        counts = _delivered_rows(lines, spanning, block_bytes).withColumn("_pieces", pieces)
        offsets = block_offsets(counts, ["file_id"], "line_block", "_pieces")
        numbered = (numbered.join(F.broadcast(offsets), ["file_id", "line_block"], "left")
                    .withColumn("_start", F.col("_start") + F.coalesce("_off", F.lit(0)))
                    .withColumn("file_lines", F.coalesce("_tot", "file_lines")))
    result = numbered.select(
        "file_id", F.posexplode(cr_pieces(F.col("text"))).alias("_i", "line"),
        "_start", "file_lines", "line_block", "one_block",
    ).select("file_id", (F.col("_start") + F.col("_i") + 1).cast("bigint").alias("line_no"), "line",
             F.col("file_lines").cast("bigint").alias("file_lines"), "line_block", "one_block")
    return result, multi


def read_line_table(lines: DataFrame, files: DataFrame,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Numbered lines of the listed files with the names of their file (see
    ``read_line_table_blocks``)."""
    return with_files(read_line_table_blocks(lines, files, block_bytes)[0], files).select(
        "file_id", "input_set", "path", "file_name", "line_no", "line", "file_lines",
        "line_block", "one_block")


def read_documents(catalog: DataFrame, lines: DataFrame, input_set: str = "corpus",
                   folders: Sequence[str] | None = None) -> DataFrame:
    """Live files of one input set as numbered lines.

    Returns ``path, doc, line_no, line``: ``doc`` is the file's base name.
    """
    files = live_files(catalog, [input_set], folders)
    return read_line_table(lines, files).select(
        "path", F.col("file_name").alias("doc"), "line_no", "line")
