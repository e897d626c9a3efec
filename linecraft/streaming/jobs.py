"""Streaming jobs over a landing folder of line rows.

Every job keeps its checkpoint (source offsets, state store) and its output
under one state folder, so a stopped job restarted with the same folder
resumes where it stopped: the checkpoint replays an unfinished micro-batch
with the same rows, and each output is written so that a replay changes
nothing.

* Tables written per micro-batch go to ``<table>/batch_id=<n>``. Writing a
  batch again overwrites its own folder only, so a replay neither loses
  nor doubles rows.
* Append-only outputs use the Parquet file sink, whose commit log makes
  each micro-batch's files visible exactly once.

A job is two streams: the first passes on the rows of catalogued files (see
``line_stream``) and, after each of its micro-batches, lets the second, which
computes the job, take them in.

Each job function runs the stream until the files present at its start
are processed (``availableNow``) and returns the resulting table;
``start_stream`` starts the same query with a processing-time trigger and
returns the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.parse import is_blank, record_fields
from linecraft.operators.aggregate import tokenize
from linecraft.session import entries, fresh_folder, table_path
from linecraft.sources.tables import LINE_TABLE_OF_SET, LINE_TABLE_SCHEMA
from linecraft.streaming.line_stream import (pass_on_rows, read_known_rows, read_line_rows,
                                             stream_lines)


def _feed(spark: SparkSession, job, tables_dir: str, state_dir: str, input_set: str,
          source: str | None, max_files_per_trigger: int | None,
          processing_time: str | None = None):
    """Start the stream that passes rows on to ``job``; returns its StreamingQuery.

    ``job`` takes the lines and returns a configured stream writer and its
    output path. Without ``processing_time`` the query processes the input
    present at its start and stops (``availableNow``); with it, it keeps running
    and starts a micro-batch at that interval.
    """
    catalog, known = table_path(tables_dir, "text_files"), f"{state_dir}/known"
    waiting = f"{state_dir}/waiting"

    def take_in() -> None:
        writer, path = job(stream_lines(read_known_rows(spark, known)))
        writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(
            availableNow=True)
        (writer.start(path) if path else writer.start()).awaitTermination()

    def pass_on(rows: DataFrame, batch_id: int) -> None:
        left = f"{waiting}/{batch_id - 1}"
        if str(batch_id - 1) in entries(spark, waiting):
            rows = rows.unionByName(rows.sparkSession.read.schema(LINE_TABLE_SCHEMA).parquet(left))
        pass_on_rows(rows, catalog, input_set, known, f"{waiting}/{batch_id}")
        take_in()

    source = source or table_path(tables_dir, LINE_TABLE_OF_SET[input_set])
    writer = read_line_rows(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        pass_on).option("checkpointLocation", f"{state_dir}/landed")
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    # Files may have been catalogued since, without any new line.
    last = max((int(name) for name in entries(spark, waiting) if name.isdigit()), default=None)
    if last is not None:
        rows = spark.read.schema(LINE_TABLE_SCHEMA).parquet(f"{waiting}/{last}")
        if not rows.join(spark.read.parquet(catalog), "file_id", "left_semi").isEmpty():
            pass_on_rows(rows, catalog, input_set, known, f"{waiting}/again")
            take_in()
    return query


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the table's folder for that batch."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(table)


def _word_count_writer(lines: DataFrame, state_dir: str):
    words = tokenize(lines)
    counts_table = f"{state_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy("word").agg(F.count(F.lit(1)).alias("n")), counts_table, batch_id)

    return words.writeStream.outputMode("append").foreachBatch(write), None


def streaming_word_count(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over corpus lines as they arrive: ``word, n``.

    Each micro-batch writes the counts of its own words to
    ``<state>/counts``; the current table is their sum over all batches.
    """
    state_dir = state_dir or fresh_folder(spark, "streaming-word-count")
    _run(spark, "streaming_word_count", tables_dir, state_dir, source, max_files_per_trigger)
    return latest_word_counts(spark, f"{state_dir}/counts")


def latest_word_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Sum of the per-batch word counts: ``word, n``."""
    per_batch = _read_batches(spark, counts_table, "word string, n bigint")
    return per_batch.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def _dedup_lines_writer(lines: DataFrame, state_dir: str):
    distinct = lines.select("line").dropDuplicates(["line"])
    return distinct.writeStream.outputMode("append").format("parquet"), f"{state_dir}/lines"


def streaming_dedup_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct record line once, appended when it first arrives: ``line``.

    The lines already emitted are the stream's state; the output is a
    Parquet file sink at ``<state>/lines``.
    """
    state_dir = state_dir or fresh_folder(spark, "streaming-dedup-lines")
    _run(spark, "streaming_dedup_lines", tables_dir, state_dir, source, max_files_per_trigger)
    return spark.read.schema("line string").parquet(f"{state_dir}/lines")


def _parsed_records(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_rec", record_fields(F.col("line")))


def _record_day_counts_writer(lines: DataFrame, state_dir: str):
    counts_table, quarantine = f"{state_dir}/day_counts", f"{state_dir}/quarantine"
    parsed = _parsed_records(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = batch.where(F.col("_rec").isNotNull())
        _write_batch(valid.groupBy(F.col("_rec.day").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n")), counts_table, batch_id)
        rejected = batch.where(F.col("_rec").isNull() & ~is_blank(F.col("line")))
        _write_batch(rejected.select("file_id", "byte_offset", "line"), quarantine, batch_id)
        batch.unpersist()

    return parsed.writeStream.outputMode("append").foreachBatch(write), None


def streaming_record_day_counts(spark: SparkSession, tables_dir: str,
                                state_dir: str | None = None, source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid records per day over the whole stream, late ones included: ``day, n``.

    Each micro-batch writes its per-day counts to ``<state>/day_counts`` and
    its invalid, non-blank lines to the side table ``<state>/quarantine``;
    the totals are the sums over all batches.
    """
    state_dir = state_dir or fresh_folder(spark, "streaming-record-day-counts")
    _run(spark, "streaming_record_day_counts", tables_dir, state_dir, source, max_files_per_trigger)
    return total_day_counts(spark, f"{state_dir}/day_counts")


def total_day_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Sum of the per-batch day counts: ``day, n``."""
    per_batch = _read_batches(spark, counts_table, "day date, n bigint")
    return per_batch.groupBy("day").agg(F.sum("n").cast("bigint").alias("n"))


def quarantined_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Invalid record lines set aside by ``streaming_record_day_counts``."""
    return _read_batches(spark, f"{state_dir}/quarantine",
                         "file_id bigint, byte_offset bigint, line string")


def _closed_day_counts_writer(lines: DataFrame, state_dir: str, allowed_lateness: str = "1 day"):
    parsed = _parsed_records(lines)
    events = parsed.where(F.col("_rec").isNotNull()).select(
        F.timestamp_seconds(F.unix_date("_rec.day") * F.lit(86_400).cast("bigint"))
        .alias("event_time"))
    closed = (events.withWatermark("event_time", allowed_lateness)
              .groupBy(F.window("event_time", "1 day"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.date_from_unix_date(F.floor(
                  F.unix_seconds("window.start") / 86_400).cast("int")).alias("day"),
                      F.col("n").cast("bigint").alias("n")))
    return (closed.writeStream.outputMode("append").format("parquet"),
            f"{state_dir}/closed_days")


def windowed_record_counts_watermark(spark: SparkSession, tables_dir: str,
                                     state_dir: str | None = None, source: str | None = None,
                                     max_files_per_trigger: int | None = None,
                                     allowed_lateness: str = "1 day") -> DataFrame:
    """Daily record counts finalized by an event-time watermark: ``day, n``.

    The event time is the record's day. The watermark trails the latest day
    seen by ``allowed_lateness``; a record for a day whose count was already
    emitted is dropped, and a day is emitted once, with its final count,
    when the watermark passes its end. Days still open when the available
    input is processed stay in the checkpointed state and are not returned.
    """
    state_dir = state_dir or fresh_folder(spark, "windowed-record-counts")
    _run(spark, "windowed_record_counts_watermark", tables_dir, state_dir, source,
         max_files_per_trigger, allowed_lateness=allowed_lateness)
    return spark.read.schema("day date, n bigint").parquet(f"{state_dir}/closed_days")


# The input set and the writer builder of each streaming job.
WRITERS = {
    "streaming_word_count": ("corpus", _word_count_writer),
    "streaming_dedup_lines": ("records", _dedup_lines_writer),
    "streaming_record_day_counts": ("records", _record_day_counts_writer),
    "windowed_record_counts_watermark": ("records", _closed_day_counts_writer),
}


def _run(spark: SparkSession, job: str, tables_dir: str, state_dir: str, source: str | None,
         max_files_per_trigger: int | None, processing_time: str | None = None, **options):
    input_set, writer = WRITERS[job]
    return _feed(spark, lambda lines: writer(lines, state_dir, **options), tables_dir, state_dir,
                 input_set, source, max_files_per_trigger, processing_time)


def start_stream(spark: SparkSession, job: str, tables_dir: str, state_dir: str,
                 processing_time: str = "1 minute", source: str | None = None,
                 max_files_per_trigger: int | None = None):
    """Start a streaming job that keeps running; returns its StreamingQuery.

    ``state_dir`` holds the checkpoints and outputs; stopping the query and
    starting it again with the same folder resumes where it stopped. The
    job's tables are read with the same functions as above, for example
    ``latest_word_counts(spark, state_dir + "/counts")``.
    """
    return _run(spark, job, tables_dir, state_dir, source, max_files_per_trigger, processing_time)
