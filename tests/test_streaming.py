"""Streaming jobs: results, restarts over a growing landing folder, watermark.

The line table is landed as several Parquet files; a job is run over the
first files, stopped, and restarted after the rest have landed. The final
table must equal the statement over the whole table, so a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linecraft.streaming import jobs, jobs_sql
from tests.compare import assert_same


def _land(table_file: str, folder: str, parts: int) -> list[str]:
    """Split a line table into ``parts`` files landed in ``folder``, oldest first."""
    rows = pq.read_table(table_file)
    step = -(-rows.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return names


def _two_phase(job, table: str, tables_dir: str, tmp_path, parts: int = 4):
    """Run ``job`` on the first half of the landed files, then on all of them."""
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    files = _land(os.path.join(tables_dir, f"{table}.parquet"), str(staging), parts)
    os.makedirs(landing)
    state = str(tmp_path / "state")
    for name in files[: parts // 2]:
        os.link(name, landing / os.path.basename(name))
    job(state_dir=state, source=str(landing), max_files_per_trigger=1)
    for name in files[parts // 2:]:
        os.link(name, landing / os.path.basename(name))
    return job(state_dir=state, source=str(landing), max_files_per_trigger=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_word_count_survives_restart(spark, data_dir, folder, tmp_path):
    tables_dir = os.path.join(data_dir, folder)
    got = _two_phase(lambda **kw: jobs.streaming_word_count(spark, tables_dir, **kw),
                     "text_lines", tables_dir, tmp_path)
    assert_same(got, tables_dir, jobs_sql.STREAMING_WORD_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_dedup_lines_emits_each_line_once(spark, data_dir, folder, tmp_path):
    tables_dir = os.path.join(data_dir, folder)
    got = _two_phase(lambda **kw: jobs.streaming_dedup_lines(spark, tables_dir, **kw),
                     "record_lines", tables_dir, tmp_path)
    assert_same(got, tables_dir, jobs_sql.STREAMING_DEDUP_LINES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_record_day_counts_survives_restart(spark, data_dir, folder, tmp_path):
    tables_dir = os.path.join(data_dir, folder)
    got = _two_phase(lambda **kw: jobs.streaming_record_day_counts(spark, tables_dir, **kw),
                     "record_lines", tables_dir, tmp_path)
    assert_same(got, tables_dir, jobs_sql.STREAMING_RECORD_DAY_COUNTS_SQL)


def _tiny_tables(folder: str) -> None:
    """A made-up catalog of three records files (ids 1-3, no removals)."""
    when = datetime.datetime(2020, 2, 1)
    catalog = pa.table({
        "file_id": pa.array([1, 2, 3], pa.int64()),
        "input_set": ["records"] * 3,
        "path": ["/in/records/a.txt", "/in/records/b.txt", "/in/records/c.txt"],
        "file_name": ["a.txt", "b.txt", "c.txt"],
        "line_sep": ["\n"] * 3,
        "modified_at": [when] * 3,
        "arrived_at": [when] * 3,
        "deleted": [False] * 3,
    })
    os.makedirs(folder)
    pq.write_table(catalog, os.path.join(folder, "text_files.parquet"))


def _land_rows(folder: str, name: str, file_id: int, lines: list[str | None], mtime: int):
    table = pa.table({"file_id": pa.array([file_id] * len(lines), pa.int64()),
                      "byte_offset": pa.array(range(len(lines)), pa.int64()),
                      "line": pa.array(lines, pa.string())})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_watermark_drops_late_records_and_finalizes_closed_days(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _tiny_tables(tables)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    # Made-up record lines: the first batch covers Jan 1-5, the second moves
    # the watermark to Jan 9, so the third batch's Jan 1 and Jan 3 records
    # are late for closed days; the fourth repeats a delivered row.
    _land_rows(landing, "p0.parquet", 1,
               ["2020-01-01 a", "2020-01-01 b", "2020-1-2 a", "2020-01-03 c",
                "2020-01-04 a", "2020-01-05 a"], 1_000_000)
    _land_rows(landing, "p1.parquet", 2, ["2020-01-10 a"], 1_000_001)
    _land_rows(landing, "p2.parquet", 3, ["2020-01-01 late", "not a record", "2020-01-03 late"],
               1_000_002)
    _land_rows(landing, "p3.parquet", 1, ["2020-01-01 a"], 1_000_003)
    got = jobs.windowed_record_counts_watermark(
        spark, tables, str(tmp_path / "state"), source=landing, max_files_per_trigger=1,
        allowed_lateness="1 day")
    rows = {r["day"]: r["n"] for r in got.collect()}
    day = datetime.date
    assert rows == {day(2020, 1, 1): 2, day(2020, 1, 2): 1, day(2020, 1, 3): 1,
                    day(2020, 1, 4): 1, day(2020, 1, 5): 1}


def test_record_day_counts_keep_late_records(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _tiny_tables(tables)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    # Made-up record lines: a late record, an invalid, a blank and a null line.
    _land_rows(landing, "p0.parquet", 1, ["2020-01-01 a", "2020-01-05 a"], 1_000_000)
    _land_rows(landing, "p1.parquet", 2, ["2020-01-01 late", "not a record", "", None],
               1_000_001)
    _land_rows(landing, "p2.parquet", 1, ["2020-01-01 a"], 1_000_002)
    state = str(tmp_path / "state")
    got = jobs.streaming_record_day_counts(spark, tables, state, source=landing,
                                           max_files_per_trigger=1)
    assert {r["day"]: r["n"] for r in got.collect()} == {
        datetime.date(2020, 1, 1): 2, datetime.date(2020, 1, 5): 1}
    rejected = [(r["file_id"], r["line"]) for r in jobs.quarantined_records(spark, state).collect()]
    assert rejected == [(2, "not a record")]


def test_started_stream_reaches_the_same_counts(spark, data_dir, tmp_path):
    tables_dir = os.path.join(data_dir, "odd")
    state = str(tmp_path / "state")
    query = jobs.start_stream(spark, "streaming_word_count", tables_dir, state,
                              processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(jobs.latest_word_counts(spark, state + "/counts"), tables_dir,
                jobs_sql.STREAMING_WORD_COUNT_SQL)


@pytest.mark.parametrize("replaced", [False, True])
def test_stream_follows_a_changing_catalog(spark, tmp_path, replaced):
    """Files catalogued after the start, before or after their lines, count once,
    whether the catalog is a folder that grows or one file that is replaced."""
    state, landing = str(tmp_path / "state"), tmp_path / "landing"
    catalog = tmp_path / "text_files.parquet"
    os.makedirs(landing)
    listed = []
    if not replaced:
        os.makedirs(catalog)

    def list_files(name, rows):
        listed.extend(rows)
        if replaced:
            pq.write_table(pa.Table.from_pylist(listed), str(catalog))
        else:
            add(catalog, name, rows)

    def add(folder, name, rows):
        pq.write_table(pa.Table.from_pylist(rows), str(folder / f"{name}.parquet"))

    def catalogued(file_id):
        now = datetime.datetime(2014, 1, file_id)
        return {"file_id": file_id, "input_set": "corpus", "path": f"/in/{file_id}.txt",
                "file_name": f"{file_id}.txt", "line_sep": "LF", "modified_at": now,
                "arrived_at": now, "deleted": False}

    def counts():
        found = jobs.streaming_word_count(spark, str(tmp_path), state_dir=state,
                                          source=str(landing)).collect()
        return {r["word"]: r["n"] for r in found}

    list_files("a", [catalogued(1)])
    add(landing, "a", [{"file_id": 1, "byte_offset": 0, "line": "x y"},
                       {"file_id": 2, "byte_offset": 0, "line": "x early"}])
    assert counts() == {"x": 1, "y": 1}
    list_files("b", [catalogued(2)])
    assert counts() == {"x": 2, "y": 1, "early": 1}
    list_files("c", [catalogued(3)])
    add(landing, "b", [{"file_id": 3, "byte_offset": 0, "line": "x late"}])
    assert counts() == {"x": 3, "y": 1, "early": 1, "late": 1}
    assert counts() == {"x": 3, "y": 1, "early": 1, "late": 1}
