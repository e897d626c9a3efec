"""Each query equals its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from linecraft.plans import ( files, files_sql,
                              tables)
from tests.compare import assert_same


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_late_files_do_not_depend_on_the_time_zone(spark, data_dir, zone):
    tables_dir = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(files.late_files(spark, tables_dir), tables_dir, files_sql.LATE_FILES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
