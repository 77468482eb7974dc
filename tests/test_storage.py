"""Stored tables: versioned atomic replacement and reads from a grid of files.

The small tables written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dailypanel.sources.storage import current_version, fresh_folder, grid_read, read_stored, replace_table, write_grid


def test_replacing_commits_a_new_version(spark):
    path = fresh_folder(spark, "versions")
    replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert read_stored(spark, path).count() == 5
    assert current_version(spark, path).endswith("v=0000000002")


def test_a_failed_write_keeps_the_previous_contents(spark):
    path = fresh_folder(spark, "failed")
    replace_table(spark.range(3), path)
    # Division by zero under ANSI mode makes the write job fail part-way.
    broken = spark.range(10).select((F.lit(1) / (F.col("id") - 7)).alias("x"))
    with pytest.raises(Exception):
        replace_table(broken, path)
    assert read_stored(spark, path).count() == 3
    assert [p.name for p in Path(path.removeprefix("file:")).iterdir()] == ["v=0000000001"]  # no partial output is left


def test_grid_reads_open_few_files(spark):
    """Reads by either key open a row or column of the grid, reads by both a cell or two."""
    folder, keys = fresh_folder(spark, "grid"), ("iso_code", "report_date")
    start = dt.date(2021, 1, 1)
    rows = [(f"C{c:02}", start + dt.timedelta(days=i), i) for c in range(16) for i in range(80)] + [(None, start, 1), ("C01", None, 2)]
    df = spark.createDataFrame(rows, "iso_code string, report_date date, v long")
    write_grid(df, folder, keys, df)

    def read(**bounds):
        got = grid_read(spark, folder, df.schema, keys, **bounds)
        return got.count(), len(got.inputFiles())

    count, files = read()
    assert count == len(rows) and files >= 64
    day = start + dt.timedelta(days=33)
    assert read(second=(day, day)) == (16, 8)
    assert read(first=("C05", "C05")) == (80, 8)
    assert read(first=("C05", "C05"), second=(day, day + dt.timedelta(days=9))) == (10, 2)
    assert read(first=("ZZZ", "ZZZ"))[0] == read(second=(day, start))[0] == 0
