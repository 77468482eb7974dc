"""Landing CSV delivery lines and auditing delivery files.

Lines built inside these tests (codes, names, figures) are made up.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comparison import diff, normalise
from csv_reference import land, split_line
from dailypanel import jobs
from dailypanel.schemas import CASE_FEED_FIELDS, VACCINATION_FEED_FIELDS
from dailypanel.sources.feed_csv import (
    audit_feed_files,
    field_count,
    land_feed_lines,
    load_cases_csv,
    load_feed_csv,
)

T0 = dt.datetime(2024, 1, 2, 3, 4, 5)
LINES_SCHEMA = "file_name string, feed string, line_no bigint, line string, delivered_at timestamp"


def _rows(df):
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_reference_splitter_handles_quotes_and_nulls():
    assert split_line('a,"b,c","d""e",,"",\\N') == ["a", "b,c", 'd"e', None, "", None]


def test_landing_pads_cuts_and_unquotes(spark):
    header = ",".join(VACCINATION_FEED_FIELDS)
    rows = [
        ("v/1.csv", "vaccinations", 1, header, T0),
        ("v/1.csv", "vaccinations", 2, 'AAA,"Name, with comma",2021-01-05,1,2,3\r', T0),
        ("v/1.csv", "vaccinations", 3, "", T0),
        ("v/1.csv", "vaccinations", 4, ",".join(str(i) for i in range(16)), T0),
        ("v/1.csv", "vaccinations", 5, 'BBB,"say ""hi""",\\N,"",,x', T0),
        ("c/1.csv", "cases", 2, "not,this,feed", T0),
    ]
    got = land_feed_lines(_lines(spark, rows), "vaccinations", VACCINATION_FEED_FIELDS)
    by_line = {r["line_no"]: r for r in got.collect()}
    assert sorted(by_line) == [2, 4, 5]
    assert by_line[2]["location"] == "Name, with comma"
    assert by_line[2]["people_fully_vaccinated"] == "3"
    assert by_line[2]["total_boosters"] is None
    assert by_line[4]["new_vaccinations_smoothed_per_million"] == "13"
    assert by_line[5]["location"] == 'say "hi"'
    assert by_line[5]["report_date"] is None
    assert by_line[5]["total_vaccinations"] == ""
    assert by_line[5]["people_vaccinated"] is None
    assert by_line[5]["people_fully_vaccinated"] == "x"


def _compare_with_reference(spark, folder, feed, fields):
    raw = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    lines = [tuple(r) for r in raw.select("file_name", "feed", "line_no", "line", "delivered_at").collect()]
    want = [tuple(normalise(v) for v in r) for r in land(lines, feed, len(fields))]
    got = _rows(land_feed_lines(raw, feed, fields))
    assert not diff(got, want), diff(got, want)


def test_case_feed_matches_reference_parser(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        _compare_with_reference(spark, folder, "cases", CASE_FEED_FIELDS)


def test_vaccination_feed_matches_reference_parser(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        _compare_with_reference(spark, folder, "vaccinations", VACCINATION_FEED_FIELDS)


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("a,,",), ('"x"',)], "line string")
    assert [r[0] for r in df.select(field_count(F.col("line"))).collect()] == [3, 3, 1]


def test_file_audit_counts_widths_and_headers(spark):
    cases_header = ",".join(CASE_FEED_FIELDS).replace("report_date", "date")
    vacc_header = "\ufeff" + ",".join(VACCINATION_FEED_FIELDS) + "\r"
    rows = [
        ("c/1.csv", "cases", 1, cases_header, T0),
        ("c/1.csv", "cases", 2, ",".join(["x"] * 21), T0),
        ("c/1.csv", "cases", 3, ",".join(["x"] * 20), T0),
        ("c/1.csv", "cases", 4, ",".join(["x"] * 22), T0),
        ("c/1.csv", "cases", 5, "", T0),
        ("v/1.csv", "vaccinations", 1, vacc_header, T0),
        ("v/1.csv", "vaccinations", 2, '"a,b",' + ",".join(["x"] * 13), T0),
        ("v/2.csv", "vaccinations", 1, "iso_code,location", T0),
    ]
    layouts = {"cases": CASE_FEED_FIELDS, "vaccinations": VACCINATION_FEED_FIELDS}
    got = {r["file_name"]: r for r in audit_feed_files(_lines(spark, rows), layouts).collect()}
    assert got["c/1.csv"]["header_ok"] is True
    assert (got["c/1.csv"]["data_lines"], got["c/1.csv"]["short_lines"], got["c/1.csv"]["long_lines"]) == (3, 1, 1)
    assert got["v/1.csv"]["header_ok"] is True
    assert (got["v/1.csv"]["data_lines"], got["v/1.csv"]["short_lines"]) == (1, 0)
    assert got["v/2.csv"]["header_ok"] is False
    assert got["v/2.csv"]["data_lines"] == 0


def test_feed_file_audit_job_covers_every_file(spark, small_dir):
    audit = jobs.feed_file_audit(spark, small_dir)
    files = spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet")).select("file_name").distinct()
    assert audit.count() == files.count()


def test_csv_files_load_by_position(spark, tmp_path):
    path = tmp_path / "deliveries"
    path.mkdir()
    (path / "a.csv").write_text(
        "iso_code,location,date\nAAA,\"Name, Inc\",2021-01-05,1\nBBB,,2021-01-06\n", encoding="utf-8"
    )
    df = load_feed_csv(spark, str(path), VACCINATION_FEED_FIELDS, loaded_at=T0)
    rows = sorted(df.collect(), key=lambda r: r["iso_code"])
    assert [r["iso_code"] for r in rows] == ["AAA", "BBB"]
    assert rows[0]["location"] == "Name, Inc"
    assert rows[0]["total_vaccinations"] == "1"
    assert rows[1]["location"] is None
    assert rows[1]["loaded_at"] == T0


def test_case_csv_files_keep_quoted_empty_fields(spark, tmp_path):
    path = tmp_path / "cases"
    path.mkdir()
    header = ",".join(CASE_FEED_FIELDS)
    (path / "b.csv").write_text(header + '\nAAA,"",Testland,2021-01-05,\\N,7\n', encoding="utf-8")
    row = load_cases_csv(spark, str(path), loaded_at=T0).collect()[0]
    assert (row["continent"], row["total_cases"], row["new_cases"], row["weekly_hosp_admissions"]) == ("", None, "7", None)


def test_file_audit_matches_reference_counts(spark, small_dir, odd_dir):
    layouts = {"cases": CASE_FEED_FIELDS, "vaccinations": VACCINATION_FEED_FIELDS}
    for folder in (small_dir, odd_dir):
        raw = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
        files: dict = {}
        for r in raw.collect():
            f = files.setdefault(
                r["file_name"],
                {"feed": r["feed"], "header_ok": False, "data": 0, "short": 0, "long": 0, "at": r["delivered_at"]},
            )
            line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            width = len(layouts[r["feed"]])
            if r["line_no"] == 1:
                names = split_line(line.removeprefix("\ufeff"))
                layout = layouts[r["feed"]]
                f["header_ok"] = len(names) == width and all(
                    got == name or (name == "report_date" and got == "date") for got, name in zip(names, layout)
                )
            elif line != "":
                n = len(split_line(line))
                f["data"] += 1
                f["short"] += n < width
                f["long"] += n > width
        want = [
            tuple(normalise(v) for v in (name, f["feed"], f["header_ok"], f["data"], f["short"], f["long"], f["at"]))
            for name, f in files.items()
        ]
        got = _rows(jobs.feed_file_audit(spark, folder))
        assert not diff(got, want), diff(got, want)


def test_field_count_agrees_with_landing(spark):
    lines = ['5" x,y,6" z', 'a,"b,c', 'a,"b ""x"", c",d', '"",b', '"a,b",c', "", 'a,"' + "y," * 50_000 + '",c']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    counts = [r[0] for r in df.orderBy("i").select(field_count(F.col("line"))).collect()]
    assert counts == [3, 2, 3, 2, 2, 1, 3]
