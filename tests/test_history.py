"""Past states of the case panel against staging the rows that had landed by then."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import case_rows
from comparison import diff, spark_rows
from dailypanel.plans import history, staging
from dailypanel.sources.tables import read_case_reports


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def restated(spark):
    """A country whose days are delivered late, revised, withdrawn and repeated; all figures are made up."""
    def row(day, cases, loaded, **more):
        return {"iso_code": "AAA", "report_date": f"2024-03-{day:02}", "new_cases": cases, "loaded_at": loaded, **more}

    return case_rows(spark, [
        row(1, 10, at(1, 9)), row(1, 12, at(3, 9)), row(1, 12, at(4, 9)),  # revised, then repeated
        row(2, 7, at(2, 9)), row(2, -7, at(5, 9)), row(2, 8, at(6, 9)),  # a negative version in between
        row(3, 5, at(9, 9)), row(3, 6, at(9, 9)),  # two versions in one load
        row(4, 3, at(4, 9)), row(4, -3, at(8, 9)),  # taken back for good
        {"iso_code": "ZZZ", "report_date": "bad", "loaded_at": dt.datetime(2024, 5, 1)},
    ])


def test_periods_of_restated_days(spark):
    got = history.staged_case_history(restated(spark)).orderBy("report_date", "valid_from")
    periods = [(r["report_date"].day, r["new_cases"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got.collect()]
    assert periods == [(1, 10, 1, 3), (1, 12, 3, None), (2, 7, 2, 5), (2, 8, 6, None), (3, 6, 9, None), (4, 3, 4, 8)]


def test_changes_of_restated_days(spark):
    raw = restated(spark)
    got = {r["report_date"].day: (r["change"], r["cases_then"], r["cases_now"]) for r in history.changes_since(raw, at(5)).collect()}
    assert got == {2: ("revised", 7, 8), 3: ("added", None, 6), 4: ("removed", 3, None)}
    got = {r["report_date"].day: (r["change"], r["cases_before"], r["cases_after"]) for r in history.changes_without_load_day(raw, dt.date(2024, 3, 8)).collect()}
    assert got == {4: ("returned", None, 3)}


def test_completeness_of_restated_days(spark):
    rows = {r["delay_days"]: tuple(r)[2:] for r in history.completeness_by_delay(restated(spark)).collect()}
    assert len(rows) == 29
    known = {d: rows[d][:2] for d in (0, 1, 2, 3, 4, 5, 6, 28)}
    assert known == {0: (2, 17), 1: (2, 17), 2: (2, 19), 3: (1, 12), 4: (2, 20), 5: (2, 20), 6: (3, 26), 28: (3, 26)}
    assert {r[2] for r in rows.values()} == {26}
    assert float(rows[0][3]) == 65.4 and float(rows[28][3]) == 100


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_gives_every_past_panel(spark, request, folder):
    raw = read_case_reports(spark, request.getfixturevalue(folder))
    past = history.staged_case_history(raw).cache()
    half = history.half_loaded_time(raw)
    n, landed = raw.count(), raw.where(F.col("loaded_at") <= F.lit(half)).count()
    assert 2 * landed >= n > 2 * raw.where(F.col("loaded_at") < F.lit(half)).count()
    last = raw.agg(F.max("loaded_at")).first()[0]
    for time in (half, last, half - dt.timedelta(days=100), dt.datetime(2000, 1, 1)):
        want = staging.stage_cases(staging.as_of_load(raw, time))
        assert not diff(spark_rows(history.as_known_at(past, time).select(want.columns)), spark_rows(want))
    before, now = staging.stage_cases(staging.as_of_load(raw, half)).count(), staging.stage_cases(raw).count()
    changes = defaultdict(int, {r["change"]: r["count"] for r in history.changes_since(raw, half).groupBy("change").count().collect()})
    assert changes["added"] and before + changes["added"] - changes["removed"] == now
    assert history.changes_since(raw, last).count() == 0


def test_completeness_equals_staging_each_past_day(spark, odd_dir):
    raw = read_case_reports(spark, odd_dir)
    got = {(r["iso_code"], r["delay_days"]): tuple(r)[2:5] for r in history.completeness_by_delay(raw).collect()}
    versions = defaultdict(list)
    periods = history.staged_case_history(raw).select("iso_code", "report_date", "continent", "new_cases", "valid_from", "valid_to")
    for r in periods.collect():
        versions[r["iso_code"], r["report_date"]].append(r)
    newest = raw.agg(F.max("loaded_at")).first()[0].date()
    want = defaultdict(lambda: [0, 0, 0])
    for (code, day), rows in versions.items():
        final = [r for r in rows if r["valid_to"] is None and (r["continent"] or "").strip()]
        if not final or (newest - day).days < 28:
            continue
        for delay in range(29):
            end = day + dt.timedelta(days=delay)
            known = [r for r in rows if r["valid_from"].date() <= end and (r["valid_to"] is None or r["valid_to"].date() > end)]
            assert len(known) <= 1
            sums = want[code, delay]
            sums[0] += len(known)
            sums[1] += sum(r["new_cases"] or 0 for r in known)
            sums[2] += final[0]["new_cases"] or 0
    assert got == {k: tuple(v) for k, v in want.items()}
