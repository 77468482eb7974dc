"""Plan shape and repeatability properties of the jobs."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from comparison import diff, spark_rows
from dailypanel import jobs
from dailypanel.functions.parsing import utc_date
from dailypanel.plans import build, history, staging
from dailypanel.sources.storage import fresh_folder, has_table, read_stored
from dailypanel.sources.tables import read_case_reports, read_country_lookup, read_vaccination_reports

# Jobs that write stored tables or run streams while being planned.
_EFFECTFUL = {
    "build_all_datasets",
    "rerun_build_after_stop",
    "incremental_trend_upsert",
    "incremental_summary_upsert",
    "trend_range_read",
    "trend_date_read",
    "land_case_feed",
    "land_vaccination_feed",
    "refresh_from_deliveries",
    "reopen_published_views",
    "quarantine_case_rows",
    "quarantine_vaccination_rows",
    "staged_case_history",
    "delivery_footprint",
    "withdraw_delivery_day",
}
_PLANNABLE = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in _EFFECTFUL
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _PLANNABLE)
def test_no_python_evaluation_or_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_trends_shuffle_budget(spark, small_dir):
    plan = _plan(jobs.daily_trends(spark, small_dir))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 3, exchanges


def test_staging_ignores_input_order_and_partitioning(spark, odd_dir):
    raw = read_case_reports(spark, odd_dir)
    a = spark_rows(staging.stage_cases(raw))
    b = spark_rows(staging.stage_cases(raw.repartition(7).orderBy("loaded_at", ascending=False)))
    assert not diff(a, b)


def test_build_survives_a_stop_and_reruns_identically(spark, odd_dir):
    raw = (
        read_case_reports(spark, odd_dir),
        read_vaccination_reports(spark, odd_dir),
        read_country_lookup(spark, odd_dir),
    )
    once, twice = fresh_folder(spark, "once"), fresh_folder(spark, "twice")
    first = spark_rows(build.build_report(build.build(*raw, once)))
    with pytest.raises(build.BuildStopped):
        build.build(*raw, twice, stop_after="country_summary")
    second = spark_rows(build.build_report(build.build(*raw, twice)))
    assert not diff(first, second)
    stored = {r[0]: r[2] for r in first}
    assert not any(stored[name] for name in build.VIEW_NAMES if name not in build.STORED_MARTS)
    for mart in build.STORED_MARTS:
        if stored[mart]:
            read = lambda out: build.read_trends(spark, out) if mart == "daily_trends" else read_stored(spark, build.mart_path(out, mart))
            a, b = spark_rows(read(once)), spark_rows(read(twice))
            assert not diff(a, b), mart
        else:
            assert not has_table(spark, build.mart_path(once, mart))


def test_marts_failing_their_checks_are_not_stored(spark, small_dir):
    report = {r["dataset"]: r for r in jobs.build_all_datasets(spark, small_dir).collect()}
    checks = {
        "daily_trends": jobs.check_trend_constraints,
        "country_summary": jobs.check_summary_constraints,
        "wave_onsets": jobs.check_wave_constraints,
    }
    for mart, check in checks.items():
        clean = all(r["violations"] == 0 for r in check(spark, small_dir).collect())
        assert report[mart]["stored"] == clean, mart
        assert report[mart]["row_count"] == getattr(jobs, mart)(spark, small_dir).count()


def test_published_views_answer_sql(spark, small_dir):
    counts = {r["view_name"]: r["row_count"] for r in jobs.publish_sql_views(spark, small_dir).collect()}
    assert set(counts) == set(build.VIEW_NAMES.values())
    assert spark.sql("SELECT count(*) FROM mart_daily_trends").first()[0] == counts["mart_daily_trends"]
    assert counts["mart_daily_trends"] == jobs.daily_trends(spark, small_dir).count()


def test_a_later_session_opens_the_latest_build(spark, small_dir, odd_dir):
    """All names switch together, show marts that failed their checks too, and answer the acceptance query."""
    out = fresh_folder(spark, "published")
    counts = {}
    for folder in (odd_dir, small_dir):
        report = {r["dataset"]: r for r in jobs.build_all_datasets(spark, folder, out).collect()}
        later = spark.newSession()
        names = build.open_published(later, out)
        assert names == sorted(build.VIEW_NAMES.values())
        for dataset, view in build.VIEW_NAMES.items():
            assert later.table(view).count() == report[dataset]["row_count"]
            counts.setdefault(dataset, []).append(report[dataset])
        top = later.sql(
            "SELECT iso_code, location, total_cases, case_fatality_rate, pct_fully_vaccinated, rank_by_total_cases "
            "FROM vw_top_countries ORDER BY total_cases DESC NULLS LAST, iso_code, location LIMIT 10"
        )
        assert not diff(spark_rows(top), spark_rows(jobs.top_ten_countries(spark, folder)))
    assert any(not r["stored"] for mart in build.STORED_MARTS for r in counts[mart])  # a failed check is among the cases


def test_a_withdrawn_delivery_day_stays_out_of_later_builds(spark, odd_dir):
    raw = read_case_reports(spark, odd_dir)
    day, out = history.busiest_load_day(raw), fresh_folder(spark, "withdrawn")
    changes = jobs.withdraw_delivery_day(spark, odd_dir, out)
    rest = raw.where(utc_date("loaded_at") != F.lit(day))
    assert 0 < rest.count() < raw.count()
    for _ in range(2):
        assert not diff(spark_rows(spark.table("stg_cases")), spark_rows(staging.stage_cases(rest)))
        assert read_stored(spark, f"{out}/{build.WITHDRAWN}").count() == raw.count() - rest.count()
        jobs.build_all_datasets(spark, odd_dir, out)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    before, after = staging.stage_cases(raw), staging.stage_cases(rest)
    assert before.count() - counts.get("removed", 0) + counts.get("returned", 0) == after.count()
    assert counts["removed"] + counts["reverted"] == before.exceptAll(after).count()


def test_refresh_lands_and_builds_alike_each_time(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    lookup = read_country_lookup(spark, odd_dir)
    out = fresh_folder(spark, "refreshed")
    first = build.refresh_from_deliveries(lines, lookup, out).collect()
    assert len(first) == 11 and [r["stored"] for r in first[:2]] == [True, True]
    assert build.refresh_from_deliveries(lines.repartition(5).orderBy("line"), lookup, out).collect() == first
    none = build.refresh_from_deliveries(lines.where("feed = 'vaccinations'"), lookup, out).collect()
    assert none[0]["row_count"] == 0 and none[1] == first[1]
