"""Hand-computed edge cases of staging, the marts and the views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import LOADED, case_rows, days, lookup_rows, vaccination_rows
from dailypanel.functions.arithmetic import coverage_tier, per_million
from dailypanel.functions.parsing import normalise_code, parse_date, parse_decimal, parse_integer
from dailypanel.operators.windows import rank_overall
from dailypanel.plans import marts, staging, views
from dailypanel.plans.analysis import excess_growth_alerts
from dailypanel.plans.panel import Panel

D = dt.date.fromisoformat


def _col(df, name, order="report_date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_integer_and_decimal_reading(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.7",), ("",), ("12abc",), (" 7 ",), ("-3.9",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_integer("s")).collect()] == [12, 12, 12, None, None, 7, -3, None]
    dec = spark.createDataFrame([("1.005",), ("99999.5",), ("n/a",)], "s string")
    assert [r[0] for r in dec.select(parse_decimal("s", 6, 2)).collect()] == [Decimal("1.01"), None, None]


def test_date_reading(spark):
    df = spark.createDataFrame([("2021-1-5",), ("2021-01-05",), ("05/01/2021",), ("2021-02-30",), ("",)], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"))).collect()]
    assert got == [D("2021-01-05"), D("2021-01-05"), None, None, None]


def test_coverage_tiers(spark):
    df = spark.createDataFrame([(60.0,), (59.99,), (30.0,), (0.01,), (0.0,), (None,)], "p double")
    assert [r[0] for r in df.select(coverage_tier("p")).collect()] == [
        "high (60%+)", "medium (30-60%)", "medium (30-60%)", "low (<30%)", "no data", "no data"
    ]


def test_latest_delivery_wins_and_codes_normalise(spark):
    later = LOADED + dt.timedelta(days=1)
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 5},
        {"iso_code": "aaa ", "report_date": "2021-1-5", "new_cases": 9, "loaded_at": later},
        {"iso_code": "", "report_date": "2021-01-05", "new_cases": 1},
        {"iso_code": "OWID_WRL", "report_date": "2021-01-05", "new_cases": 1},
        {"iso_code": "AAA", "report_date": "05/01/2021", "new_cases": 1},
    ])
    rows = staging.stage_cases(raw).collect()
    assert [(r["iso_code"], r["report_date"], r["new_cases"]) for r in rows] == [("AAA", D("2021-01-05"), 9)]


def test_negative_winner_removes_the_day(spark):
    later = LOADED + dt.timedelta(days=1)
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 5},
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": -1, "loaded_at": later},
        {"iso_code": "AAA", "report_date": "2021-01-06", "new_cases": 3, "new_deaths": -2},
    ])
    assert staging.stage_cases(raw).count() == 0
    reasons = sorted(r["reason"] for r in staging.split_cases(raw)[1].collect())
    assert reasons == ["negative", "negative", "superseded"]


def test_same_time_ties_go_to_greater_raw_fields(spark):
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 5, "location": "Alpha"},
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 7, "location": "Beta"},
        {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 9, "location": None},
    ])
    assert [r["location"] for r in staging.stage_cases(raw).collect()] == ["Beta"]


def test_quarantine_accounts_for_every_landed_row(spark):
    row = {"iso_code": "AAA", "report_date": "2021-01-05", "new_cases": 5}
    raw = case_rows(spark, [row, row, row, {**row, "new_cases": 4}, {"iso_code": None, "report_date": "x"}])
    q = staging.split_cases(raw)[1]
    assert q.count() + staging.stage_cases(raw).count() == raw.count()
    assert sorted(r["reason"] for r in q.collect()) == ["blank_key", "superseded", "superseded", "superseded"]


def test_running_max_keeps_leading_nulls(spark):
    raw = vaccination_rows(spark, days("2021-01-01", [None, 10, None, 8, 12], field="total_vaccinations"))
    staged = staging.stage_vaccinations(raw)
    assert _col(staged, "total_vaccinations") == [None, 10, 10, 10, 12]


def test_rolling_mean_divides_short_frames_by_their_size(spark):
    trends = marts.daily_trends(staging.stage_cases(case_rows(spark, days("2021-01-01", [1, 0, 0, 0]))))
    assert _col(trends, "cases_7day_avg") == [Decimal("1.0"), Decimal("0.5"), Decimal("0.3"), Decimal("0.3")]


def test_rows_not_days_define_the_window(spark):
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-01", "new_cases": 10},
        {"iso_code": "AAA", "report_date": "2021-03-01", "new_cases": 20},
    ])
    trends = marts.daily_trends(staging.stage_cases(raw))
    assert _col(trends, "cases_7day_avg") == [Decimal("10.0"), Decimal("15.0")]


def test_change_from_previous_row_sums_to_last_value(spark):
    trends = marts.daily_trends(staging.stage_cases(case_rows(spark, days("2021-01-01", [5, 8, 2]))))
    assert _col(trends, "cases_vs_prev_day") == [5, 3, -6]
    assert _col(trends, "cumulative_cases") == [5, 13, 15]


def test_blank_continents_leave_the_trends(spark):
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-01", "new_cases": 1, "continent": "Asia"},
        {"iso_code": "BBB", "report_date": "2021-01-01", "new_cases": 1, "continent": ""},
        {"iso_code": "CCC", "report_date": "2021-01-01", "new_cases": 1, "continent": None},
    ])
    assert [r["iso_code"] for r in marts.daily_trends(staging.stage_cases(raw)).collect()] == ["AAA"]


def test_ranks_tie_and_put_nulls_last(spark):
    df = spark.createDataFrame([("A", 9), ("B", 9), ("C", 4), ("D", None)], "k string, v long")
    ranked = rank_overall(df, {"r": "v"})
    assert _col(ranked, "r", "k") == [1, 1, 3, 4]


def test_one_report_gives_zero_days_tracked(spark):
    p = Panel(
        case_rows(spark, [{"iso_code": "AAA", "report_date": "2021-01-01", "new_cases": 0, "total_cases": 100, "total_deaths": 0}]),
        vaccination_rows(spark, []),
        lookup_rows(spark, [{"iso_code": "AAA", "location": "Testland", "population": 5000000}]),
    )
    row = p.summary.collect()[0]
    assert (row["first_case_date"], row["days_tracked"], row["case_fatality_rate"]) == (D("2021-01-01"), 0, Decimal("0.000"))


def test_latest_totals_stay_null(spark):
    rows = days("2021-01-01", [1, 1], total_deaths=1)
    rows[0]["total_cases"] = 100
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup_rows(spark, []))
    row = p.summary.collect()[0]
    assert row["total_cases"] is None and row["case_fatality_rate"] is None


def test_fatality_rate_rounds_exactly(spark):
    rows = [{"iso_code": "AAA", "report_date": "2021-01-01", "total_cases": 80, "total_deaths": 23}]
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup_rows(spark, []))
    assert p.summary.collect()[0]["case_fatality_rate"] == Decimal("28.750")
    lb = views.country_leaderboard(p.summary)
    assert lb.collect()[0]["cases_per_million"] is None


def test_one_wave_on_day_thirty(spark):
    trends = marts.daily_trends(staging.stage_cases(case_rows(spark, days("2021-01-01", [10] * 28 + [80] * 12))))
    waves = marts.wave_onsets(trends).collect()
    assert len(waves) == 1
    w = waves[0]
    assert w["wave_start_date"] == D("2021-01-30")
    assert (w["avg_cases_at_start"], w["baseline_avg"], w["surge_multiplier"]) == (
        Decimal("30.0"), Decimal("10.0"), Decimal("3.0")
    )


def test_zero_baseline_blocks_waves(spark):
    trends = marts.daily_trends(staging.stage_cases(case_rows(spark, days("2021-01-01", [0] * 28 + [80] * 12))))
    assert marts.wave_onsets(trends).count() == 0


def test_global_cumulative_is_the_largest_country(spark):
    raw = case_rows(spark, days("2021-01-01", [100]) + days("2021-01-01", [40], code="BBB"))
    g = views.global_trend(marts.daily_trends(staging.stage_cases(raw))).collect()[0]
    assert (g["global_new_cases"], g["global_cumulative_cases"], g["countries_reporting"]) == (140, 100, 2)


def test_week_over_week_growth(spark):
    raw = case_rows(spark, days("2021-01-01", [80, 1, 1, 1, 1, 1, 1, 103]))
    g = views.global_trend(marts.daily_trends(staging.stage_cases(raw)))
    assert _col(g, "wow_growth_pct") == [None] * 7 + [Decimal("28.8")]


def test_cohort_population_floor_is_strict(spark):
    rows = days("2021-01-01", [1], code="AAA") + days("2021-01-01", [1], code="BBB") + days("2021-01-01", [1], code="CCC")
    lookup = lookup_rows(spark, [
        {"iso_code": "AAA", "location": "A", "population": 1000000},
        {"iso_code": "BBB", "location": "B", "population": 1000001},
        {"iso_code": "CCC", "location": "C", "population": None},
    ])
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup)
    assert [r["iso_code"] for r in p.vacc_vs_cases.collect()] == ["BBB"]


def test_tier_summary_counts_only_the_latest_day(spark):
    rows = days("2021-01-01", [1, 1], code="AAA") + days("2021-01-01", [1], code="BBB")
    lookup = lookup_rows(spark, [
        {"iso_code": "AAA", "location": "A", "population": 2000000},
        {"iso_code": "BBB", "location": "B", "population": 2000000},
    ])
    vacc = vaccination_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-01", "people_fully_vaccinated_per_hundred": "10"},
        {"iso_code": "AAA", "report_date": "2021-01-02", "people_fully_vaccinated_per_hundred": "70"},
    ])
    p = Panel(case_rows(spark, rows), vacc, lookup)
    tiers = views.coverage_tier_summary(p.vacc_vs_cases).collect()
    assert [(r["vacc_tier"], r["countries"]) for r in tiers] == [("high (60%+)", 1)]
    assert {r["vacc_tier"] for r in p.vacc_vs_cases.collect()} == {"high (60%+)", "no data"}


def test_one_code_with_two_names_gives_two_dimension_rows(spark):
    raw = case_rows(spark, [
        {"iso_code": "AAA", "report_date": "2021-01-01", "location": "Testland"},
        {"iso_code": "AAA", "report_date": "2021-01-02", "location": "Testland "},
    ])
    p = Panel(raw, vaccination_rows(spark, []), lookup_rows(spark, [{"iso_code": "AAA", "location": "Official"}]))
    assert [r["location"] for r in p.dimension.collect()] == ["Official", "Official"]
    assert p.summary.count() == 2


def test_top_ten_breaks_ties_by_code(spark):
    rows = [{"iso_code": c, "report_date": "2021-01-01", "total_cases": 5} for c in ["BBB", "AAA"]]
    lookup = lookup_rows(spark, [{"iso_code": c, "location": c} for c in ["AAA", "BBB"]])
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup)
    assert [r["iso_code"] for r in views.top_ten_countries(p.leaderboard, k=1).collect()] == ["AAA"]


def test_too_wide_fatality_rate_is_reported_not_fatal(spark):
    from dailypanel.plans import summaries

    rows = [{"iso_code": "AAA", "report_date": "2021-01-01", "total_cases": 1, "total_deaths": 10}]
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup_rows(spark, [{"iso_code": "AAA", "location": "A"}]))
    check = summaries.check_summary(marts.summary_rows(p.staged_cases, p.staged_vaccinations, p.dimension))
    assert {r["rule"]: r["violations"] for r in check.collect()}["fits:case_fatality_rate"] == 1
    assert p.summary.collect()[0]["case_fatality_rate"] is None


def test_per_million_rounds_once(spark):
    df = spark.createDataFrame([(142_857_151, 1_000_000_007), (-142_857_151, 1_000_000_007), (1, 20_000_000), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(per_million("n", "d")).collect()]
    assert got == [Decimal("142857.1"), Decimal("-142857.1"), Decimal("0.1"), None]


def test_junk_counts_do_not_stop_the_trends(spark):
    # Made-up junk: two counts whose sum exceeds a bigint.
    rows = [{"iso_code": "AAA", "report_date": f"2021-01-0{d}", "new_cases": 9 * 10**18} for d in (1, 2)]
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup_rows(spark, []))
    assert [r["cumulative_cases"] for r in p.trends.orderBy("report_date").collect()] == [9 * 10**18, None]


def test_codes_lose_all_surrounding_white_space(spark):
    df = spark.createDataFrame([("\tabc\u00a0",), ("\u3000 x y ",)], "c string")
    assert [r[0] for r in df.select(normalise_code("c")).collect()] == ["ABC", "X Y"]


def test_growth_alerts(spark):
    # Means of 10.0 for eight days, then a day of 150 new cases: (6 * 10 + 150) / 7 = 30.0, so +200.0 %.
    cases = [10] * 8 + [150, 0, 0]
    rates = ["1.2"] * 8 + ["1.01", "1.00", None]
    rows = [
        {"iso_code": "AAA", "report_date": f"2021-01-{d:02d}", "new_cases": n, "reproduction_rate": r}
        for d, (n, r) in enumerate(zip(cases, rates), 1)
    ]
    p = Panel(case_rows(spark, rows), vaccination_rows(spark, []), lookup_rows(spark, []))
    alerts = excess_growth_alerts(p.trends, p.staged_cases).collect()
    assert [(str(r["report_date"]), str(r["growth_pct"]), str(r["reproduction_rate"])) for r in alerts] == [("2021-01-09", "200.0", "1.01")]
    assert excess_growth_alerts(p.trends, p.staged_cases, 200).collect() == []
