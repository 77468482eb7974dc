"""Laws of reports that are not stated as exact SQL: estimates and stored reads."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from builders import case_rows, days, lookup_rows, vaccination_rows
from comparison import diff, spark_rows
from dailypanel import jobs
from dailypanel.plans import analysis, staging
from dailypanel.plans.panel import Panel


def test_estimated_quantiles_are_values_of_allowed_rank(spark, small_dir):
    trends = jobs.daily_trends(spark, small_dir)
    est = jobs.approx_daily_case_quantiles(spark, small_dir)
    by_day = {}
    for r in trends.select("report_date", "new_cases").collect():
        by_day.setdefault(r["report_date"], []).append(r["new_cases"])
    for r in est.collect():
        values = sorted(by_day[r["report_date"]])
        n = len(values)
        assert r["countries"] == n
        for q, got in ((0.5, r["p50_new_cases"]), (0.9, r["p90_new_cases"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            slack = max(1, 0.01 * n)
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (r["report_date"], q, got, values)


def test_range_read_equals_filtering_the_mart(spark, small_dir):
    got = jobs.trend_range_read(spark, small_dir, code=" xbk ", start="2024-06-01", end="2024-06-30")
    want = jobs.daily_trends(spark, small_dir).where(
        (F.col("iso_code") == "XBK") & F.col("report_date").between("2024-06-01", "2024-06-30")
    )
    rows = spark_rows(got)
    assert rows and not diff(rows, spark_rows(want))
    assert jobs.trend_range_read(spark, small_dir, code="ZZZ", start="2024-06-01", end="2024-06-30").count() == 0


def test_default_reads_take_the_middle_of_the_reports(spark, small_dir):
    trends = [(r["iso_code"], r["report_date"]) for r in jobs.daily_trends(spark, small_dir).collect()]
    codes = sorted({c for c, _ in trends}, key=lambda c: (-sum(t[0] == c for t in trends), c))
    own = sorted(d for c, d in trends if c == codes[0])
    low, high = own[-(-len(own) // 4) - 1], own[-(-3 * len(own) // 4) - 1]
    got = [(r["iso_code"], r["report_date"]) for r in jobs.trend_range_read(spark, small_dir).collect()]
    assert sorted(got) == [(codes[0], d) for d in own if low <= d <= high]
    days = sorted({d for _, d in trends})
    middle = days[-(-len(days) // 2) - 1]
    got = jobs.trend_date_read(spark, small_dir)
    assert sorted((r["iso_code"], r["report_date"]) for r in got.collect()) == sorted(t for t in trends if t[1] == middle)


def test_correlation_matches_a_direct_computation(spark, small_dir, odd_dir):
    import math

    for folder in (small_dir, odd_dir):
        pairs = {
            (r["iso_code"], float(r["pct_fully_vaccinated"]), float(r["case_fatality_rate"]))
            for r in jobs.country_summary(spark, folder).collect()
            if r["pct_fully_vaccinated"] is not None and r["case_fatality_rate"] is not None
        }
        xs = [p[1] for p in pairs]
        ys = [p[2] for p in pairs]
        n = len(pairs)
        got = jobs.coverage_vs_fatality_correlation(spark, folder).first()
        assert got["countries"] == n
        if n < 2 or len(set(xs)) < 2 or len(set(ys)) < 2:
            assert got["pearson_r"] is None
            continue
        mx, my = sum(xs) / n, sum(ys) / n
        cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        r = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
        assert abs(got["pearson_r"] - r) < 1e-9


def test_huge_counts_stop_no_report(spark):
    """Sums beyond bigint are NULL; the counts are made up."""
    huge = 9 * 10**18
    rows = [r for code in ("AAA", "BBB") for r in days("2024-01-01", [huge] * 9, code=code, hosp_patients=huge, icu_patients=huge)]
    panel = Panel(case_rows(spark, rows), vaccination_rows(spark, days("2024-01-01", [huge] * 9, field="new_vaccinations")), lookup_rows(spark, []))
    assert {r["global_new_cases"] for r in panel.global_series.collect()} == {None}
    trend = analysis.continent_daily_trend(panel.staged_cases)
    for report in (
        trend, analysis.continent_share_of_global(trend), analysis.continent_rolling_fatality(trend),
        analysis.weekly_entity_totals(panel.trends), analysis.monthly_entity_totals(panel.trends),
        analysis.rolling_fatality_rate(panel.trends), analysis.hospital_load_trends(panel.staged_cases),
        analysis.global_vaccination_trend(panel.staged_vaccinations), analysis.vaccination_rolling_mean(panel.staged_vaccinations),
    ):
        assert report.collect()


def test_lag_of_deaths_behind_cases(spark):
    """Deaths follow cases by nine days in one made-up country; another reports too little."""
    cases = [100 + 50 * (i % 17) + i * i % 31 for i in range(90)]
    rows = [r | {"new_deaths": cases[max(i - 9, 0)] // 10} for i, r in enumerate(days("2024-01-01", cases))]
    rows += days("2024-01-01", [5, 6, 7], code="BBB")
    trends = Panel(case_rows(spark, rows)).trends
    got = {r["iso_code"]: r for r in analysis.lag_adjusted_fatality_rate(trends).collect()}
    mean = {r["report_date"]: (float(r["cases_7day_avg"]), float(r["deaths_7day_avg"])) for r in trends.where("iso_code = 'AAA'").collect()}
    best = {}
    for lag in range(29):
        pairs = [(x, mean[d + dt.timedelta(lag)][1]) for d, (x, _) in mean.items() if d + dt.timedelta(lag) in mean]
        best[lag] = statistics.correlation(*zip(*pairs))
    lag = max(best, key=lambda k: (round(best[k], 4), -k))
    a = got["AAA"]
    assert a["lag_days"] == lag == 9 and abs(a["correlation"] - best[9]) < 1e-9
    assert a["cases_at_lag"] == sum(cases[:81]) and a["cumulative_deaths"] == sum(r["new_deaths"] for r in rows[:90])
    assert float(a["adjusted_fatality_rate"]) == round(100 * a["cumulative_deaths"] / a["cases_at_lag"], 3)
    assert tuple(got["BBB"])[1:] == (None, None, 0, None, None)


def test_aggregates_against_the_sums_of_countries(spark):
    day = {"report_date": "2024-01-01", "new_deaths": 1}
    rows = [
        day | {"iso_code": "AAA", "new_cases": 5}, day | {"iso_code": "BBB", "new_cases": 7, "continent": "Europe"},
        day | {"iso_code": "OWID_WRL", "new_cases": 13, "continent": ""}, day | {"iso_code": "owid_eur ", "new_cases": 7, "continent": None},
        day | {"iso_code": "OWID_AFR", "new_cases": None}, day | {"iso_code": "OWID_ASI", "new_cases": -5},
    ]
    raw = case_rows(spark, rows)
    df = analysis.aggregate_reconciliation(staging.stage_aggregates(raw), analysis.continent_daily_trend(staging.stage_cases(raw)))
    got = {r["iso_code"]: tuple(r)[2:] for r in df.collect()}
    assert got == {"OWID_WRL": (13, 12, 1, 1, 2, -1, 2), "OWID_EUR": (7, 7, 0, 1, 1, 0, 1), "OWID_AFR": (None, 0, None, 1, 0, 1, 0)}


def test_surges_count_in_the_tier_of_their_day(spark, small_dir):
    """Onsets and reports add up over tiers, and match a plain grouping of the three reports behind them."""
    tier = {(r["iso_code"], r["report_date"]): r["vacc_tier"] for r in jobs.coverage_tier_as_of_date(spark, small_dir).collect()}
    onsets = [tier.get((r["iso_code"], r["wave_start_date"])) for r in jobs.wave_onsets(spark, small_dir).collect()]
    got = {r["vacc_tier"]: r for r in jobs.surges_by_vaccination_coverage(spark, small_dir).collect()}
    for name, r in got.items():
        assert r["reports"] == sum(t == name for t in tier.values()) and r["onsets"] == onsets.count(name)
        assert r["countries"] == len({c for (c, _), t in tier.items() if t == name})
        assert abs(float(r["onsets_per_1000_reports"]) - 1000 * r["onsets"] / r["reports"]) <= 0.05 + 1e-9
    assert set(got) == set(tier.values())
