"""Forecasts against plain computations and against repeating the last week."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from builders import case_rows, days
from dailypanel import jobs
from dailypanel.plans import forecast, history
from dailypanel.plans.panel import Panel
from dailypanel.sources.tables import read_case_reports


def test_forecast_beats_repeating_the_last_week(spark, small_dir):
    trends = jobs.daily_trends(spark, small_dir)
    counts = {(r["iso_code"], r["report_date"]): r["new_cases"] for r in trends.collect()}
    known = defaultdict(list)
    for (code, _), n in counts.items():
        known[code].append(n)
    rows = jobs.case_forecast(spark, small_dir).collect()
    own = repeated = 0
    for r in rows:
        origin, day = r["origin_date"], r["report_date"]
        assert 1 <= (day - origin).days <= 14 and r["predicted_cases"] >= 0
        assert r["actual_cases"] == counts.get((r["iso_code"], day))
        assert r["repeat_cases"] == counts.get((r["iso_code"], day - dt.timedelta(7 if (day - origin).days <= 7 else 14)))
        mean = sum(known[r["iso_code"]]) / len(known[r["iso_code"]])
        if mean and r["actual_cases"] is not None and r["repeat_cases"] is not None:
            own += abs(r["predicted_cases"] - r["actual_cases"]) / mean
            repeated += abs(r["repeat_cases"] - r["actual_cases"]) / mean
    assert own < 0.95 * repeated
    last, first = (max if k else min for k in (1, 0))
    newest, oldest = last(d for _, d in counts), first(d for _, d in counts)
    expected = {
        (code, origin) for code in known for k in range((newest - oldest).days // 14 + 1)
        if ((origin := newest - dt.timedelta(14 * k)) - oldest).days >= 27
        and any((code, origin - dt.timedelta(i)) in counts for i in range(14))
    }
    assert {(r["iso_code"], r["origin_date"]) for r in rows} == expected and len(rows) == 14 * len(expected)


def test_later_counts_change_no_earlier_forecast(spark):
    """Two made-up series that differ only after the second origin."""
    counts = [50 + 7 * (i % 7) for i in range(70)]
    forecasts = []
    for tail in ([9] * 14, [900] * 14):
        rows = forecast.case_forecast(Panel(case_rows(spark, days("2024-01-01", counts + tail))).trends).collect()
        newest = max(r["origin_date"] for r in rows)
        forecasts.append({(r["origin_date"], r["report_date"]): r["predicted_cases"] for r in rows if r["origin_date"] < newest})
    assert forecasts[0] and forecasts[0] == forecasts[1]


def test_nowcast_equals_a_plain_computation(spark, small_dir):
    raw = read_case_reports(spark, small_dir)
    day = history.half_loaded_day(raw)
    landed = raw.where(F.to_date("loaded_at") <= F.lit(day))
    panels = {}
    for r in history.staged_case_history(landed).collect():
        panels.setdefault((r["iso_code"], r["report_date"]), []).append(r)
    now = {k: v[-1] for k, v in ((k, [r for r in v if r["valid_to"] is None]) for k, v in panels.items()) if v and (v[-1]["continent"] or "").strip()}
    sums = defaultdict(lambda: [0, 0])
    for (code, date), row in now.items():
        for delay in range(29) if (day - date).days >= 28 else ():
            end = date + dt.timedelta(delay)
            for r in panels[code, date]:
                if r["valid_from"].date() <= end and (r["valid_to"] is None or r["valid_to"].date() > end):
                    sums[code, delay][0] += r["new_cases"] or 0
                    sums[code, delay][1] += row["new_cases"] or 0
    got = {(r["iso_code"], r["report_date"]): tuple(r)[2:] for r in forecast.nowcast(raw, day).collect()}
    assert got and set(got) == {k for k in now if 0 <= (day - k[1]).days <= 27}
    for (code, date), (delay, reported, factor, estimate) in got.items():
        known, final = sums[code, delay]
        assert delay == (day - date).days and reported == now[code, date]["new_cases"]
        half_up = lambda value, places: value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        assert factor == (half_up(Decimal(final) / known, 3) if known else None)
        assert estimate == (int(half_up(Decimal(reported) * final / known, 0)) if known and reported is not None else None)
