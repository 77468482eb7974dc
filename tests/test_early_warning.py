"""Leading countries and the delay until surges were shown, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import time
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import case_rows, days
from dailypanel.plans import detection, history, marts, staging
from dailypanel.sources.tables import read_case_reports

FIRST = dt.date(2024, 1, 1)


def plain_leaders(trends):
    curves, reports = defaultdict(dict), defaultdict(int)
    for r in trends.collect():
        reports[r["iso_code"]] += 1
        if r["cases_7day_avg"] is not None:
            curves[r["iso_code"]][r["report_date"]] = float(r["cases_7day_avg"])
    best = {}
    for code, n in reports.items():
        usable = []
        for leader in set(reports) - {code}:
            for lag in range(1, 29):
                pairs = [(v, curves[leader][e]) for d, v in curves[code].items() if (e := d - dt.timedelta(lag)) in curves[leader]]
                if len(pairs) >= max(28, n / 2) and all(len(set(side)) > 1 for side in zip(*pairs)):
                    r = statistics.correlation(*zip(*pairs))
                    usable.append((-round(r, 4), lag, leader, r, len(pairs)))
        best[code] = min(usable, default=None)
    return best


def restated_surges(spark):
    """Made-up deliveries: each day arrives late and is restated, withdrawn or moved out of its continent at random."""
    draw = random.Random(11)
    rows = []
    for code in ("AAA", "BBB"):
        for i in range(70):
            day = FIRST + dt.timedelta(i)
            for _ in range(draw.choice([1, 1, 2, 3])):
                cases = draw.choice([10, 12, 15, 40, 90, 0, None, -3, 9 * 10**14])
                loaded = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(draw.choice([0, 1, 2, 9, 30]))
                continent = draw.choice(["Asia"] * 9 + [" "])
                rows.append({"iso_code": code, "report_date": day.isoformat(), "new_cases": cases, "loaded_at": loaded, "continent": continent})
    return case_rows(spark, rows)


def plain_onsets(counts):
    """Dates of the onsets in the (date, cases) of one country, by the rule written out."""
    counts = sorted(counts)
    means = []
    for i, (day, _) in enumerate(counts):
        last = [c for _, c in counts[max(i - 6, 0) : i + 1]]
        mean = Decimal(sum(last) * 10) / len(last)
        if (mean := mean.quantize(Decimal(1), ROUND_HALF_UP)) < 10**12:
            means.append((day, mean))
    for i in range(7, len(means)):
        base = min(m for _, m in means[max(i - 28, 0) : i - 6])
        if base > 0 and means[i][1] > 2 * base >= means[i - 1][1]:
            yield means[i][0]


@pytest.fixture(scope="module")
def past_onsets(spark):
    """The deliveries and the first load time that shows each onset, from every past state of the panel."""
    raw = restated_surges(spark).cache()
    periods = [r for r in history.staged_case_history(raw).collect() if (r["continent"] or "").strip()]
    first = {}
    for time in sorted(r[0] for r in raw.select("loaded_at").distinct().collect()):
        known = defaultdict(list)
        for r in periods:
            if r["valid_from"] <= time and (r["valid_to"] is None or r["valid_to"] > time):
                known[r["iso_code"]].append((r["report_date"], r["new_cases"] or 0))
        for code, counts in known.items():
            for day in plain_onsets(counts):
                first.setdefault((code, day), time)
    return raw, first


@pytest.mark.parametrize("slice_size", [7, 20_000])
def test_first_shown_equals_staging_every_past_time(past_onsets, slice_size):
    raw, first = past_onsets
    waves = marts.wave_onsets(marts.daily_trends(staging.stage_cases(raw)))
    got = detection.surge_detection_delay(raw.unionByName(raw), waves, slice_size).collect()
    assert {(r["iso_code"], r["wave_start_date"]): r["first_shown_at"] for r in got} == first
    last = {(r["iso_code"], r["wave_start_date"]) for r in got if r["confirmed"]}
    assert len(last) == waves.count() and len(last) < len(got) == len(first)
    assert all(r["days_to_detect"] == (r["first_shown_at"].date() - r["wave_start_date"]).days for r in got)


def test_confirmed_surges_are_the_onsets(spark, odd_dir):
    raw = read_case_reports(spark, odd_dir)
    waves = marts.wave_onsets(marts.daily_trends(staging.stage_cases(raw)))
    got = detection.surge_detection_delay(raw, waves)
    assert got.where("confirmed").count() == waves.count()
    assert got.where(F.col("first_shown_at").isNull()).count() == 0
    assert detection.surge_detection_delay(raw.limit(0), waves.limit(0)).collect() == []


def test_a_long_series_is_not_searched_anew_after_each_load():
    """A made-up country that restates one of its 2,500 days 40,000 times."""
    draw = np.random.default_rng(5)
    held = pd.DataFrame({"day": range(2500), "loaded": 0, "cases": draw.integers(50, 60, 2500), "carried": True})
    new = pd.DataFrame({"day": draw.integers(0, 2500, 40_000), "loaded": range(1, 40_001), "cases": draw.integers(50, 60, 40_000), "carried": False})
    new.loc[39_999, ["day", "cases"]] = 1200, 5000
    rows = pd.concat([held, new]).assign(iso_code="AAA").astype({"cases": "float64"})
    began = time.process_time()
    shown = detection._replay()(rows)
    assert time.process_time() - began < 4
    assert shown.values.tolist() == [["AAA", 1200, 40_000]]
