"""A country that delivers a third of all rows: same results, reduced before shuffling.

The feed built here is made up: one code re-sends every day many times.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pyarrow as pa

from comparison import diff
from dailypanel.plans import staging
from dailypanel.schemas import CASE_FEED_FIELDS, CASE_LANDED_SCHEMA


def _skewed_feed(spark):
    rows = []
    start = dt.date(2021, 1, 1)
    for code in ["AAA", "BBB", "CCC", "DDD"]:
        for day in range(30):
            rows.append({"iso_code": code, "report_date": (start + dt.timedelta(days=day)).isoformat(),
                         "continent": "Asia", "new_cases": str(day), "loaded_at": dt.datetime(2025, 1, 1)})
    hot = []
    for resend in range(1, 21):
        for day in range(30):
            hot.append({"iso_code": "HOT", "report_date": (start + dt.timedelta(days=day)).isoformat(),
                        "continent": "Asia", "new_cases": str(day * resend),
                        "loaded_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=resend % 7)})
    rows += hot
    tuples = [tuple(r.get(f) for f in CASE_FEED_FIELDS) + (r["loaded_at"],) for r in rows]
    return tuples, len(hot) / len(rows)


def test_deduplication_reduces_before_the_shuffle(spark):
    tuples, _ = _skewed_feed(spark)
    df = spark.createDataFrame(tuples, CASE_LANDED_SCHEMA)
    plan = staging.stage_cases(df)._jdf.queryExecution().executedPlan().toString()
    below_shuffle = plan.split("Exchange hashpartitioning(_code", 1)[1]
    assert "partial_max" in below_shuffle


def test_quarantine_never_gathers_a_hot_key(spark):
    tuples, _ = _skewed_feed(spark)
    df = spark.createDataFrame(tuples + tuples[-5:], CASE_LANDED_SCHEMA).repartition(6)
    found = staging.split_cases(df)[1]
    assert found.count() + staging.stage_cases(df).count() == len(tuples) + 5
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_row" in line and "_code" not in line for line in joins)
