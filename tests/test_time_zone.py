"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from comparison import diff, spark_rows
from dailypanel import jobs

JOBS = ["late_rows_by_delivery_month", "late_revision_audit", "as_of_load_snapshot", "stage_cases"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_another_session_time_zone(spark, odd_dir, name):
    utc = spark_rows(getattr(jobs, name)(spark, odd_dir))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = spark_rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert not diff(utc, shifted)
