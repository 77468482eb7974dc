"""The three stored marts: daily trends, country summary and wave onsets.

Each mart has an unchecked form (``*_rows``), whose decimals are rounded but
not yet narrowed to the stored type, and a final form cast to the declared
types.  The constraint checks run on the unchecked form, so a value too wide
for its column is reported instead of silently failing the cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from dailypanel.functions.arithmetic import fatality_rate, ratio
from dailypanel.operators.cleaning import require_attribute
from dailypanel.operators.windows import (
    delta_vs_previous,
    flag_upcrossing,
    number_events,
    rank_within,
    rolling_mean,
    running_total,
    trailing_min,
)

KEY = "iso_code"
DATE = "report_date"

TREND_COLUMNS = [
    "iso_code",
    "location",
    "report_date",
    "new_cases",
    "new_deaths",
    "cases_7day_avg",
    "deaths_7day_avg",
    "cumulative_cases",
    "cumulative_deaths",
    "daily_rank",
    "cases_vs_prev_day",
]
TREND_TYPES = {"cases_7day_avg": DecimalType(12, 1), "deaths_7day_avg": DecimalType(10, 1)}
TREND_SCHEMA = StructType([
    StructField(name, {"iso_code": StringType(), "location": StringType(), "report_date": DateType(), **TREND_TYPES}.get(name, LongType()))
    for name in TREND_COLUMNS
])

SUMMARY_COLUMNS = [
    "iso_code",
    "location",
    "continent",
    "population",
    "first_case_date",
    "last_report_date",
    "days_tracked",
    "peak_daily_cases",
    "peak_daily_deaths",
    "total_cases",
    "total_deaths",
    "case_fatality_rate",
    "pct_fully_vaccinated",
    "pct_vaccinated_at_least_one",
]
SUMMARY_TYPES = {
    "case_fatality_rate": DecimalType(6, 3),
    "pct_fully_vaccinated": DecimalType(6, 2),
    "pct_vaccinated_at_least_one": DecimalType(6, 2),
}

WAVE_COLUMNS = [
    "iso_code",
    "location",
    "wave_number",
    "wave_start_date",
    "avg_cases_at_start",
    "baseline_avg",
    "surge_multiplier",
]
WAVE_TYPES = {
    "avg_cases_at_start": DecimalType(12, 1),
    "baseline_avg": DecimalType(12, 1),
    "surge_multiplier": DecimalType(6, 1),
}

# Surge onset rule: a rolling mean above twice the lowest mean 7 to 28 rows back.
SURGE_FACTOR = 2
BASELINE_FAR_ROWS = 28
BASELINE_NEAR_ROWS = 7
ROLLING_ROWS = 7


def final_cast(df: DataFrame, columns: list[str], types: dict) -> DataFrame:
    """Select ``columns`` in order, narrowing decimals to their stored types.

    A value too wide for its type becomes NULL instead of failing the job; the
    constraint checks count such values before a mart is stored, and a mart
    with any is not stored.
    """
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def daily_counts(staged_cases: DataFrame) -> DataFrame:
    """New cases and deaths per country and day; missing ones are 0, and rows without a continent are left out."""
    return require_attribute(staged_cases, "continent").select(
        KEY,
        "location",
        DATE,
        F.coalesce(F.col("new_cases"), F.lit(0)).alias("new_cases"),
        F.coalesce(F.col("new_deaths"), F.lit(0)).alias("new_deaths"),
    )


def entity_trends(counts: DataFrame) -> DataFrame:
    """Daily trend columns that depend on one country only (all but the rank).

    Per country, in date order and counting rows: 7-row rolling means rounded
    to 1 place, running totals and the change from the previous row.  All
    windows share one partitioning by country, so they cost one shuffle.
    """
    df = rolling_mean(
        counts, KEY, DATE, {"cases_7day_avg": "new_cases", "deaths_7day_avg": "new_deaths"},
        rows=ROLLING_ROWS, places=1,
    )
    df = running_total(df, KEY, DATE, {"cumulative_cases": "new_cases", "cumulative_deaths": "new_deaths"})
    return delta_vs_previous(df, KEY, DATE, "new_cases", "cases_vs_prev_day", default=0)


def trend_rows(staged_cases: DataFrame) -> DataFrame:
    """Daily trends before the final cast: :func:`entity_trends` plus the rank.

    The rank compares countries on the same date, so it adds one shuffle by
    date after the per-country windows.
    """
    df = rank_within(entity_trends(daily_counts(staged_cases)), DATE, "new_cases", "daily_rank")
    return df.select(*TREND_COLUMNS)


def final_trends(rows: DataFrame) -> DataFrame:
    return final_cast(rows, TREND_COLUMNS, TREND_TYPES)


def daily_trends(staged_cases: DataFrame) -> DataFrame:
    """Per country and day: counts, rolling means, running totals, rank and change."""
    return final_trends(trend_rows(staged_cases))


def summary_rows(
    staged_cases: DataFrame, staged_vaccinations: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Country summary before the final cast.

    Case figures are reduced to one row per country in a single aggregation
    (span, peaks and the totals of the last report via ``max_by``), vaccination
    peaks in another, and only then joined to the dimension: aggregate before
    joining, so the joins see one row per country.
    """
    cases = require_attribute(staged_cases, "continent")
    per_code = cases.groupBy(KEY).agg(
        F.min(DATE).alias("first_case_date"),
        F.max(DATE).alias("last_report_date"),
        F.max("new_cases").alias("peak_daily_cases"),
        F.max("new_deaths").alias("peak_daily_deaths"),
        F.max_by("total_cases", DATE).alias("total_cases"),
        F.max_by("total_deaths", DATE).alias("total_deaths"),
    )
    per_code = per_code.withColumns(
        {
            "days_tracked": F.datediff("last_report_date", "first_case_date").cast("bigint"),
            "case_fatality_rate": fatality_rate("total_deaths", "total_cases", 3),
        }
    )
    coverage = staged_vaccinations.groupBy(KEY).agg(
        F.max("people_fully_vaccinated_per_hundred").alias("pct_fully_vaccinated"),
        F.max("people_vaccinated_per_hundred").alias("pct_vaccinated_at_least_one"),
    )
    dim = dimension.select(KEY, "location", "continent", "population")
    joined = per_code.join(dim, KEY, "inner").join(coverage, KEY, "left")
    return joined.select(*SUMMARY_COLUMNS)


def final_summary(rows: DataFrame) -> DataFrame:
    return final_cast(rows, SUMMARY_COLUMNS, SUMMARY_TYPES)


def country_summary(
    staged_cases: DataFrame, staged_vaccinations: DataFrame, dimension: DataFrame
) -> DataFrame:
    """One row per country and dimension row: span, peaks, totals, fatality, coverage."""
    return final_summary(summary_rows(staged_cases, staged_vaccinations, dimension))


def flag_onsets(trends: DataFrame) -> DataFrame:
    """Trend rows with a non-NULL mean, their ``baseline_avg`` and an ``_onset`` flag."""
    base = trends.where(F.col("cases_7day_avg").isNotNull()).select(
        KEY, "location", DATE, "cases_7day_avg"
    )
    df = trailing_min(
        base, KEY, DATE, "cases_7day_avg", "baseline_avg",
        far=BASELINE_FAR_ROWS, near=BASELINE_NEAR_ROWS,
    )
    return flag_upcrossing(df, KEY, DATE, "cases_7day_avg", "baseline_avg", "_onset", SURGE_FACTOR)


def wave_rows(trends: DataFrame) -> DataFrame:
    """Wave onsets before the final cast, from the stored 1-place rolling means.

    The baseline is the lowest mean 7 to 28 rows back.  An onset is a row
    whose mean exceeds twice a positive baseline while the previous row's
    mean did not exceed twice this row's baseline.  Onsets are numbered per
    country in date order; there is no cool-down between them.
    """
    df = number_events(flag_onsets(trends), KEY, DATE, "_onset", "wave_number")
    return df.select(
        KEY,
        "location",
        "wave_number",
        F.col(DATE).alias("wave_start_date"),
        F.col("cases_7day_avg").alias("avg_cases_at_start"),
        "baseline_avg",
        ratio("cases_7day_avg", "baseline_avg", 1, 1).alias("surge_multiplier"),
    )


def final_waves(rows: DataFrame) -> DataFrame:
    return final_cast(rows, WAVE_COLUMNS, WAVE_TYPES)


def wave_onsets(trends: DataFrame) -> DataFrame:
    """Numbered surge onsets per country."""
    return final_waves(wave_rows(trends))
