"""Published views over the marts and the reports read from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dailypanel.functions.arithmetic import coverage_tier, mean_of, per_million
from dailypanel.operators.cleaning import filter_cohort, latest_snapshot
from dailypanel.operators.ordering import latest_n, top_k
from dailypanel.operators.windows import lag_growth, rank_overall

GLOBAL_COLUMNS = [
    "report_date",
    "global_new_cases",
    "global_new_deaths",
    "global_7day_avg_cases",
    "global_7day_avg_deaths",
    "global_cumulative_cases",
    "global_cumulative_deaths",
    "countries_reporting",
    "wow_growth_pct",
]

# Cohort of the vaccination view: dates from the start of 2021, populations
# strictly above one million.
COHORT_SINCE = dt.date(2021, 1, 1)
COHORT_MIN_POPULATION = 1_000_000
GROWTH_LAG_ROWS = 7
RECENT_DAYS = 14
TOP_COUNTRIES = 10


def daily_rollup(trends: DataFrame) -> DataFrame:
    """Per date: summed counts and means, the largest running total, countries.

    ``countries_reporting`` counts rows: the trends hold one row per country
    and date, so this equals the distinct count without a second aggregation.
    """
    return trends.groupBy("report_date").agg(
        F.try_sum("new_cases").alias("global_new_cases"),
        F.try_sum("new_deaths").alias("global_new_deaths"),
        F.round(F.sum("cases_7day_avg"), 0).cast("bigint").alias("global_7day_avg_cases"),
        F.round(F.sum("deaths_7day_avg"), 0).cast("bigint").alias("global_7day_avg_deaths"),
        F.max("cumulative_cases").alias("global_cumulative_cases"),
        F.max("cumulative_deaths").alias("global_cumulative_deaths"),
        F.count(F.lit(1)).alias("countries_reporting"),
    )


def global_trend(trends: DataFrame) -> DataFrame:
    """Worldwide daily series with week-over-week growth.

    ``global_cumulative_*`` is the largest single country's running total on
    the day, not a world sum.  Growth compares a day with the date seven rows
    earlier (dates are not filled), so it is computed after the roll-up on one
    row per date; that window runs in one task but its size is the number of
    distinct dates, not the number of reports.
    """
    daily = lag_growth(daily_rollup(trends), "report_date", "global_new_cases", "wow_growth_pct", GROWTH_LAG_ROWS, 1)
    daily = daily.withColumn("wow_growth_pct", F.col("wow_growth_pct").cast(DecimalType(20, 1)))
    return daily.select(*GLOBAL_COLUMNS).orderBy("report_date")


def recent_global_trend(global_series: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """The ``days`` most recent rows of the worldwide series, unchanged."""
    return latest_n(global_series, "report_date", days)


LEADERBOARD_COLUMNS = [
    "iso_code",
    "location",
    "continent",
    "population",
    "total_cases",
    "total_deaths",
    "case_fatality_rate",
    "peak_daily_cases",
    "pct_fully_vaccinated",
    "days_tracked",
    "first_case_date",
    "cases_per_million",
    "deaths_per_million",
    "rank_by_total_cases",
    "rank_by_total_deaths",
    "rank_by_cfr",
    "rank_by_vaccination",
]


def country_leaderboard(summary: DataFrame) -> DataFrame:
    """Every summary row with per-million rates and four independent ranks.

    Ranks are descending with NULL tied last.  They use one window over the
    summary, which holds one row per country: sorting those rows in one task
    is cheap.
    """
    df = summary.withColumns(
        {
            "cases_per_million": per_million("total_cases", "population", 1).cast(DecimalType(20, 1)),
            "deaths_per_million": per_million("total_deaths", "population", 1).cast(DecimalType(20, 1)),
        }
    )
    ranks = {
        "rank_by_total_cases": "total_cases",
        "rank_by_total_deaths": "total_deaths",
        "rank_by_cfr": "case_fatality_rate",
        "rank_by_vaccination": "pct_fully_vaccinated",
    }
    df = rank_overall(df, ranks)
    return df.select(*LEADERBOARD_COLUMNS).orderBy(F.col("total_cases").desc_nulls_last())


def top_ten_countries(leaderboard: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with most cases; ties broken by code, then name."""
    order = [
        F.col("total_cases").desc_nulls_last(),
        F.col("iso_code").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
    ]
    cols = [
        "iso_code",
        "location",
        "total_cases",
        "case_fatality_rate",
        "pct_fully_vaccinated",
        "rank_by_total_cases",
    ]
    return top_k(leaderboard.select(*cols), order, k)


VACC_VS_CASES_COLUMNS = [
    "iso_code",
    "location",
    "report_date",
    "new_cases",
    "cases_7day_avg",
    "cumulative_cases",
    "cumulative_deaths",
    "pct_fully_vaccinated",
    "pct_vaccinated_at_least_one",
    "case_fatality_rate",
    "population",
    "vacc_tier",
    "cumulative_cases_per_million",
]


def vaccination_vs_cases(trends: DataFrame, summary: DataFrame) -> DataFrame:
    """Daily trajectory of each sizeable country since 2021, with its coverage tier.

    Trend rows pair with every summary row of their code.  The cohort filter
    applies after the trend windows, so running totals keep their history
    before 2021.  The tier uses the all-time peak coverage, so it is constant
    per country.  The summary side has one row per country and is broadcast
    when its measured size allows.
    """
    s = summary.select(
        "iso_code",
        "pct_fully_vaccinated",
        "pct_vaccinated_at_least_one",
        "case_fatality_rate",
        "population",
    )
    t = trends.select(
        "iso_code",
        "location",
        "report_date",
        "new_cases",
        "cases_7day_avg",
        "cumulative_cases",
        "cumulative_deaths",
    )
    joined = filter_cohort(
        t.join(s, "iso_code", "inner"), "report_date", "population", COHORT_SINCE, COHORT_MIN_POPULATION
    )
    out = joined.withColumns(
        {
            "vacc_tier": coverage_tier("pct_fully_vaccinated"),
            "cumulative_cases_per_million": per_million("cumulative_cases", "population", 1).cast(
                DecimalType(20, 1)
            ),
        }
    )
    return out.select(*VACC_VS_CASES_COLUMNS)


def coverage_tier_summary(vacc_vs_cases: DataFrame) -> DataFrame:
    """On the view's latest date, per tier: countries and mean cases, fatality, coverage.

    All dates are summed up first; the latest is then picked from that small
    result, so the view is computed once.
    Means are exact over rows, skip NULL and are rounded to 0, 3 and 1 places.
    """
    daily = vacc_vs_cases.groupBy("report_date", "vacc_tier").agg(
        F.count_distinct("iso_code").alias("countries"),
        F.sum("cases_7day_avg").alias("_s_cases"),
        F.count("cases_7day_avg").alias("_n_cases"),
        F.sum("case_fatality_rate").alias("_s_cfr"),
        F.count("case_fatality_rate").alias("_n_cfr"),
        F.sum("pct_fully_vaccinated").alias("_s_pct"),
        F.count("pct_fully_vaccinated").alias("_n_pct"),
    )
    out = latest_snapshot(daily, "report_date").select(
        "vacc_tier",
        "countries",
        mean_of("_s_cases", "_n_cases", 0).cast(DecimalType(20, 0)).alias("avg_daily_cases"),
        mean_of("_s_cfr", "_n_cfr", 3).cast(DecimalType(10, 3)).alias("avg_cfr"),
        mean_of("_s_pct", "_n_pct", 1).cast(DecimalType(10, 1)).alias("avg_vacc_pct"),
    )
    return out.orderBy(F.col("avg_vacc_pct").desc_nulls_last(), "vacc_tier")
