"""One-row headline figures and constraint checks of the datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dailypanel.functions.arithmetic import integer_ratio, mean_of
from dailypanel.operators.quality import check_constraints, profile_table
from dailypanel.schemas import LOOKUP_RULES, SUMMARY_RULES, TREND_RULES, WAVE_RULES


def profile_staged_cases(staged_cases: DataFrame) -> DataFrame:
    """Rows, countries, date range and rows lacking a new-case figure."""
    return staged_cases.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("iso_code").alias("countries"),
        F.min("report_date").alias("earliest_date"),
        F.max("report_date").alias("latest_date"),
        F.count_if(F.col("new_cases").isNull()).alias("null_new_cases"),
    )


def profile_staged_vaccinations(staged_vaccinations: DataFrame) -> DataFrame:
    """Rows, countries and date range of the staged vaccination panel."""
    return profile_table(
        staged_vaccinations,
        "iso_code",
        "report_date",
        {"rows": "total_rows", "keys": "countries", "first": "earliest_date", "last": "latest_date"},
    )


def profile_trends(trends: DataFrame) -> DataFrame:
    """Rows, countries and date range of the daily trends mart."""
    return profile_table(
        trends,
        "iso_code",
        "report_date",
        {"rows": "rows_inserted", "keys": "countries", "first": "from_date", "last": "to_date"},
    )


def summary_averages(summary: DataFrame) -> DataFrame:
    """Countries summarised and unweighted mean fatality rate and coverage."""
    sums = summary.agg(
        F.count(F.lit(1)).alias("countries_summarised"),
        F.sum("case_fatality_rate").alias("_s_cfr"),
        F.count("case_fatality_rate").alias("_n_cfr"),
        F.sum("pct_fully_vaccinated").alias("_s_pct"),
        F.count("pct_fully_vaccinated").alias("_n_pct"),
    )
    return sums.select(
        "countries_summarised",
        mean_of("_s_cfr", "_n_cfr", 3).cast(DecimalType(10, 3)).alias("avg_cfr"),
        mean_of("_s_pct", "_n_pct", 1).cast(DecimalType(10, 1)).alias("avg_pct_vaccinated"),
    )


def wave_statistics(waves: DataFrame) -> DataFrame:
    """Countries with onsets, total onsets, onsets per such country and maxima."""
    stats = waves.agg(
        F.count_distinct("iso_code").alias("countries_with_waves"),
        F.count(F.lit(1)).alias("total_waves_detected"),
        F.max("wave_number").alias("max_waves_single_country"),
        F.max("surge_multiplier").alias("highest_surge_multiplier"),
    )
    return stats.select(
        "countries_with_waves",
        "total_waves_detected",
        integer_ratio("total_waves_detected", "countries_with_waves", 1, 1)
        .cast(DecimalType(10, 1))
        .alias("avg_waves_per_country"),
        "max_waves_single_country",
        "highest_surge_multiplier",
    )


def _check(df: DataFrame, rules: dict) -> DataFrame:
    return check_constraints(df, rules["key"], rules["not_null"], rules["widths"], rules["fits"])


def check_trends(trend_rows: DataFrame) -> DataFrame:
    """Constraint check of the daily trends before they are stored."""
    return _check(trend_rows, TREND_RULES)


def check_summary(summary_rows: DataFrame) -> DataFrame:
    """Constraint check of the country summary before it is stored."""
    return _check(summary_rows, SUMMARY_RULES)


def check_waves(wave_rows: DataFrame) -> DataFrame:
    """Constraint check of the wave onsets before they are stored."""
    return _check(wave_rows, WAVE_RULES)


def check_lookup(lookup: DataFrame) -> DataFrame:
    """Constraint check of the conformed lookup before it feeds the dimension."""
    return _check(lookup, LOOKUP_RULES)
