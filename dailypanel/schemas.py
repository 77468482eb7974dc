"""Field layouts of the feeds and types of the derived datasets.

The two feeds are positional CSV layouts; the lists below are their field
orders, which also fix the order used to break ties between deliveries.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Case feed: the 21 positional fields in delivery order.
CASE_FEED_FIELDS = [
    "iso_code",
    "continent",
    "location",
    "report_date",
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_hosp_admissions",
]

# Vaccination feed: the 14 positional fields in delivery order.
VACCINATION_FEED_FIELDS = [
    "iso_code",
    "location",
    "report_date",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "new_vaccinations",
    "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred",
    "new_vaccinations_smoothed_per_million",
]

LOAD_TIME = "loaded_at"

# Pre-aggregated entities that staging removes from the case feed.
AGGREGATE_CODES = [
    "OWID_WRL",
    "OWID_EUR",
    "OWID_ASI",
    "OWID_NAM",
    "OWID_SAM",
    "OWID_AFR",
    "OWID_OCE",
]

# Staged case columns: (name, kind, precision) where kind is "text", "date",
# "integer" or "decimal"; decimals are read to two places.
STAGED_CASE_COLUMNS = [
    ("iso_code", "text", None),
    ("continent", "text", None),
    ("location", "text", None),
    ("report_date", "date", None),
    ("new_cases", "integer", None),
    ("new_deaths", "integer", None),
    ("new_cases_smoothed", "decimal", 12),
    ("new_deaths_smoothed", "decimal", 10),
    ("total_cases", "integer", None),
    ("total_deaths", "integer", None),
    ("hosp_patients", "integer", None),
    ("icu_patients", "integer", None),
    ("reproduction_rate", "decimal", 6),
    ("total_cases_per_million", "decimal", 12),
    ("total_deaths_per_million", "decimal", 10),
]

STAGED_VACCINATION_COLUMNS = [
    ("iso_code", "text", None),
    ("location", "text", None),
    ("report_date", "date", None),
    ("new_vaccinations", "integer", None),
    ("total_vaccinations", "integer", None),
    ("people_vaccinated", "integer", None),
    ("people_fully_vaccinated", "integer", None),
    ("total_boosters", "integer", None),
    ("total_vaccinations_per_hundred", "decimal", 8),
    ("people_vaccinated_per_hundred", "decimal", 8),
    ("people_fully_vaccinated_per_hundred", "decimal", 8),
    ("total_boosters_per_hundred", "decimal", 8),
]

# Cumulative vaccination columns that staging turns into running maxima.
CUMULATIVE_VACCINATION_COLUMNS = [
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred",
]

LOOKUP_SCHEMA = StructType(
    [
        StructField("iso_code", StringType()),
        StructField("location", StringType()),
        StructField("continent", StringType()),
        StructField("population", LongType()),
        StructField("population_density", DecimalType(10, 2)),
        StructField("median_age", DecimalType(4, 1)),
        StructField("gdp_per_capita", DecimalType(12, 2)),
    ]
)


def landed_schema(fields: list[str]) -> StructType:
    """All-text landing schema for a feed layout, plus the load time."""
    return StructType(
        [StructField(f, StringType()) for f in fields]
        + [StructField(LOAD_TIME, TimestampType())]
    )


CASE_LANDED_SCHEMA = landed_schema(CASE_FEED_FIELDS)
VACCINATION_LANDED_SCHEMA = landed_schema(VACCINATION_FEED_FIELDS)

# Declared keys, required columns, text widths and decimal capacities of the
# stored marts and the lookup; the constraint checks read these.
TREND_RULES = {
    "key": ["iso_code", "report_date"],
    "not_null": ["iso_code", "location", "report_date"],
    "widths": {"iso_code": 3, "location": 100},
    "fits": {"cases_7day_avg": 10**11, "deaths_7day_avg": 10**9},
}
SUMMARY_RULES = {
    "key": ["iso_code"],
    "not_null": ["iso_code"],
    "widths": {"iso_code": 3, "location": 100, "continent": 50},
    "fits": {
        "case_fatality_rate": 1000,
        "pct_fully_vaccinated": 10000,
        "pct_vaccinated_at_least_one": 10000,
    },
}
WAVE_RULES = {
    "key": ["iso_code", "wave_number"],
    "not_null": ["iso_code", "wave_number", "wave_start_date"],
    "widths": {"iso_code": 3, "location": 100},
    "fits": {
        "avg_cases_at_start": 10**11,
        "baseline_avg": 10**11,
        "surge_multiplier": 10**5,
    },
}
LOOKUP_RULES = {
    "key": ["iso_code"],
    "not_null": ["iso_code", "location"],
    "widths": {"iso_code": 3, "location": 100, "continent": 50},
    "fits": {},
}
