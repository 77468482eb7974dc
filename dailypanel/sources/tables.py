"""Reading the landed tables and conforming the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.functions.parsing import normalise_code
from dailypanel.schemas import (
    CASE_FEED_FIELDS,
    LOAD_TIME,
    LOOKUP_SCHEMA,
    VACCINATION_FEED_FIELDS,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed case feed: 21 text fields in feed order, then ``loaded_at``."""
    df = read_table(spark, data_dir, "case_reports")
    return df.select(*CASE_FEED_FIELDS, LOAD_TIME)


def read_vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed vaccination feed: 14 text fields in feed order, then ``loaded_at``."""
    df = read_table(spark, data_dir, "vaccination_reports")
    return df.select(*VACCINATION_FEED_FIELDS, LOAD_TIME)


def read_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup as delivered (codes not yet normalised)."""
    return read_table(spark, data_dir, "country_lookup")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV delivery lines, one row per physical line."""
    return read_table(spark, data_dir, "feed_lines")


def conform_lookup(df: DataFrame) -> DataFrame:
    """Fit country rows to the typed seven-column dimension.

    The code is trimmed and upper-cased so it matches the staged feeds; every
    other column is copied unchanged.  Columns the input lacks become NULL of
    the declared type.  Applying it to its own output changes nothing.
    """
    present = set(df.columns)
    cols = []
    for field in LOOKUP_SCHEMA.fields:
        if field.name == "iso_code":
            value = normalise_code("iso_code")
        elif field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
