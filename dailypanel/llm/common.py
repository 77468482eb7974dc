"""Helpers that the text operators share."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.sources.storage import fresh_folder

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that Python tasks can import it there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and later joins see plain scans, whose skewed partitions Spark can split.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, record: Column) -> DataFrame:
    """``df`` with the fields of a struct column added; they replace columns of the same name."""
    held = "__fields"
    wide = df.withColumn(held, record)
    names = wide.schema[held].dataType.fieldNames()
    return wide.withColumns({n: F.col(f"{held}.{n}") for n in names}).drop(held)
