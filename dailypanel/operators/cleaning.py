"""Row filters and de-duplication used by staging.

All operators are ``DataFrame -> DataFrame`` and know nothing about epidemics:
they take the column names they act on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.functions.parsing import is_blank


def drop_negative_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the whole row when any of ``cols`` is negative; NULL passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(True))
    return df.where(cond)


def require_attribute(df: DataFrame, col: str = "continent") -> DataFrame:
    """Keep rows whose ``col`` is neither NULL nor blank."""
    return df.where(~is_blank(col))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order``, compared left to right.

    ``order`` lists the deciding columns, most significant first, with NULL
    lowest and strings compared by code point.  Any column not in ``keys`` or
    ``order`` is dropped, so list every column to keep in ``order``; then the
    winner is fully determined by its values and the result is repeatable.

    This is an aggregation, not a window: each map task first reduces its rows
    to one per key (partial aggregation) before the shuffle, so a key that is
    delivered thousands of times costs one row per task on the wire and never
    has to be sorted in a single task.
    """
    packed = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_winner"))
        .select(*keys, *[F.col("_winner").getField(c).alias(c) for c in order])
    )


def running_max(df: DataFrame, key: str, date: str, cols: Sequence[str]) -> DataFrame:
    """Replace each of ``cols`` by its maximum over this and all earlier rows.

    NULLs are ignored; a column stays NULL before its first value.  All columns
    share one window specification, so Spark evaluates them in one pass.
    """
    running = (
        Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns({c: F.max(c).over(running) for c in cols})


def filter_cohort(
    df: DataFrame, date: str, population: str, since, min_population: int
) -> DataFrame:
    """Keep rows on or after ``since`` whose population is strictly above the floor.

    A NULL population fails.  Apply it after any window over the full history,
    so running totals keep the rows before ``since``.
    """
    return df.where((F.col(date) >= F.lit(since)) & (F.col(population) > min_population))


def latest_snapshot(df: DataFrame, date: str) -> DataFrame:
    """Rows on the table's single greatest ``date``; the input is evaluated once.

    One task compares all rows, so use it on summaries by date, not on a feed.
    """
    greatest = F.max(date).over(Window.partitionBy())
    return df.withColumn("_latest", greatest).where(F.col(date) == F.col("_latest")).drop("_latest")
