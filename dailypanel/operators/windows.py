"""Window operators over long-format panels (one row per entity and date).

Frames count rows, not calendar days: a missing day stretches a period rather
than being filled.  Entity-keyed windows partition by the entity, so after
de-duplication each partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from dailypanel.functions.arithmetic import as_exact, integer_mean, integer_ratio


def series(key: str, date: str) -> WindowSpec:
    """Rows of one entity in date order."""
    return Window.partitionBy(key).orderBy(date)


def trailing(key: str, date: str, rows: int) -> WindowSpec:
    """This row and up to ``rows - 1`` rows before it."""
    return series(key, date).rowsBetween(-(rows - 1), 0)


def running(key: str, date: str) -> WindowSpec:
    """This row and every earlier row of the entity."""
    return series(key, date).rowsBetween(Window.unboundedPreceding, 0)


def rolling_mean(
    df: DataFrame,
    key: str,
    date: str,
    cols: Mapping[str, str],
    rows: int = 7,
    places: int = 1,
    types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Exact mean of this row and up to ``rows - 1`` preceding rows.

    ``cols`` maps output name to input column.  NULL inputs are skipped; a
    frame with no value gives NULL; short frames divide by their own size.
    """
    f = trailing(key, date, rows)
    out = {}
    for name, src in cols.items():
        mean = integer_mean(F.sum(as_exact(src)).over(f), F.count(src).over(f), places)
        out[name] = mean.cast(types[name]) if types and name in types else mean
    return df.withColumns(out)


def running_total(df: DataFrame, key: str, date: str, cols: Mapping[str, str]) -> DataFrame:
    """Running sums per entity; ``cols`` maps output name to input column.

    A sum beyond the bigint range, as junk counts give, is NULL.
    """
    f = running(key, date)
    return df.withColumns({name: F.sum(as_exact(src)).over(f).try_cast("bigint") for name, src in cols.items()})


def delta_vs_previous(
    df: DataFrame, key: str, date: str, col: str, out: str, default: int = 0
) -> DataFrame:
    """This row's value minus the previous row's (``default`` before the first)."""
    prev = F.lag(col, 1, default).over(series(key, date))
    return df.withColumn(out, F.col(col) - prev)


def rank_within(df: DataFrame, group: str, measure: str, out: str) -> DataFrame:
    """1 plus the number of rows of the same group with a strictly larger value."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(out, F.rank().over(w).cast("bigint"))


def rank_overall(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Independent descending ranks over the whole table, NULLs tied last.

    Each rank is 1 plus the number of rows with a strictly larger value.  The
    window has no partition key, so it runs in a single task; use it on tables
    with one row per entity, never on daily rows.
    """
    out = {}
    for name, src in measures.items():
        w = Window.orderBy(F.col(src).desc_nulls_last())
        out[name] = F.rank().over(w).cast("bigint")
    return df.withColumns(out)


def trailing_min(
    df: DataFrame, key: str, date: str, col: str, out: str, far: int = 28, near: int = 7
) -> DataFrame:
    """Least value among the rows ``near`` to ``far`` positions back (NULL if none)."""
    f = series(key, date).rowsBetween(-far, -near)
    return df.withColumn(out, F.min(col).over(f))


def flag_upcrossing(
    df: DataFrame, key: str, date: str, col: str, baseline: str, out: str, factor: int = 2
) -> DataFrame:
    """True where the value first climbs above ``factor`` times a positive baseline.

    The previous row must exist and be at or below the same (this row's)
    threshold; NULL comparisons count as false.
    """
    threshold = F.col(baseline) * F.lit(factor)
    prev = F.lag(col, 1).over(series(key, date))
    flag = (F.col(baseline) > 0) & (F.col(col) > threshold) & (prev <= threshold)
    return df.withColumn(out, F.coalesce(flag, F.lit(False)))


def number_events(df: DataFrame, key: str, date: str, flag: str, out: str) -> DataFrame:
    """Keep flagged rows and number them 1, 2, ... per entity in date order."""
    kept = df.where(F.col(flag))
    return kept.withColumn(out, F.row_number().over(series(key, date)).cast("bigint"))


def lag_growth(
    df: DataFrame, order: str, col: str, out: str, lag: int = 7, places: int = 1,
    key: str | None = None, base_out: str | None = None,
) -> DataFrame:
    """Percent change of ``col`` against the row ``lag`` positions earlier.

    NULL for the first ``lag`` rows or a zero base.  Without ``key`` the window
    spans the whole table (one task): use it on series with one row per date.
    """
    w = Window.partitionBy(key).orderBy(order) if key else Window.orderBy(order)
    base = F.lag(col, lag).over(w)
    cols = {}
    if base_out:
        cols[base_out] = base
    cols[out] = integer_ratio(F.col(col) - base, base, 100, places)
    return df.withColumns(cols)


def streaks(
    df: DataFrame, key: str, date: str, condition, value: str
) -> DataFrame:
    """Maximal runs of consecutive rows per entity where ``condition`` holds.

    Returns one row per run: ``key``, ``run_start``, ``run_end``, ``run_rows``
    and ``run_max`` (greatest ``value``).  Runs are found with the usual
    difference-of-row-numbers trick, so no row ever leaves its entity's task.
    """
    w = series(key, date)
    marked = df.withColumn("_in_run", F.coalesce(condition, F.lit(False)))
    numbered = marked.withColumn("_rn_all", F.row_number().over(w))
    in_run = numbered.where(F.col("_in_run")).withColumn(
        "_run_id", F.col("_rn_all") - F.row_number().over(w)
    )
    return in_run.groupBy(key, "_run_id").agg(
        F.min(date).alias("run_start"),
        F.max(date).alias("run_end"),
        F.count(F.lit(1)).alias("run_rows"),
        F.max(value).alias("run_max"),
    ).drop("_run_id")


__all__ = [
    "delta_vs_previous",
    "flag_upcrossing",
    "lag_growth",
    "number_events",
    "rank_overall",
    "rank_within",
    "rolling_mean",
    "running",
    "running_total",
    "series",
    "streaks",
    "trailing",
    "trailing_min",
]
