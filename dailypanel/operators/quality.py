"""Data checks: declared-constraint violations and table profiles.

A constraint check is one aggregation pass over the table (plus the distinct
key count), returning one row per rule so a caller can refuse to store a mart
that would break its declared key, required columns or column widths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def violation_counts(not_null: Sequence[str], widths: Mapping[str, int], fits: Mapping[str, int]) -> dict[str, Column]:
    """An aggregate for each rule that looks at one row at a time."""
    return (
        {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in not_null}
        | {f"width:{c}": F.count_if(F.char_length(c) > w) for c, w in widths.items()}
        | {f"fits:{c}": F.count_if(F.abs(F.col(c)) >= bound) for c, bound in fits.items()}
    )


def observe_constraints(df: DataFrame, rules: Mapping, by: str) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, and counts of its violations that are known once it has been written.

    ``rules`` holds the arguments of :func:`check_constraints`.  Repeated keys
    are found as neighbours in the order of the key, among the rows of one
    ``by``, a column of the key; if ``df`` is partitioned by it already, nothing
    is shuffled.  A count can come out too high when tasks run again, but it is 0
    exactly if no row breaks its rule.
    """
    key = F.struct(*[F.col(k) for k in rules["key"]])
    before = F.lag(key).over(Window.partitionBy(by).orderBy(*rules["key"]))
    counts = {"primary_key": F.count_if(F.col("_repeated"))} | violation_counts(rules["not_null"], rules["widths"], rules["fits"])
    observation = Observation()
    marked = df.withColumn("_repeated", before.isNotNull() & before.eqNullSafe(key))
    return marked.observe(observation, *[c.alias(n) for n, c in counts.items()]).drop("_repeated"), observation


def check_constraints(
    df: DataFrame,
    key: Sequence[str],
    not_null: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
    fits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count violations of a declared key, NOT NULL columns, widths and ranges.

    Returns ``(rule, violations)`` rows in a fixed order:
    ``primary_key`` (rows minus distinct keys), ``not_null:<col>``,
    ``width:<col>`` (more Unicode characters than allowed) and ``fits:<col>``
    (absolute value at or above the bound).  All counts come from a single
    aggregation, so the table is scanned once.
    """
    repeated = F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in key]))
    counts = {"primary_key": repeated} | violation_counts(not_null, widths or {}, fits or {})
    rules, aggs = list(counts), list(counts.values())
    names = [f"_v{i}" for i in range(len(aggs))]
    counts = df.agg(*[a.alias(n) for a, n in zip(aggs, names)])
    pairs = ", ".join(f"'{r}', cast({n} as bigint)" for r, n in zip(rules, names))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def profile_table(
    df: DataFrame,
    key: str | None = None,
    date: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row: row count and, when asked, distinct keys and the date range.

    ``names`` renames the outputs ``rows``, ``keys``, ``first`` and ``last``.
    """
    names = {"rows": "rows", "keys": "keys", "first": "first", "last": "last", **(names or {})}
    aggs = [F.count(F.lit(1)).alias(names["rows"])]
    if key:
        aggs.append(F.count_distinct(key).alias(names["keys"]))
    if date:
        aggs.append(F.min(date).alias(names["first"]))
        aggs.append(F.max(date).alias(names["last"]))
    return df.agg(*aggs)
