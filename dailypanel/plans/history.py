"""What the staged case panel held at earlier times.

Later deliveries restate days and withdraw others.  :func:`staged_case_history`
keeps every state of every country and day with the time it was valid, from one
pass over the feed, so any past panel is a filter on that table.  Two states
alone, such as before and after some time, need no history: one aggregation
finds both winners of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dailypanel.functions.arithmetic import integer_ratio
from dailypanel.functions.parsing import is_blank, utc_date
from dailypanel.operators.cleaning import latest_per_key
from dailypanel.plans.staging import CODE, DATE, competing_rows, staged_case
from dailypanel.schemas import AGGREGATE_CODES, CASE_FEED_FIELDS, LOAD_TIME, STAGED_CASE_COLUMNS

#: Longest delay at which the completeness of a day's count is judged.
LONGEST_DELAY = 28


def _in_time() -> WindowSpec:
    return Window.partitionBy(CODE, DATE).orderBy(LOAD_TIME)


def staged_case_changes(raw: DataFrame) -> DataFrame:
    """Every change of a country and day's staged row: the load time and the new ``state``, NULL if it vanished.

    Rows of one load are reduced to their winner first, so the window sees each
    country and day once per load that had it.
    """
    loads = latest_per_key(competing_rows(raw, AGGREGATE_CODES), [CODE, DATE, LOAD_TIME], CASE_FEED_FIELDS)
    states = loads.select(CODE, DATE, LOAD_TIME, staged_case(F.struct(*CASE_FEED_FIELDS)).alias("state"))
    before = F.lag("state").over(_in_time())
    return states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")


def staged_case_history(raw: DataFrame) -> DataFrame:
    """One row per unbroken period in which a country and day had the same staged row.

    ``valid_from`` is the load time that began the period, ``valid_to`` the one
    that ended it, NULL if the row still holds.  A redelivery with equal values
    starts no period; a winner with negative counts ends one and starts none.
    """
    periods = staged_case_changes(raw).withColumn("valid_to", F.lead(LOAD_TIME).over(_in_time())).where("state is not null")
    key = {"iso_code": F.col(CODE), "report_date": F.col(DATE)}
    columns = [key.get(c[0], F.col(f"state.{c[0]}")).alias(c[0]) for c in STAGED_CASE_COLUMNS]
    return periods.select(*columns, F.col(LOAD_TIME).alias("valid_from"), "valid_to")


def as_known_at(history: DataFrame, at) -> DataFrame:
    """The staged case panel as it was at time ``at``, from its history."""
    at = F.lit(at).cast("timestamp")
    held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return held.drop("valid_from", "valid_to")


def half_loaded_time(raw: DataFrame):
    """The least load time by which at least half of all rows had landed; NULL for an empty feed."""
    middle = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros({LOAD_TIME}))")
    return raw.agg(F.timestamp_micros(middle.cast("bigint")).alias("at")).first()["at"]


def half_loaded_day(raw: DataFrame):
    """The UTC date of :func:`half_loaded_time`; None for an empty feed."""
    micros = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros({LOAD_TIME}))")
    return raw.agg(utc_date(F.timestamp_micros(micros.cast("bigint"))).alias("day")).first()["day"]


def _state_changes(raw: DataFrame, old: Column, new: Column, names: tuple[str, str, str], suffixes: tuple[str, str]) -> DataFrame:
    """Countries and days whose staged row differs between two selections of the landed rows.

    ``names`` are the changes of a row that only the new state has, that only
    the old one has, and that both have with some column different.  Both
    winners come from one aggregation with partial reduction.
    """
    row = F.struct(LOAD_TIME, *CASE_FEED_FIELDS)
    both = competing_rows(raw, AGGREGATE_CODES).groupBy(CODE, DATE).agg(
        F.max(F.when(old, row)).alias("old"), F.max(F.when(new, row)).alias("new")
    )
    both = both.select(CODE, DATE, staged_case(F.col("old")).alias("old"), staged_case(F.col("new")).alias("new"))
    change = F.when(F.col("old").isNull(), names[0]).when(F.col("new").isNull(), names[1]).otherwise(names[2])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col(CODE).alias("iso_code"), F.col(DATE).alias("report_date"), change.alias("change"),
        *[F.col(f"{side}.new_{what}").alias(f"{what}_{end}") for what in ("cases", "deaths") for side, end in zip(("old", "new"), suffixes)],
    )


def changes_since(raw: DataFrame, at) -> DataFrame:
    """What deliveries after time ``at`` changed in the staged case panel: rows added, removed and revised."""
    known = F.col(LOAD_TIME) <= F.lit(at).cast("timestamp")
    return _state_changes(raw, known, F.lit(True), ("added", "removed", "revised"), ("then", "now"))


def busiest_load_day(raw: DataFrame):
    """The UTC date on which most rows landed, the earliest on ties; None for an empty feed."""
    days = raw.groupBy(utc_date(LOAD_TIME).alias("day")).count()
    row = days.orderBy(F.desc("count"), "day").first()
    return row and row["day"]


def changes_without_load_day(raw: DataFrame, day) -> DataFrame:
    """What the staged case panel becomes without the rows that landed on UTC date ``day``."""
    others = ~utc_date(LOAD_TIME).eqNullSafe(F.lit(day).cast("date"))
    return _state_changes(raw, F.lit(True), others, ("returned", "removed", "reverted"), ("before", "after"))


def known_by_delay(history: DataFrame, latest) -> DataFrame:
    """(iso_code, delay_days, known, final): a settled day's count as known so many days later, and its final count.

    Days are settled when they are at least 28 days older than ``latest``; those
    without a staged row or a continent now are left out.  Each period of the
    history covers a range of delays, so all 29 past states come from one pass.
    NULL counts are 0.
    """
    days = Window.partitionBy("iso_code", "report_date")
    final = F.when(F.col("valid_to").isNull() & ~is_blank("continent"), F.coalesce("new_cases", F.lit(0)))
    settled = history.where(F.datediff(F.lit(latest), "report_date") >= LONGEST_DELAY).withColumn("final", F.max(final).over(days))
    first = F.greatest(F.datediff(utc_date("valid_from"), "report_date"), F.lit(0))
    last = F.least(F.coalesce(F.datediff(utc_date("valid_to"), "report_date") - 1, F.lit(LONGEST_DELAY)), F.lit(LONGEST_DELAY))
    rows = settled.where(F.col("final").isNotNull()).withColumns({"first": first.cast("bigint"), "last": last.cast("bigint")}).where("first <= last")
    return rows.select(
        "iso_code", F.explode(F.sequence("first", "last")).alias("delay_days"), F.coalesce("new_cases", F.lit(0)).alias("known"), "final"
    )


def completeness_by_delay(raw: DataFrame) -> DataFrame:
    """Per country and delay of 0 to 28 days: the share of days' final counts that was known by then.

    Looks at countries' days that are at least 28 days older than the latest load.
    """
    latest = raw.agg(F.max(utc_date(LOAD_TIME)).alias("day")).first()["day"]
    history = staged_case_history(raw)
    known = known_by_delay(history, latest).groupBy("iso_code", "delay_days").agg(
        F.count("*").alias("days_known"), F.try_sum("known").alias("known_cases")
    )
    settled = history.where(F.col("valid_to").isNull() & ~is_blank("continent") & (F.datediff(F.lit(latest), "report_date") >= LONGEST_DELAY))
    finals = settled.groupBy("iso_code").agg(F.try_sum(F.coalesce("new_cases", F.lit(0))).alias("final_cases"))
    rows = finals.withColumn("delay_days", F.explode(F.expr(f"sequence(0L, {LONGEST_DELAY}L)"))).join(known, ["iso_code", "delay_days"], "left")
    rows = rows.withColumn("known_cases", F.when(F.col("days_known").isNull(), F.lit(0)).otherwise(F.col("known_cases")).cast("bigint"))
    share = integer_ratio("known_cases", "final_cases", 100, 1).cast(DecimalType(20, 1)).alias("completeness_pct")
    return rows.select("iso_code", "delay_days", F.coalesce("days_known", F.lit(0)).cast("bigint").alias("days_known"), "known_cases", "final_cases", share)
