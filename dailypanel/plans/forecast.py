"""Where case counts are heading: a two-week forecast, and where the newest days will settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dailypanel.functions.arithmetic import as_exact, integer_ratio
from dailypanel.functions.parsing import is_blank, utc_date
from dailypanel.plans.history import LONGEST_DELAY, known_by_delay, staged_case_history
from dailypanel.schemas import LOAD_TIME

KEY = "iso_code"
DATE = "report_date"

#: Days that a forecast looks ahead, also the days between two origins.
AHEAD = 14
#: Weeks before the origin that a forecast learns from.
WEEKS = 4
#: How much of the last week's growth goes on in each following week, as an exponent.
DAMPING = 0.5
#: Weekly growth is held within this factor, up and down.
MOST_GROWTH = 2.0


def _mean(values: Column) -> Column:
    """Mean of the values that are not NULL; NULL without any."""
    known = F.filter(values, lambda v: v.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda s, v: s + v), F.size(known))


def case_forecast(trends: DataFrame) -> DataFrame:
    """New cases of each country for 14 days after the latest report and after every 14th day before it.

    A prediction is the last week's mean, times how the weekday compared with
    its week's mean in the last four weeks, times half of the last week's growth
    for each week ahead.  ``actual_cases`` is what was reported, and
    ``repeat_cases`` the latest count of the same weekday, a plain forecast to
    compare with.  Each report is sent to the two origins that look back on it,
    so the days of all origins cost one shuffle.
    """
    span = trends.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")).first()
    last, first = F.lit(span["last"]), F.lit(span["first"])
    back = F.floor(F.datediff(last, DATE) / AHEAD).cast("int")
    origins = F.transform(F.array(back, back - 1), lambda k: F.when(k >= 0, F.date_sub(last, (k * AHEAD).cast("int"))))
    days = trends.select(KEY, DATE, "new_cases", F.explode(origins).alias("origin_date"))
    days = days.where(F.datediff("origin_date", first) >= 7 * WEEKS - 1)
    held = F.map_from_entries(F.collect_list(F.struct(F.datediff("origin_date", DATE), F.col("new_cases").cast("double"))))
    seen = days.groupBy(KEY, "origin_date").agg(held.alias("held"), F.min(F.datediff("origin_date", DATE)).alias("newest"))
    seen = seen.where(F.col("newest") < AHEAD).withColumn("past", F.transform(F.sequence(F.lit(0), F.lit(7 * WEEKS - 1)), lambda i: F.try_element_at("held", i)))
    seen = seen.withColumn("weeks", F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda w: F.coalesce(_mean(F.slice("past", w * 7 + 1, 7)), F.lit(0.0))))
    growth = F.coalesce(F.try_divide(F.get("weeks", F.lit(0)), F.get("weeks", F.lit(1))), F.lit(1.0))
    seen = seen.withColumn("growth", F.least(F.greatest(growth, F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH)))
    rows = seen.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))))
    rows = rows.withColumn("same_day", F.pmod(-F.col("ahead"), F.lit(7)))  # days from the origin back to that weekday
    against_week = F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda w: F.try_divide(F.get("past", F.col("same_day") + w * 7), F.get("weeks", w)))
    weekday = F.coalesce(_mean(against_week), F.lit(1.0))
    predicted = F.get("weeks", F.lit(0)) * weekday * F.pow("growth", DAMPING * F.ceil(F.col("ahead") / 7))
    rows = rows.select(
        KEY, "origin_date", F.date_add("origin_date", F.col("ahead")).alias(DATE),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_cases"), F.get("past", F.col("same_day")).cast("bigint").alias("repeat_cases"),
    )
    actual = trends.select(KEY, DATE, F.col("new_cases").alias("actual_cases"))
    return rows.join(actual, [KEY, DATE], "left").select(KEY, "origin_date", DATE, "predicted_cases", "actual_cases", "repeat_cases")


def nowcast(raw: DataFrame, day) -> DataFrame:
    """Where the counts of the four weeks up to UTC date ``day`` will settle, as seen on that day.

    A country's earlier days tell by which factor its counts grew after as many
    days as the day in question is old.
    """
    history = staged_case_history(raw.where(utc_date(LOAD_TIME) <= F.lit(day)))
    known = known_by_delay(history, day).groupBy(KEY, "delay_days").agg(
        F.try_sum(as_exact("known")).alias("known"), F.try_sum(as_exact("final")).alias("final")
    )
    newest = history.where(F.col("valid_to").isNull() & ~is_blank("continent")).select(
        KEY, DATE, F.datediff(F.lit(day), DATE).cast("bigint").alias("delay_days"), F.col("new_cases").alias("reported_cases")
    )
    rows = newest.where(F.col("delay_days").between(0, LONGEST_DELAY - 1)).join(known, [KEY, "delay_days"], "left")
    # reported * final / known, rounded half up: the whole part of (2 * product + known) / (2 * known).
    whole = DecimalType(38, 0)
    top = (F.col("reported_cases") * F.col("final") * 2 + F.col("known")).cast(whole)
    bottom = F.nullif((F.col("known") * 2).cast(whole), F.lit(0).cast(whole))
    return rows.select(
        KEY, DATE, "delay_days", "reported_cases",
        integer_ratio("final", "known", 1, 3).cast(DecimalType(20, 3)).alias("revision_factor"),
        ((top - top % bottom) / bottom).try_cast("bigint").alias("estimated_cases"),
    )
