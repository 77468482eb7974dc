"""When surges became visible: the onset rule replayed over every past state of the case panel.

An onset depends on the reports before it, and each delivery may restate them.
Staging the feed anew for every load time would repeat the whole job thousands
of times.  Instead, each country's changes are replayed in the order of their
loads, in slices that run side by side: a slice starts from the days as they
stood at its beginning.  A changed day can only move onsets in the few rows from
it on, so no more than these are looked at after a load.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.functions.parsing import is_blank, parse_integer, utc_date
from dailypanel.operators.cleaning import latest_per_key
from dailypanel.plans.marts import BASELINE_FAR_ROWS, BASELINE_NEAR_ROWS, ROLLING_ROWS, SURGE_FACTOR
from dailypanel.plans.staging import CODE, DATE, case_is_negative, competing_rows
from dailypanel.schemas import AGGREGATE_CODES, CASE_FEED_FIELDS, LOAD_TIME
from dailypanel.sources.storage import write_and_reread

#: Changes of one country that a task replays, besides the days that it starts from.
SLICE = 20_000
#: Changed days whose surroundings are searched for onsets at once.
TOGETHER = 2_000
#: A count from which on every mean with it is too wide for its column, and so NULL.
TOO_WIDE = 10**13
#: The fields that decide on a day's count, and those before them, which decide between rows of one load.
_DECIDING = CASE_FEED_FIELDS[: CASE_FEED_FIELDS.index("new_deaths") + 1]


def case_count_changes(raw: DataFrame) -> DataFrame:
    """(iso_code, day, loaded, cases): each change of a day's count in the trends; NULL where the day has no row."""
    loads = latest_per_key(competing_rows(raw, AGGREGATE_CODES), [CODE, DATE, LOAD_TIME], _DECIDING)
    count = F.least(F.coalesce(parse_integer("new_cases"), F.lit(0)), F.lit(TOO_WIDE)).cast("bigint")
    counts = loads.select(
        F.col(CODE).alias("iso_code"), F.unix_date(DATE).alias("day"), F.unix_micros(LOAD_TIME).alias("loaded"),
        F.when(~case_is_negative(F.col) & ~is_blank("continent"), count).alias("cases"),
    )
    before = F.lag("cases").over(Window.partitionBy("iso_code", "day").orderBy("loaded"))
    return counts.withColumn("before", before).where(~F.col("cases").eqNullSafe(F.col("before"))).drop("before")


def _in_slices(changes: DataFrame, size: int) -> DataFrame:
    """Changes with the ``slice`` that replays them, and again (``carried``) in each later slice that starts from them.

    A country's slices are made of whole load days, so that its changes need
    not be sorted in one task to number them.
    """
    changes = write_and_reread(changes.withColumn("load_day", F.floor(F.col("loaded") / 86_400_000_000)), "count-changes")
    days = Window.partitionBy("iso_code").orderBy("load_day")
    loads = changes.groupBy("iso_code", "load_day").count()
    loads = loads.withColumn("own", F.floor((F.sum("count").over(days) - F.col("count")) / size))
    loads = loads.withColumn("last", F.max("own").over(Window.partitionBy("iso_code"))).drop("count")
    until = F.coalesce(F.lead("own").over(Window.partitionBy("iso_code", "day").orderBy("loaded")), "last")
    rows = changes.join(loads, ["iso_code", "load_day"]).withColumn("until", until).withColumn("slice", F.explode(F.sequence("own", "until")))
    carried = F.col("slice") > F.col("own")
    return rows.where(~carried | F.col("cases").isNotNull()).select("iso_code", "slice", "day", "loaded", "cases", carried.alias("carried"))


def _replay() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that replays one slice; it needs only numpy and pandas where it runs."""
    rolling, far, near, factor, together = ROLLING_ROWS, BASELINE_FAR_ROWS, BASELINE_NEAR_ROWS, SURGE_FACTOR, TOGETHER
    reach = far + rolling - 1  # an onset depends on so many rows before it
    none, widest = 1 << 61, 10**12  # no mean; the least mean, in tenths, that is too wide

    def means(counts: np.ndarray) -> np.ndarray:
        """Rolling means in tenths down each column of counts; -1 stands for no row."""
        there = counts >= 0
        sums, rows = (np.cumsum(np.pad(c, ((rolling, 0), (0, 0))), axis=0) for c in (counts * there, there.astype(np.int64)))
        sums, rows = (c[rolling:] - c[:-rolling] for c in (sums, rows))
        return np.where(there, (20 * sums + rows) // np.maximum(2 * rows, 1), none)

    def onsets(mean: np.ndarray) -> np.ndarray:
        """Marks the onsets from row ``reach`` on, as the wave mart finds them."""
        low, width = mean, 1
        while width < far - near + 1:
            step = min(width, far - near + 1 - width)
            low, width = np.minimum(low[:-step], low[step:]), width + step
        limit = factor * low[reach - far : len(mean) - far]
        now, before = mean[reach:], mean[reach - 1 : -1]
        return (limit > 0) & (now > limit) & (before <= limit) & (now < none)

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        held = rows[rows["carried"]].sort_values("day")
        # Reports in the order of their days, between places without a row.
        days = array("q", [*held["day"].tolist(), *[none] * (reach + 1)])
        counts = array("q", [*[-1] * reach, *held["cases"].astype(np.int64).tolist(), *[-1] * (reach + 1)])
        junk = rows["cases"].max() * 10 >= widest
        near_days, near_counts, times, found = array("q"), array("q"), array("q"), []

        def search() -> None:
            marked = onsets(means(np.array(near_counts, np.int64).reshape(len(times), -1).T))
            row, load = np.nonzero(marked)
            shown = np.array(near_days, np.int64).reshape(len(times), -1)[load, row]
            found.append(pd.DataFrame({"day": shown, "loaded": np.array(times, np.int64)[load]}).groupby("day", as_index=False).min())
            del near_days[:], near_counts[:], times[:]

        def search_all(loaded: int) -> None:
            """Means that are too wide don't count as rows, so that others reach further."""
            mean = means(np.array(counts, np.int64)[: -reach - 1, None])
            known = np.flatnonzero((mean[:, 0] < widest) | (np.arange(len(mean)) < reach))
            shown = np.array(days, np.int64)[known[reach:][onsets(mean[known])[:, 0]] - reach]
            found.append(pd.DataFrame({"day": shown, "loaded": loaded}))

        new = rows[~rows["carried"]].sort_values("loaded")
        loads, changed = new["loaded"].tolist(), []
        for day, count, loaded, later in zip(new["day"].tolist(), new["cases"].fillna(-1).astype(np.int64).tolist(), loads, [*loads[1:], None]):
            at = bisect_left(days, day)
            if days[at] != day:
                if count >= 0:
                    days.insert(at, day)
                    counts.insert(at + reach, count)
            elif count >= 0:
                counts[at + reach] = count
            else:
                del days[at], counts[at + reach]
            changed.append(day)
            if loaded == later:
                continue
            for day in changed:
                at = bisect_left(days, day)
                around = counts[at : at + 2 * reach + 1]
                if junk and max(around) * 10 >= widest:
                    search_all(loaded)
                    break
                near_days.extend(days[at : at + reach + 1])
                near_counts.extend(around)
                times.append(loaded)
            changed.clear()
            if len(times) >= together:
                search()
        if times:
            search()
        shown = pd.concat([pd.DataFrame({"day": [], "loaded": []}, dtype=np.int64), *found]).groupby("day", as_index=False).min()
        shown.insert(0, "iso_code", pd.Series([rows["iso_code"].iloc[0]] * len(shown), dtype=object))
        return shown

    return replay


def surge_detection_delay(raw: DataFrame, waves: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Every surge onset that the delivered data showed at some time, with the load that first showed it.

    ``confirmed`` tells whether ``waves``, the onsets of all deliveries, still
    has it.  Onsets that vanish and come back count from their first time.
    """
    slices = _in_slices(case_count_changes(raw), slice_size).groupBy("iso_code", "slice")
    shown = slices.applyInPandas(_replay(), "iso_code string, day int, loaded bigint")
    first = shown.groupBy("iso_code", F.date_from_unix_date("day").alias("wave_start_date")).agg(F.timestamp_micros(F.min("loaded")).alias("first_shown_at"))
    still = waves.select("iso_code", "wave_start_date", F.lit(True).alias("still"))
    return first.join(still, ["iso_code", "wave_start_date"], "left").select(
        "iso_code",
        "wave_start_date",
        "first_shown_at",
        F.datediff(utc_date("first_shown_at"), "wave_start_date").cast("bigint").alias("days_to_detect"),
        F.coalesce("still", F.lit(False)).alias("confirmed"),
    )
