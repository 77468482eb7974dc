"""One application from the landed tables to all nine datasets.

The build stages both feeds, computes the three marts, stores every dataset and
publishes all of them as SQL views.  Each dataset is written once and later
ones read what was written, so a lost executor costs a reread.

A mart's declared constraints are counted while it is written.  Only a mart
without violations becomes the new version of its stored table; one with any is
kept beside it, so that the views show what this build computed.

At the end, one small catalogue table names the files behind each view.  It is
replaced as a whole, so all nine names switch to the new build together, and
:func:`open_published` makes them queryable in any later session.  A build that
stops earlier changes no view, and running it again completes it.  No input is
read from the clock, so reruns repeat.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from dailypanel.functions.parsing import utc_date
from dailypanel.operators.quality import observe_constraints
from dailypanel.plans import marts, staging, views
from dailypanel.plans.panel import Panel
from dailypanel.schemas import (
    CASE_FEED_FIELDS, LOAD_TIME, SUMMARY_RULES, TREND_RULES, VACCINATION_FEED_FIELDS, WAVE_RULES,
)
from dailypanel.sources.feed_csv import land_feed_lines
from dailypanel.sources.storage import Draft, current_version, grid_read, has_table, read_stored, replace_table, write_grid

# Dataset name -> published view name, in dependency order.
VIEW_NAMES = {
    "stage_cases": "stg_cases",
    "stage_vaccinations": "stg_vaccinations",
    "country_dimension": "stg_country_dim",
    "daily_trends": "mart_daily_trends",
    "country_summary": "mart_country_summary",
    "wave_onsets": "mart_wave_detection",
    "global_trend": "vw_global_trend",
    "country_leaderboard": "vw_top_countries",
    "vaccination_vs_cases": "vw_vacc_vs_cases",
}

STORED_MARTS = ["daily_trends", "country_summary", "wave_onsets"]

#: The trends mart is laid out in a grid over these keys.
TREND_KEYS = ("iso_code", "report_date")

CATALOGUE = "catalogue"
WITHDRAWN = "withdrawn_cases"
CATALOGUE_SCHEMA = "view_name string, folder string, schema string"

BUILD_REPORT_SCHEMA = StructType(
    [
        StructField("dataset", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("stored", BooleanType(), False),
    ]
)


class BuildStopped(RuntimeError):
    """Raised when a build is deliberately stopped after a given mart."""


@dataclass
class Built:
    datasets: dict[str, DataFrame]
    stored: dict[str, bool]


def mart_path(out: str, dataset: str) -> str:
    return f"{out.rstrip('/')}/{VIEW_NAMES[dataset]}"


def publish_views(datasets: dict[str, DataFrame]) -> None:
    """Register each dataset under its fixed view name, replacing older ones."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(VIEW_NAMES.get(name, name))


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``(view_name, row_count)`` for the named views, counted with SQL."""
    parts = [
        spark.sql(f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {v}")
        for v in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_sql_views(panel: Panel) -> DataFrame:
    """Publish the nine datasets as views and report each view's row count."""
    datasets = all_datasets(panel)
    publish_views(datasets)
    spark = panel.raw_cases.sparkSession
    return view_row_counts(spark, [VIEW_NAMES[n] for n in datasets])


def all_datasets(panel: Panel) -> dict[str, DataFrame]:
    """The nine datasets of a panel, lazily, in dependency order."""
    return {
        "stage_cases": panel.staged_cases,
        "stage_vaccinations": panel.staged_vaccinations,
        "country_dimension": panel.dimension,
        "daily_trends": panel.trends,
        "country_summary": panel.summary,
        "wave_onsets": panel.waves,
        "global_trend": panel.global_series,
        "country_leaderboard": panel.leaderboard,
        "vaccination_vs_cases": panel.vacc_vs_cases,
    }


class _Store:
    """Writes the datasets of one build below ``out`` and notes which files each consists of."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.datasets: dict[str, DataFrame] = {}
        self.folders: dict[str, str] = {}
        self.stored: dict[str, bool] = {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """A dataset without declared constraints."""
        return self._note(name, replace_table(df, f"{self.out}/computed/{VIEW_NAMES[name]}"), df.schema)

    def add_mart(self, name: str, rows: DataFrame, final: Callable, rules: dict, by: str, write: Callable | None = None) -> DataFrame:
        """A mart whose stored table is replaced only if its rows keep all ``rules``."""
        observed, observation = observe_constraints(rows, rules, by)
        mart = final(observed)
        with Draft(self.spark, mart_path(self.out, name)) as draft:
            if write is None:
                mart.sortWithinPartitions(*rules["key"]).write.parquet(draft.folder)
            else:
                write(mart, draft.folder)
            self.stored[name] = not any(observation.get.values())
            folder = draft.publish(mart_path(self.out, name) if self.stored[name] else f"{self.out}/computed/{VIEW_NAMES[name]}")
        return self._note(name, folder if write is None else f"{folder}/rows", mart.schema)

    def _note(self, name: str, folder: str, schema: StructType) -> DataFrame:
        self.folders[name] = folder
        self.datasets[name] = _open(self.spark, folder, schema)
        return self.datasets[name]

    def publish(self) -> None:
        """Switches all names to this build's files."""
        rows = [(VIEW_NAMES[n], f[len(self.out) + 1 :], self.datasets[n].schema.json()) for n, f in self.folders.items()]
        replace_table(self.spark.createDataFrame(rows, CATALOGUE_SCHEMA).coalesce(1), f"{self.out}/{CATALOGUE}")
        open_published(self.spark, self.out)


def _open(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def open_published(spark: SparkSession, out: str) -> list[str]:
    """Makes the nine names of the latest build below ``out`` queryable in this session; returns them.

    Nothing is computed: the names stand for stored files.
    """
    rows = read_stored(spark, f"{out.rstrip('/')}/{CATALOGUE}").collect()
    for r in rows:
        df = _open(spark, f"{out.rstrip('/')}/{r['folder']}", StructType.fromJson(json.loads(r["schema"])))
        df.createOrReplaceTempView(r["view_name"])
    return sorted(r["view_name"] for r in rows)


def write_trends(trends: DataFrame, folder: str, staged_cases: DataFrame) -> None:
    """Writes the daily trends so that reads by country, by date or by both open few files."""
    write_grid(trends, folder, TREND_KEYS, staged_cases)


def read_trends(spark: SparkSession, out: str, code: str | None = None, start=None, end=None) -> DataFrame:
    """Stored daily trends of one country or all, from ``start`` to ``end``, both inclusive, or of all dates.

    The code is compared after trimming and upper-casing it.
    """
    folder = current_version(spark, mart_path(out, "daily_trends"))
    codes = None if code is None else (code.strip().upper(),) * 2
    dates = None if start is None and end is None else (start or "0001-01-01", end or "9999-12-31")
    return grid_read(spark, folder, marts.TREND_SCHEMA, TREND_KEYS, codes, dates)


def withdraw_load_day(raw_cases: DataFrame, out: str, day) -> None:
    """Moves the case rows that landed on UTC date ``day`` to the withdrawn table of the builds below ``out``.

    Later builds there leave out every row that landed on a withdrawn date.
    """
    spark = raw_cases.sparkSession
    path = f"{out.rstrip('/')}/{WITHDRAWN}"
    rows = raw_cases.where(utc_date(LOAD_TIME) == F.lit(day).cast("date"))
    if has_table(spark, path):
        rows = rows.unionByName(read_stored(spark, path).where(utc_date(LOAD_TIME) != F.lit(day).cast("date")))
    replace_table(rows, path)


def without_withdrawn(raw_cases: DataFrame, out: str) -> DataFrame:
    """The landed case rows but those of withdrawn dates."""
    path = f"{out.rstrip('/')}/{WITHDRAWN}"
    if not has_table(raw_cases.sparkSession, path):
        return raw_cases
    days = [r[0] for r in read_stored(raw_cases.sparkSession, path).select(utc_date(LOAD_TIME)).distinct().collect()]
    return raw_cases.where(~utc_date(LOAD_TIME).isin(days))


def build(
    raw_cases: DataFrame,
    raw_vaccinations: DataFrame,
    lookup: DataFrame,
    out: str,
    stop_after: str | None = None,
) -> Built:
    """Stage, check, store and publish; ``out`` is the folder of the stored datasets.

    ``stop_after`` names a mart after whose store the build raises
    :class:`BuildStopped`, to rehearse a restart.
    """
    store = _Store(raw_cases.sparkSession, out)
    panel = Panel(without_withdrawn(raw_cases, out), raw_vaccinations, lookup)
    staged_cases = store.add("stage_cases", panel.staged_cases)
    staged_vacc = store.add("stage_vaccinations", panel.staged_vaccinations)
    dimension = store.add("country_dimension", staging.country_dimension(staged_cases, panel.lookup))

    def stop(name: str) -> None:
        if stop_after == name:
            raise BuildStopped(name)

    trends = store.add_mart(
        "daily_trends", marts.trend_rows(staged_cases), marts.final_trends, TREND_RULES, "report_date",
        lambda df, folder: write_trends(df, folder, staged_cases),
    )
    stop("daily_trends")
    summary = store.add_mart(
        "country_summary", marts.summary_rows(staged_cases, staged_vacc, dimension), marts.final_summary, SUMMARY_RULES, "iso_code"
    )
    stop("country_summary")
    store.add_mart("wave_onsets", marts.wave_rows(trends), marts.final_waves, WAVE_RULES, "iso_code")
    stop("wave_onsets")
    store.add("global_trend", views.global_trend(trends))
    store.add("country_leaderboard", views.country_leaderboard(summary))
    store.add("vaccination_vs_cases", views.vaccination_vs_cases(trends, summary))
    store.publish()
    return Built(store.datasets, {name: store.stored.get(name, False) for name in store.datasets})


def refresh_from_deliveries(lines: DataFrame, lookup: DataFrame, out: str) -> DataFrame:
    """Land both feeds from raw delivery lines, store them, and build everything from the stored tables.

    Returns the build's report with a row for each landed table.  Running it
    again replaces every table.
    """
    spark = lines.sparkSession
    landed = {}
    for feed, fields in (("cases", CASE_FEED_FIELDS), ("vaccinations", VACCINATION_FEED_FIELDS)):
        path = f"{out.rstrip('/')}/landed_{feed}"
        rows = land_feed_lines(lines, feed, fields)
        replace_table(rows, path)
        landed[feed] = spark.read.schema(rows.schema).parquet(current_version(spark, path))
    built = build(
        landed["cases"].select(*CASE_FEED_FIELDS, LOAD_TIME), landed["vaccinations"].select(*VACCINATION_FEED_FIELDS, LOAD_TIME), lookup, out
    )
    names = {"land_case_feed": landed["cases"], "land_vaccination_feed": landed["vaccinations"]}
    return build_report(Built(names | built.datasets, dict.fromkeys(names, True) | built.stored))


def build_report(built: Built) -> DataFrame:
    """``(dataset, row_count, stored)`` per dataset of a finished build."""
    spark = next(iter(built.datasets.values())).sparkSession
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"),
            "row_count",
            F.lit(built.stored[name]).alias("stored"),
        )
        for name, df in built.datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.createDataFrame(out.collect(), BUILD_REPORT_SCHEMA)
