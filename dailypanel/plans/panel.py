"""The dataset graph over one set of landed tables.

:class:`Panel` wires the staging, mart and view plans together lazily: each
dataset is built once per panel object and reused by the datasets derived
from it, so a report that needs trends and the summary plans the staging
steps once.  Nothing runs until an action is called on a returned DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dailypanel.plans import marts, staging, views
from dailypanel.sources.tables import (
    conform_lookup,
    read_case_reports,
    read_country_lookup,
    read_vaccination_reports,
)


class Panel:
    """Datasets derived from raw case, vaccination and lookup tables."""

    def __init__(
        self,
        raw_cases: DataFrame,
        raw_vaccinations: DataFrame | None = None,
        lookup: DataFrame | None = None,
    ):
        self.raw_cases = raw_cases
        self.raw_vaccinations = raw_vaccinations
        self.raw_lookup = lookup

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Panel:
        """Panel over the ``case_reports``, ``vaccination_reports`` and ``country_lookup`` tables."""
        return cls(
            read_case_reports(spark, data_dir),
            read_vaccination_reports(spark, data_dir),
            read_country_lookup(spark, data_dir),
        )

    @cached_property
    def lookup(self) -> DataFrame:
        return conform_lookup(self.raw_lookup)

    @cached_property
    def staged_cases(self) -> DataFrame:
        return staging.stage_cases(self.raw_cases)

    @cached_property
    def staged_vaccinations(self) -> DataFrame:
        return staging.stage_vaccinations(self.raw_vaccinations)

    @cached_property
    def dimension(self) -> DataFrame:
        return staging.country_dimension(self.staged_cases, self.lookup)

    @cached_property
    def trends(self) -> DataFrame:
        return marts.daily_trends(self.staged_cases)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.country_summary(self.staged_cases, self.staged_vaccinations, self.dimension)

    @cached_property
    def waves(self) -> DataFrame:
        return marts.wave_onsets(self.trends)

    @cached_property
    def global_series(self) -> DataFrame:
        return views.global_trend(self.trends)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return views.country_leaderboard(self.summary)

    @cached_property
    def vacc_vs_cases(self) -> DataFrame:
        return views.vaccination_vs_cases(self.trends, self.summary)
