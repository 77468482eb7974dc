"""Runnable jobs: one function per dataset or report, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed Parquet tables ``case_reports``,
``vaccination_reports``, ``country_lookup`` and ``feed_lines``.  Every job
reads whole tables and returns a DataFrame.  Most are lazy; the jobs that
store tables (the build, the range read, the incremental upserts) do their
writes before returning and hand back what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.plans import analysis, build, detection, feed_reports, forecast, history, incremental, leads, marts, staging, summaries, views
from dailypanel.plans.panel import Panel
from dailypanel.schemas import CASE_FEED_FIELDS, VACCINATION_FEED_FIELDS
from dailypanel.sources.feed_csv import audit_feed_files, land_feed_lines
from dailypanel.sources.storage import Draft, fresh_folder, replace_table, write_and_reread
from dailypanel.sources.tables import (
    conform_lookup,
    read_case_reports,
    read_country_lookup,
    read_feed_lines,
    read_vaccination_reports,
)

def _panel(spark: SparkSession, data_dir: str) -> Panel:
    """The dataset graph over the landed tables of ``data_dir``."""
    return Panel.from_folder(spark, data_dir)


# Landing and staging ---------------------------------------------------------


def _stored(df: DataFrame, out: str | None, name: str) -> DataFrame:
    """``df`` stored as the table ``name`` below ``out``, by default in a fresh folder, and read back."""
    path = f"{out.rstrip('/')}/{name}" if out else fresh_folder(df.sparkSession, name)
    return df.sparkSession.read.schema(df.schema).parquet(replace_table(df, path))


def land_case_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Case delivery lines landed as 21 positional text fields plus load time; replaces the landed table below ``out``."""
    return _stored(land_feed_lines(read_feed_lines(spark, data_dir), "cases", CASE_FEED_FIELDS), out, "landed_cases")


def land_vaccination_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vaccination delivery lines landed as 14 positional text fields plus load time; replaces the landed table below ``out``."""
    landed = land_feed_lines(read_feed_lines(spark, data_dir), "vaccinations", VACCINATION_FEED_FIELDS)
    return _stored(landed, out, "landed_vaccinations")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: header shape, data lines, short and long lines."""
    layouts = {"cases": CASE_FEED_FIELDS, "vaccinations": VACCINATION_FEED_FIELDS}
    return audit_feed_files(read_feed_lines(spark, data_dir), layouts)


def conform_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup fitted to the typed dimension with normalised codes."""
    return conform_lookup(read_country_lookup(spark, data_dir))


def stage_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, de-duplicated case panel."""
    return _panel(spark, data_dir).staged_cases


def stage_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean vaccination panel with non-decreasing cumulative columns."""
    return _panel(spark, data_dir).staged_vaccinations


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed country spellings with the lookup's attributes preferred."""
    return _panel(spark, data_dir).dimension


def quarantine_case_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed case rows that staging does not keep, with the reason; stored below ``out`` with the staged table."""
    staged, quarantined = staging.split_cases(read_case_reports(spark, data_dir))
    _stored(staged, out, "staged_cases")
    return _stored(quarantined, out, "quarantined_cases")


def quarantine_vaccination_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed vaccination rows that staging does not keep, with the reason; stored below ``out`` with the staged table."""
    staged, quarantined = staging.split_vaccinations(read_vaccination_reports(spark, data_dir))
    _stored(staged, out, "staged_vaccinations")
    return _stored(quarantined, out, "quarantined_vaccinations")


def as_of_load_snapshot(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """The staged case panel as known at load time ``at``, by default the time when half of the feed had landed."""
    raw = read_case_reports(spark, data_dir)
    return staging.stage_cases(staging.as_of_load(raw, at or history.half_loaded_time(raw)))


def staged_case_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every state that each country and day of the case panel had, with its validity period; stored below ``out``."""
    return _stored(history.staged_case_history(read_case_reports(spark, data_dir)), out, "staged_case_history")


def changes_since_snapshot(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """What deliveries after ``at`` changed in the case panel; by default since half of the feed had landed."""
    raw = read_case_reports(spark, data_dir)
    return history.changes_since(raw, at or history.half_loaded_time(raw))


def reporting_completeness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: the share of days' final case counts that was known 0 to 28 days later."""
    return history.completeness_by_delay(read_case_reports(spark, data_dir))


def nowcast_recent_cases(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Where the counts of the four weeks up to ``day`` will settle; by default up to when half of the feed had landed."""
    raw = read_case_reports(spark, data_dir)
    return forecast.nowcast(raw, day or history.half_loaded_day(raw))


# Feed profiles and audits ----------------------------------------------------


def profile_raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, distinct normalised codes and the parseable date range of the case feed."""
    return feed_reports.profile_raw(read_case_reports(spark, data_dir))


def profile_raw_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, distinct normalised codes and the parseable date range of the vaccination feed."""
    return feed_reports.profile_raw(read_vaccination_reports(spark, data_dir))


def approx_profile_raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-feed profile with a HyperLogLog estimate of distinct codes, for very large loads."""
    return feed_reports.approx_profile_raw(read_case_reports(spark, data_dir))


def approx_distinct_codes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: rows received and an estimate of how many countries delivered."""
    return feed_reports.approx_distinct_codes_per_day(read_case_reports(spark, data_dir))


def late_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: rows received, days covered, restated days and the longest delivery delay."""
    return feed_reports.late_revision_audit(read_case_reports(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country-day delivered more than once, with exact repeats and value conflicts."""
    return feed_reports.duplicate_delivery_report(read_case_reports(spark, data_dir), CASE_FEED_FIELDS)


def late_rows_by_delivery_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month: rows loaded and rows about days more than a week old."""
    return feed_reports.late_rows_by_delivery_month(read_case_reports(spark, data_dir))


def delivery_footprint(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per month, quarter and year of delivery: rows, and estimates of distinct country-days and countries.

    They come from small summaries of each delivery day, stored below ``out``.
    """
    path = f"{out or fresh_folder(spark, 'footprint')}/delivery_days"
    feed_reports.add_delivery_days(read_case_reports(spark, data_dir), path)
    return feed_reports.delivery_footprint(feed_reports.read_delivery_days(spark, path))


# Marts and views -------------------------------------------------------------


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: rolling means, running totals, daily rank and change."""
    return _panel(spark, data_dir).trends


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and dimension row: span, peaks, totals, fatality rate, coverage."""
    return _panel(spark, data_dir).summary


def wave_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered surge onsets per country."""
    return _panel(spark, data_dir).waves


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily series with week-over-week growth."""
    return _panel(spark, data_dir).global_series


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summarised country with per-million rates and four rankings."""
    return _panel(spark, data_dir).leaderboard


def vaccination_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trajectory of sizeable countries since 2021 with their coverage tier."""
    return _panel(spark, data_dir).vacc_vs_cases


def top_ten_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most cases, ties broken by code and name."""
    return views.top_ten_countries(_panel(spark, data_dir).leaderboard)


def recent_global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen most recent days of the worldwide series."""
    return views.recent_global_trend(_panel(spark, data_dir).global_series)


def coverage_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coverage tier on the latest day: countries and mean cases, fatality and coverage."""
    return views.coverage_tier_summary(_panel(spark, data_dir).vacc_vs_cases)


# Profiles, headline figures and checks ---------------------------------------


def profile_staged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, countries, date range and missing new-case figures of the staged cases."""
    return summaries.profile_staged_cases(_panel(spark, data_dir).staged_cases)


def profile_staged_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, countries and date range of the staged vaccinations."""
    return summaries.profile_staged_vaccinations(_panel(spark, data_dir).staged_vaccinations)


def profile_trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, countries and date range of the daily trends."""
    return summaries.profile_trends(_panel(spark, data_dir).trends)


def summary_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries summarised with mean fatality rate and mean full coverage."""
    return summaries.summary_averages(_panel(spark, data_dir).summary)


def wave_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many surge onsets were found, where, and the largest multiplier."""
    return summaries.wave_statistics(_panel(spark, data_dir).waves)


def check_trend_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the trends' key, required columns, widths and decimal ranges."""
    return summaries.check_trends(marts.trend_rows(_panel(spark, data_dir).staged_cases))


def check_summary_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the summary's key, widths and decimal ranges."""
    p = _panel(spark, data_dir)
    return summaries.check_summary(marts.summary_rows(p.staged_cases, p.staged_vaccinations, p.dimension))


def check_wave_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the wave onsets' key, required columns, widths and ranges."""
    return summaries.check_waves(marts.wave_rows(_panel(spark, data_dir).trends))


def check_lookup_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the conformed lookup's key, required columns and widths."""
    return summaries.check_lookup(_panel(spark, data_dir).lookup)


# Analyses --------------------------------------------------------------------


def daily_per_million_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trend row: new and cumulative cases and deaths per million people."""
    p = _panel(spark, data_dir)
    return analysis.daily_per_million_rates(p.trends, p.lookup)


def continent_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent and day: new cases, new deaths and countries reporting."""
    return analysis.continent_daily_trend(_panel(spark, data_dir).staged_cases)


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """World and continent totals that the feed delivers itself, against the sums of the staged countries."""
    raw = read_case_reports(spark, data_dir)
    return analysis.aggregate_reconciliation(staging.stage_aggregates(raw), analysis.continent_daily_trend(staging.stage_cases(raw)))


def continent_share_of_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent's percentage of the world's new cases, day by day."""
    trend = analysis.continent_daily_trend(_panel(spark, data_dir).staged_cases)
    return analysis.continent_share_of_global(trend)


def entity_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: percent change of new cases against seven reports earlier."""
    return analysis.entity_weekly_growth(_panel(spark, data_dir).trends)


def weekly_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and Monday-to-Sunday week: sums, days and the week-end running total."""
    return analysis.weekly_entity_totals(_panel(spark, data_dir).trends)


def monthly_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month: new cases, new deaths and days reported."""
    return analysis.monthly_entity_totals(_panel(spark, data_dir).trends)


def peak_day_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: highest daily cases and rolling mean with their first dates."""
    return analysis.peak_day_per_country(_panel(spark, data_dir).trends)


def first_wave_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: onset count and first and latest onset dates."""
    p = _panel(spark, data_dir)
    return analysis.first_wave_per_country(p.trends, p.waves)


def wave_onsets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: onsets, countries with one and the largest multiplier."""
    return analysis.wave_onsets_by_month(_panel(spark, data_dir).waves)


def top_countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with most cases in each continent."""
    return analysis.top_countries_per_continent(_panel(spark, data_dir).leaderboard)


def daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the country or countries with the most new cases."""
    return analysis.daily_leaders(_panel(spark, data_dir).trends)


def global_vaccination_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily doses, people fully vaccinated and countries reporting."""
    return analysis.global_vaccination_trend(_panel(spark, data_dir).staged_vaccinations)


def vaccination_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: 7-report mean of doses and change in fully vaccinated."""
    return analysis.vaccination_rolling_mean(_panel(spark, data_dir).staged_vaccinations)


def coverage_vs_fatality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of peak full coverage against case fatality rate."""
    return analysis.coverage_vs_fatality_correlation(_panel(spark, data_dir).summary)


def approx_daily_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median and 90th percentile of new cases across countries."""
    return feed_reports.approx_daily_case_quantiles(_panel(spark, data_dir).trends)


def country_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: best daily rank and days ranked first and in the top ten."""
    return analysis.country_rank_history(_panel(spark, data_dir).trends)


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes present in the staged cases or the lookup but not both."""
    p = _panel(spark, data_dir)
    return analysis.unmatched_lookup_codes(p.staged_cases, p.lookup)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held more than once in the dimension, with their observed spellings."""
    p = _panel(spark, data_dir)
    return analysis.dimension_conflicts(p.dimension, p.staged_cases)


def total_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported latest totals against running totals summed from daily counts."""
    p = _panel(spark, data_dir)
    return analysis.total_consistency_check(p.summary, p.trends)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing calendar days between consecutive reports of a country."""
    return analysis.reporting_gaps(_panel(spark, data_dir).trends)


def vaccination_downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative vaccination values reported below an earlier day's value."""
    raw = read_vaccination_reports(spark, data_dir)
    winners = staging.winning_deliveries(raw, VACCINATION_FEED_FIELDS, None)
    return analysis.vaccination_downward_revisions(staging.type_vaccination_rows(winners))


def hospital_load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital and ICU occupancy with 7-report means."""
    return analysis.hospital_load_trends(_panel(spark, data_dir).staged_cases)


def reproduction_rate_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive reports with a reproduction rate above 1."""
    return analysis.reproduction_rate_streaks(_panel(spark, data_dir).staged_cases)


def excess_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose rolling mean doubled within seven reports while the reproduction rate is above 1."""
    panel = _panel(spark, data_dir)
    return analysis.excess_growth_alerts(panel.trends, panel.staged_cases)


def rolling_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: case fatality rate over the latest 28 reports."""
    return analysis.rolling_fatality_rate(_panel(spark, data_dir).trends)


def lag_adjusted_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: days by which deaths trail cases, and the fatality rate against the cases of that time."""
    return analysis.lag_adjusted_fatality_rate(_panel(spark, data_dir).trends)


def surges_by_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coverage tier since 2021: surge onsets, their size and case fatality."""
    p = _panel(spark, data_dir)
    return analysis.surges_by_vaccination_coverage(p.trends, p.waves, p.staged_vaccinations)


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's new cases for the next 14 days, and the same forecast made at earlier dates."""
    return forecast.case_forecast(_panel(spark, data_dir).trends)


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: first dates at 30% and 60% full coverage, and the peak."""
    return analysis.coverage_milestones(_panel(spark, data_dir).staged_vaccinations)


def coverage_tier_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day since 2021: the coverage tier known on that day."""
    p = _panel(spark, data_dir)
    return analysis.coverage_tier_as_of_date(p.trends, p.staged_vaccinations)


def wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surge onset: peak rolling mean before the next onset and days to reach it."""
    return analysis.wave_peaks(_panel(spark, data_dir).trends)


def reporting_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: share of calendar days reported and the longest silence."""
    return analysis.reporting_regularity(_panel(spark, data_dir).trends)


def continent_rolling_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent and date: case fatality rate over its latest 28 report dates."""
    trend = analysis.continent_daily_trend(_panel(spark, data_dir).staged_cases)
    return analysis.continent_rolling_fatality(trend)


def wave_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surge onset: the first report after its peak back at the onset baseline."""
    return analysis.wave_ends(_panel(spark, data_dir).trends)


def vaccination_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: first dates at 10%, 30% and 60% full coverage and days between."""
    return analysis.vaccination_pace(_panel(spark, data_dir).staged_vaccinations)


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and month of first delivery: days first delivered, mean and longest delay."""
    return feed_reports.delivery_freshness(read_case_reports(spark, data_dir))


def leading_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: the country whose case curve ran ahead of it most closely, and by how many days."""
    return leads.leading_countries(_panel(spark, data_dir).trends)


def surge_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surge onset ever shown: the load that first showed it, its delay, and whether it still stands."""
    panel = _panel(spark, data_dir)
    return detection.surge_detection_delay(panel.raw_cases, panel.waves)


# Build, publish and stored reads ---------------------------------------------

def build_all_datasets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build, check, store and publish all nine datasets; report rows and stores.

    ``out`` is the folder of the stored marts; by default a fresh folder under
    the session's checkpoint folder.
    """
    out = out or fresh_folder(spark, "build")
    built = build.build(
        read_case_reports(spark, data_dir),
        read_vaccination_reports(spark, data_dir),
        read_country_lookup(spark, data_dir),
        out,
    )
    return build.build_report(built)


def rerun_build_after_stop(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stop a build after its first stored mart, then run it again to the end.

    The second run replaces every mart atomically, so the stored marts end as
    one uninterrupted run leaves them; the report is the completed run's.
    """
    out = out or fresh_folder(spark, "build")
    raw = (
        read_case_reports(spark, data_dir),
        read_vaccination_reports(spark, data_dir),
        read_country_lookup(spark, data_dir),
    )
    try:
        build.build(*raw, out, stop_after="daily_trends")
    except build.BuildStopped:
        pass
    return build.build_report(build.build(*raw, out))


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine datasets as SQL views; report each view's row count."""
    return build.publish_sql_views(_panel(spark, data_dir))


def refresh_from_deliveries(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land both feeds from raw delivery lines, then build, store and publish everything from the landed tables."""
    out = out or fresh_folder(spark, "refresh")
    return build.refresh_from_deliveries(read_feed_lines(spark, data_dir), read_country_lookup(spark, data_dir), out)


def withdraw_delivery_day(spark: SparkSession, data_dir: str, out: str | None = None, day=None) -> DataFrame:
    """Takes back the case rows that landed on one UTC date and rebuilds what is stored below ``out`` without them.

    Returns every country and day whose staged row changes.  By default, the
    date on which most rows landed.
    """
    raw = read_case_reports(spark, data_dir)
    day = day or history.busiest_load_day(raw)
    out = out or fresh_folder(spark, "withdrawn")
    build.withdraw_load_day(raw, out, day)
    build_all_datasets(spark, data_dir, out)
    return history.changes_without_load_day(raw, day)


def reopen_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build everything in one session, then count the published rows in a new one that only opens what was stored."""
    out = fresh_folder(spark, "build")
    build_all_datasets(spark, data_dir, out)
    later = spark.newSession()
    counts = build.view_row_counts(later, build.open_published(later, out))
    return spark.createDataFrame(counts.collect(), counts.schema)


def _stored_trends(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The trends mart, stored as the build does, and the folder below which it is."""
    out = fresh_folder(spark, "trends")
    staged = write_and_reread(_panel(spark, data_dir).staged_cases, "staged-cases")
    with Draft(spark, build.mart_path(out, "daily_trends")) as draft:
        build.write_trends(marts.daily_trends(staged), draft.folder, staged)
        draft.publish(build.mart_path(out, "daily_trends"))
    return build.read_trends(spark, out), out


def trend_range_read(spark: SparkSession, data_dir: str, code: str | None = None, start=None, end=None) -> DataFrame:
    """One country's date range from the stored trends mart, opening only the files that can hold it.

    By default, the middle half of the reports of the country with most reports.
    """
    trends, out = _stored_trends(spark, data_dir)
    if code is None or start is None or end is None:
        chosen = trends if code is None else trends.where(F.col("iso_code") == code.strip().upper())
        dates = chosen.groupBy("iso_code").agg(F.array_sort(F.collect_list("report_date")).alias("dates"))
        top = dates.orderBy(F.size("dates").desc(), "iso_code").first()
        if top is None:
            return trends.limit(0)
        place = lambda quarters: top["dates"][-(-quarters * len(top["dates"]) // 4) - 1]
        code, start, end = top["iso_code"], start or place(1), end or place(3)
    return build.read_trends(spark, out, code, start, end)


def trend_date_read(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """All countries' trends of a date range from the stored mart, opening only the files that can hold it.

    By default, the middle one of the reported dates.
    """
    trends, out = _stored_trends(spark, data_dir)
    if start is None or end is None:
        dates = [r[0] for r in trends.select("report_date").distinct().orderBy("report_date").collect()]
        if not dates:
            return trends.limit(0)
        middle = dates[-(-len(dates) // 2) - 1]
        start, end = start or middle, end or middle
    return build.read_trends(spark, out, start=start, end=end)


# Incremental maintenance -----------------------------------------------------


def incremental_trend_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Stored trends built from deliveries before the median load time, then upserted.

    The remaining deliveries arrive as ``batches`` batches in load-time order;
    the result equals the trends of a full rebuild.
    """
    root = fresh_folder(spark, "incremental-trends")
    return incremental.incremental_trends(spark, read_case_reports(spark, data_dir), root, batches)


def incremental_summary_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Stored country summary built before the median case load time, then upserted."""
    root = fresh_folder(spark, "incremental-summary")
    return incremental.incremental_summary(
        spark,
        read_case_reports(spark, data_dir),
        read_vaccination_reports(spark, data_dir),
        conform_lookup(read_country_lookup(spark, data_dir)),
        root,
        batches,
    )
