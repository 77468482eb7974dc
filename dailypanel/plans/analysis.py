"""Reports derived from the staged panels and the marts.

Each function takes the datasets it reads and returns a lazy DataFrame.
Country-keyed work partitions by country (at most one row per calendar day
each); date-keyed work partitions by date.  Aggregations are written so Spark
can combine them map-side before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dailypanel.functions.arithmetic import (
    as_exact,
    coverage_tier,
    fatality_rate,
    integer_mean,
    integer_ratio,
    mean_of,
    per_million,
    percent_change,
)
from dailypanel.functions.parsing import is_blank, stripped
from dailypanel.operators.ordering import top_k_per_group
from dailypanel.plans.marts import flag_onsets
from dailypanel.operators.windows import series, streaks
from dailypanel.schemas import CUMULATIVE_VACCINATION_COLUMNS

KEY = "iso_code"
DATE = "report_date"
D20_1 = DecimalType(20, 1)
AS_OF_SINCE = dt.date(2021, 1, 1)
COVERAGE_MILESTONES = {"reached_30_date": 30, "reached_60_date": 60}
TOP_PER_CONTINENT = 3
#: Calendar days by which deaths may trail cases, and pairs of days that a correlation needs.
LONGEST_LAG = 28
LEAST_PAIRS = 28


def daily_per_million_rates(trends: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per trend row: new and cumulative cases and deaths per million people."""
    pop = lookup.select(KEY, "population")
    df = trends.join(pop, KEY, "left")
    rates = {
        "new_cases_per_million": "new_cases",
        "new_deaths_per_million": "new_deaths",
        "cumulative_cases_per_million": "cumulative_cases",
        "cumulative_deaths_per_million": "cumulative_deaths",
    }
    return df.select(
        KEY,
        DATE,
        "population",
        *[per_million(src, "population", 1).cast(D20_1).alias(out) for out, src in rates.items()],
    )


def continent_daily_trend(staged_cases: DataFrame) -> DataFrame:
    """Per (continent, date): new cases, new deaths and countries reporting.

    The staged panel has one row per country and date, so a row count per
    continent and date is the distinct country count.
    """
    rows = staged_cases.where(~is_blank("continent")).select(
        stripped("continent").alias("continent"),
        DATE,
        F.coalesce("new_cases", F.lit(0)).alias("new_cases"),
        F.coalesce("new_deaths", F.lit(0)).alias("new_deaths"),
        KEY,
    )
    return rows.groupBy("continent", DATE).agg(
        F.try_sum("new_cases").alias("new_cases"),
        F.try_sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("countries_reporting"),
    )


#: Continent of each aggregate in the feed; the world sums all of them.
AGGREGATED_CONTINENTS = {
    "OWID_EUR": "Europe",
    "OWID_ASI": "Asia",
    "OWID_NAM": "North America",
    "OWID_SAM": "South America",
    "OWID_AFR": "Africa",
    "OWID_OCE": "Oceania",
}
WORLD = "OWID_WRL"


def aggregate_reconciliation(staged_aggregates: DataFrame, continent_trend: DataFrame) -> DataFrame:
    """Per aggregate and day of the feed: its own counts, the countries' sums and the gap between them."""
    code = F.lit(None).cast("string")
    for aggregate, continent in AGGREGATED_CONTINENTS.items():
        code = F.when(F.col("continent") == continent, aggregate).otherwise(code)
    own = continent_trend.withColumn(KEY, F.explode(F.array(code, F.lit(WORLD)))).where(F.col(KEY).isNotNull())
    sums = own.groupBy(KEY, DATE).agg(
        F.try_sum("new_cases").alias("summed_cases"),
        F.try_sum("new_deaths").alias("summed_deaths"),
        F.sum("countries_reporting").alias("countries_reporting"),
    )
    df = staged_aggregates.select(KEY, DATE, F.col("new_cases").alias("reported_cases"), F.col("new_deaths").alias("reported_deaths"))
    df = df.join(sums, [KEY, DATE], "left")
    none = F.col("countries_reporting").isNull()
    df = df.withColumns({c: F.when(none, F.lit(0)).otherwise(F.col(c)).cast("bigint") for c in ("summed_cases", "summed_deaths")})
    return df.select(
        KEY, DATE,
        "reported_cases", "summed_cases", F.try_subtract("reported_cases", "summed_cases").alias("cases_gap"),
        "reported_deaths", "summed_deaths", F.try_subtract("reported_deaths", "summed_deaths").alias("deaths_gap"),
        F.coalesce("countries_reporting", F.lit(0)).cast("bigint").alias("countries_reporting"),
    )


def continent_share_of_global(continent_trend: DataFrame) -> DataFrame:
    """Each continent's share of the day's new cases, in percent to 1 place."""
    day_total = F.try_sum("new_cases").over(Window.partitionBy(DATE))
    return continent_trend.select(
        "continent",
        DATE,
        "new_cases",
        integer_ratio("new_cases", day_total, 100, 1).cast(DecimalType(10, 1)).alias("share_pct"),
    )


def entity_weekly_growth(trends: DataFrame) -> DataFrame:
    """Percent change of new cases against the row seven positions earlier."""
    base = F.lag("new_cases", 7).over(series(KEY, DATE))
    df = trends.select(KEY, DATE, "new_cases").withColumn("base_new_cases", base)
    return df.withColumn(
        "growth_pct", percent_change("new_cases", "base_new_cases", 1).cast(D20_1)
    )


def weekly_entity_totals(trends: DataFrame) -> DataFrame:
    """Per country and Monday-to-Sunday week: sums, days and the week-end total."""
    df = trends.withColumn("week_start", F.trunc(DATE, "week"))
    return df.groupBy(KEY, "week_start").agg(
        F.try_sum("new_cases").alias("new_cases"),
        F.try_sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("days_reported"),
        F.max_by("cumulative_cases", DATE).alias("cumulative_cases_at_end"),
    )


def monthly_entity_totals(trends: DataFrame) -> DataFrame:
    """Per country and calendar month: new cases, new deaths and days reported."""
    df = trends.withColumn("month_start", F.trunc(DATE, "month"))
    return df.groupBy(KEY, "month_start").agg(
        F.try_sum("new_cases").alias("new_cases"),
        F.try_sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("days_reported"),
    )


def peak_day_per_country(trends: DataFrame) -> DataFrame:
    """Per country: highest new cases and rolling mean, each with its first date."""
    def first_peak(c):
        return F.min_by(DATE, F.struct(F.negative(c), F.col(DATE)))

    return trends.groupBy(KEY).agg(
        F.max("new_cases").alias("peak_new_cases"),
        first_peak(F.col("new_cases")).alias("peak_date"),
        F.max("cases_7day_avg").alias("peak_7day_avg"),
        first_peak(F.col("cases_7day_avg")).alias("peak_7day_avg_date"),
    )


def first_wave_per_country(trends: DataFrame, waves: DataFrame) -> DataFrame:
    """Per country of the trends: onset count and first and latest onset dates."""
    codes = trends.select(KEY).distinct()
    per_code = waves.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("waves"),
        F.min_by("wave_start_date", "wave_number").alias("first_wave_date"),
        F.max_by("wave_start_date", "wave_number").alias("last_wave_date"),
    )
    df = codes.join(per_code, KEY, "left")
    return df.select(
        KEY,
        F.coalesce("waves", F.lit(0)).cast("bigint").alias("waves"),
        "first_wave_date",
        "last_wave_date",
    )


def wave_onsets_by_month(waves: DataFrame) -> DataFrame:
    """Per calendar month: onsets, countries with one and the largest multiplier."""
    df = waves.withColumn("month_start", F.trunc("wave_start_date", "month"))
    return df.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("onsets"),
        F.count_distinct(KEY).alias("countries"),
        F.max("surge_multiplier").alias("max_surge_multiplier"),
    )


def top_countries_per_continent(leaderboard: DataFrame, k: int = TOP_PER_CONTINENT) -> DataFrame:
    """The ``k`` countries with most cases per continent, with per-million rate."""
    rows = leaderboard.where(~is_blank("continent"))
    order = [
        F.col("total_cases").desc_nulls_last(),
        F.col(KEY).asc_nulls_first(),
        F.col("location").asc_nulls_first(),
    ]
    ranked = top_k_per_group(rows, "continent", order, k, "rank_in_continent")
    return ranked.select(
        "continent", "rank_in_continent", KEY, "location", "total_cases", "cases_per_million"
    )


def daily_leaders(trends: DataFrame) -> DataFrame:
    """Every country ranked first on a day (ties give one row each)."""
    return trends.where(F.col("daily_rank") == 1).select(DATE, KEY, "location", "new_cases")


def global_vaccination_trend(staged_vaccinations: DataFrame) -> DataFrame:
    """Worldwide daily doses, people fully vaccinated and countries reporting.

    Aggregate entities (codes starting ``OWID_``) are left out so people are
    not counted twice.  Staged rows are unique per country and date, so row
    counts are distinct-country counts.
    """
    rows = staged_vaccinations.where(~F.col(KEY).startswith("OWID_"))
    return rows.groupBy(DATE).agg(
        F.try_sum("new_vaccinations").alias("new_vaccinations"),
        F.try_sum("people_fully_vaccinated").alias("people_fully_vaccinated"),
        F.count(F.lit(1)).alias("countries_reporting"),
        F.count("new_vaccinations").alias("countries_with_doses"),
    )


def vaccination_rolling_mean(staged_vaccinations: DataFrame) -> DataFrame:
    """7-row mean of reported new vaccinations and the daily change in fully vaccinated."""
    w = series(KEY, DATE)
    f = w.rowsBetween(-6, 0)
    mean = integer_mean(F.sum(as_exact("new_vaccinations")).over(f), F.count("new_vaccinations").over(f), 1)
    change = F.col("people_fully_vaccinated") - F.lag("people_fully_vaccinated", 1, 0).over(w)
    return staged_vaccinations.select(
        KEY,
        DATE,
        "new_vaccinations",
        mean.cast(D20_1).alias("new_vaccinations_7day_avg"),
        "people_fully_vaccinated",
        change.alias("fully_vaccinated_change"),
    )


def coverage_vs_fatality_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of peak full coverage against case fatality rate.

    Sums of products are exact decimals; only the final square root and
    division are floating point.  NULL with fewer than two countries or no
    variance on either side.
    """
    pairs = summary.where(
        F.col("pct_fully_vaccinated").isNotNull() & F.col("case_fatality_rate").isNotNull()
    ).select(KEY, F.col("pct_fully_vaccinated").alias("x"), F.col("case_fatality_rate").alias("y")).distinct()
    sums = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("n").cast(DecimalType(20, 0))
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    valid = (F.col("n") >= 2) & (vx > 0) & (vy > 0)
    return sums.select(
        F.col("n").alias("countries"),
        F.when(valid, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("pearson_r"),
    )


def country_rank_history(trends: DataFrame) -> DataFrame:
    """Per country: days ranked, best rank and its first date, days first and in top ten."""
    return trends.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("days_ranked"),
        F.min("daily_rank").alias("best_rank"),
        F.min_by(DATE, F.struct("daily_rank", DATE)).alias("best_rank_first_date"),
        F.count_if(F.col("daily_rank") == 1).alias("days_first"),
        F.count_if(F.col("daily_rank") <= 10).alias("days_top_ten"),
    )


def unmatched_lookup_codes(staged_cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes found in the staged cases or the lookup but not both."""
    feed = staged_cases.groupBy(KEY).agg(F.count(F.lit(1)).alias("staged_rows"))
    known = lookup.select(KEY).distinct().withColumn("_in_lookup", F.lit(True))
    both = feed.join(known, KEY, "full_outer")
    return both.where(F.col("staged_rows").isNull() | F.col("_in_lookup").isNull()).select(
        KEY,
        F.when(F.col("_in_lookup").isNull(), F.lit("feed_only")).otherwise(F.lit("lookup_only")).alias("side"),
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
    )


def dimension_conflicts(dimension: DataFrame, staged_cases: DataFrame) -> DataFrame:
    """Codes the dimension holds more than once, with their observed spellings."""
    dup = dimension.groupBy(KEY).agg(F.count(F.lit(1)).alias("dimension_rows")).where(
        F.col("dimension_rows") >= 2
    )
    observed = staged_cases.groupBy(KEY).agg(
        F.count_distinct(F.struct("location")).alias("observed_names"),
        F.count_distinct(F.struct("continent")).alias("observed_continents"),
    )
    return dup.join(observed, KEY, "left").select(
        KEY, "dimension_rows", "observed_names", "observed_continents"
    )


def total_consistency_check(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Reported latest totals against running totals summed from daily counts."""
    reported = summary.groupBy(KEY).agg(
        F.max("total_cases").alias("summary_total_cases"),
        F.max("total_deaths").alias("summary_total_deaths"),
    )
    summed = trends.groupBy(KEY).agg(
        F.max_by("cumulative_cases", DATE).alias("trend_cumulative_cases"),
        F.max_by("cumulative_deaths", DATE).alias("trend_cumulative_deaths"),
    )
    df = reported.join(summed, KEY, "left")
    return df.select(
        KEY,
        "summary_total_cases",
        "trend_cumulative_cases",
        (F.col("summary_total_cases") - F.col("trend_cumulative_cases")).alias("cases_gap"),
        "summary_total_deaths",
        "trend_cumulative_deaths",
        (F.col("summary_total_deaths") - F.col("trend_cumulative_deaths")).alias("deaths_gap"),
    )


def reporting_gaps(trends: DataFrame) -> DataFrame:
    """Every run of missing calendar days between consecutive reports of a country."""
    prev = F.lag(DATE, 1).over(series(KEY, DATE))
    df = trends.select(KEY, DATE).withColumn("_prev", prev)
    gap = F.datediff(DATE, "_prev")
    return df.where(gap > 1).select(
        KEY,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub(DATE, 1).alias("gap_end"),
        (gap - 1).cast("bigint").alias("missing_days"),
    )


def vaccination_downward_revisions(typed_vaccinations: DataFrame) -> DataFrame:
    """Reported cumulative values below an earlier day's greatest value.

    ``typed_vaccinations`` is the de-duplicated, typed panel before running
    maxima.  All eight prior maxima come from one window pass per country;
    only then are the columns unpivoted, so the shuffle carries each row once.
    """
    before = series(KEY, DATE).rowsBetween(Window.unboundedPreceding, -1)
    wide = typed_vaccinations.select(
        KEY,
        DATE,
        *[F.col(c).try_cast(DecimalType(20, 2)).alias(c) for c in CUMULATIVE_VACCINATION_COLUMNS],
        *[F.max(c).over(before).try_cast(DecimalType(20, 2)).alias(f"_prior_{c}") for c in CUMULATIVE_VACCINATION_COLUMNS],
    )
    pairs = ", ".join(f"'{c}', {c}, _prior_{c}" for c in CUMULATIVE_VACCINATION_COLUMNS)
    long = wide.selectExpr(
        KEY,
        DATE,
        f"stack({len(CUMULATIVE_VACCINATION_COLUMNS)}, {pairs}) as (column_name, reported_value, prior_max)",
    )
    return long.where(F.col("reported_value") < F.col("prior_max"))


def hospital_load_trends(staged_cases: DataFrame) -> DataFrame:
    """Hospital and ICU occupancy with 7-row means over rows that report either."""
    rows = staged_cases.where(F.col("hosp_patients").isNotNull() | F.col("icu_patients").isNotNull())
    f = series(KEY, DATE).rowsBetween(-6, 0)
    def mean(c):
        return integer_mean(F.sum(as_exact(c)).over(f), F.count(c).over(f), 1).cast(D20_1)

    return rows.select(
        KEY,
        DATE,
        "hosp_patients",
        "icu_patients",
        mean("hosp_patients").alias("hosp_7day_avg"),
        mean("icu_patients").alias("icu_7day_avg"),
    )


def reproduction_rate_streaks(staged_cases: DataFrame) -> DataFrame:
    """Runs of consecutive reports with a reproduction rate above 1."""
    runs = streaks(
        staged_cases.select(KEY, DATE, "reproduction_rate"),
        KEY,
        DATE,
        F.col("reproduction_rate") > 1,
        "reproduction_rate",
    )
    return runs.select(
        KEY,
        F.col("run_start").alias("streak_start"),
        F.col("run_end").alias("streak_end"),
        F.col("run_rows").alias("rows_in_streak"),
        F.col("run_max").alias("max_rate"),
    )


def rolling_fatality_rate(trends: DataFrame, rows: int = 28) -> DataFrame:
    """Case fatality rate over the latest ``rows`` reports of each country."""
    f = series(KEY, DATE).rowsBetween(-(rows - 1), 0)
    df = trends.select(
        KEY,
        DATE,
        F.try_sum("new_cases").over(f).alias("cases_28"),
        F.try_sum("new_deaths").over(f).alias("deaths_28"),
    )
    return df.withColumn(
        "rolling_cfr", integer_ratio("deaths_28", "cases_28", 100, 3).cast(DecimalType(20, 3))
    )


def coverage_milestones(staged_vaccinations: DataFrame) -> DataFrame:
    """First dates full coverage reached 30% and 60%, and the peak coverage."""
    pct = F.col("people_fully_vaccinated_per_hundred")
    return staged_vaccinations.groupBy(KEY).agg(
        *[F.min(F.when(pct >= floor, F.col(DATE))).alias(name) for name, floor in COVERAGE_MILESTONES.items()],
        F.max(pct).alias("peak_pct"),
    )


def coverage_tier_as_of_date(trends: DataFrame, staged_vaccinations: DataFrame) -> DataFrame:
    """Per trend row since 2021: coverage known on that day and its tier.

    An as-of join without a range join: trend and vaccination rows of a
    country are unioned, ordered by date (vaccination first on equal dates),
    and each trend row takes the last vaccination row seen so far.  All work
    stays inside one partition per country.
    """
    t = trends.where(F.col(DATE) >= F.lit(AS_OF_SINCE)).select(
        KEY, DATE, "cases_7day_avg", F.lit(1).alias("_side"), F.lit(None).cast("struct<v:decimal(8,2)>").alias("_vacc")
    )
    v = staged_vaccinations.select(
        KEY,
        DATE,
        F.lit(None).cast(DecimalType(12, 1)).alias("cases_7day_avg"),
        F.lit(0).alias("_side"),
        F.struct(F.col("people_fully_vaccinated_per_hundred").alias("v")).alias("_vacc"),
    )
    w = Window.partitionBy(KEY).orderBy(DATE, "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = t.unionByName(v).withColumn("_known", F.last("_vacc", ignorenulls=True).over(w))
    out = both.where(F.col("_side") == 1).select(
        KEY,
        DATE,
        "cases_7day_avg",
        F.col("_known").getField("v").alias("pct_fully_vaccinated_as_of"),
    )
    return out.withColumn("vacc_tier", coverage_tier("pct_fully_vaccinated_as_of"))


def wave_peaks(trends: DataFrame) -> DataFrame:
    """Per surge onset: the highest rolling mean before the next onset and when.

    Each trend row belongs to the latest onset at or before it (a running
    count of onset flags), so one window pass and one aggregation give every
    wave's peak without joining rows to waves.  ``days_to_peak`` counts
    calendar days from the onset to the first day at the peak.
    """
    flagged = flag_onsets(trends)
    running_onsets = F.sum(F.col("_onset").cast("int")).over(
        series(KEY, DATE).rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = flagged.withColumn("wave_number", running_onsets.cast("bigint")).where(F.col("wave_number") >= 1)
    peaks = rows.groupBy(KEY, "wave_number").agg(
        F.min(DATE).alias("wave_start_date"),
        F.max("cases_7day_avg").alias("peak_7day_avg"),
        F.min_by(DATE, F.struct(F.negative("cases_7day_avg"), F.col(DATE))).alias("peak_date"),
        F.count(F.lit(1)).alias("reports_in_wave"),
    )
    return peaks.select(
        KEY,
        "wave_number",
        "wave_start_date",
        "peak_7day_avg",
        "peak_date",
        F.datediff("peak_date", "wave_start_date").cast("bigint").alias("days_to_peak"),
        "reports_in_wave",
    )


def reporting_regularity(trends: DataFrame) -> DataFrame:
    """Per country: reported share of its calendar span and its longest silence.

    ``coverage_pct`` is 100 * days reported / calendar days from first to last
    report, to 1 place; ``longest_silence_days`` is the most consecutive missing
    days between two reports (0 without gaps).
    """
    prev = F.lag(DATE, 1).over(series(KEY, DATE))
    gaps = trends.select(KEY, DATE).withColumn("_missing", F.datediff(F.col(DATE), prev) - 1)
    per_code = gaps.groupBy(KEY).agg(
        F.min(DATE).alias("first_report"),
        F.max(DATE).alias("last_report"),
        F.count(F.lit(1)).alias("days_reported"),
        F.coalesce(F.max("_missing"), F.lit(0)).cast("bigint").alias("longest_silence_days"),
    )
    span = (F.datediff("last_report", "first_report") + 1).cast("bigint")
    return per_code.select(
        KEY,
        "first_report",
        "last_report",
        "days_reported",
        span.alias("calendar_days"),
        integer_ratio("days_reported", span, 100, 1).cast(DecimalType(10, 1)).alias("coverage_pct"),
        "longest_silence_days",
    )


def continent_rolling_fatality(continent_trend: DataFrame, rows: int = 28) -> DataFrame:
    """Per continent and date: case fatality rate over its latest ``rows`` report dates."""
    f = series("continent", DATE).rowsBetween(-(rows - 1), 0)
    df = continent_trend.select(
        "continent",
        DATE,
        F.try_sum("new_cases").over(f).alias("cases_28"),
        F.try_sum("new_deaths").over(f).alias("deaths_28"),
    )
    return df.withColumn(
        "rolling_cfr", integer_ratio("deaths_28", "cases_28", 100, 3).cast(DecimalType(20, 3))
    )


def wave_ends(trends: DataFrame) -> DataFrame:
    """Per surge onset: when the rolling mean fell back to the onset's baseline.

    A wave runs from its onset to the next onset of the country.  Its end is
    the first report after the wave's peak whose rolling mean is at or below
    the baseline that triggered the onset; NULL when the wave never falls back
    before the next onset or the end of the series.  Rows of a country are
    bucketed by a running count of onsets, so everything stays inside the
    country's partition apart from one join of per-wave figures back to rows.
    """
    flagged = flag_onsets(trends)
    running_onsets = F.sum(F.col("_onset").cast("int")).over(
        series(KEY, DATE).rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = flagged.withColumn("wave_number", running_onsets.cast("bigint")).where(F.col("wave_number") >= 1)
    waves = rows.groupBy(KEY, "wave_number").agg(
        F.min(DATE).alias("wave_start_date"),
        F.min_by("baseline_avg", DATE).alias("onset_baseline"),
        F.min_by(DATE, F.struct(F.negative("cases_7day_avg"), F.col(DATE))).alias("peak_date"),
    )
    after_peak = rows.join(waves, [KEY, "wave_number"]).where(
        (F.col(DATE) > F.col("peak_date")) & (F.col("cases_7day_avg") <= F.col("onset_baseline"))
    )
    ends = after_peak.groupBy(KEY, "wave_number").agg(F.min(DATE).alias("wave_end_date"))
    out = waves.join(ends, [KEY, "wave_number"], "left")
    return out.select(
        KEY,
        "wave_number",
        "wave_start_date",
        "peak_date",
        "wave_end_date",
        F.datediff("wave_end_date", "wave_start_date").cast("bigint").alias("duration_days"),
    )


# Full-coverage thresholds (percent) whose first crossing dates measure pace.
PACE_THRESHOLDS = {"reached_10_date": 10, "reached_30_date": 30, "reached_60_date": 60}


def vaccination_pace(staged_vaccinations: DataFrame) -> DataFrame:
    """Per country: first dates at 10%, 30% and 60% full coverage and days between."""
    pct = F.col("people_fully_vaccinated_per_hundred")
    firsts = staged_vaccinations.groupBy(KEY).agg(
        *[F.min(F.when(pct >= floor, F.col(DATE))).alias(name) for name, floor in PACE_THRESHOLDS.items()]
    )
    return firsts.select(
        KEY,
        *PACE_THRESHOLDS,
        F.datediff("reached_30_date", "reached_10_date").cast("bigint").alias("days_10_to_30"),
        F.datediff("reached_60_date", "reached_30_date").cast("bigint").alias("days_30_to_60"),
    )


def excess_growth_alerts(trends: DataFrame, staged_cases: DataFrame, threshold_pct: int = 100) -> DataFrame:
    """Reports whose rolling mean grew past a threshold within seven reports while cases reproduce.

    Growth compares ``cases_7day_avg`` with the same country's value seven rows
    earlier and must exceed ``threshold_pct``, exactly and before rounding; the
    reproduction rate of that day must exceed 1.
    """
    base = F.lag("cases_7day_avg", 7).over(series(KEY, DATE))
    grown = (F.col("cases_7day_avg") - F.col("base_7day_avg")) * 100 > F.col("base_7day_avg") * threshold_pct
    tenths = [(F.col(c) * 10).cast("bigint") for c in ("cases_7day_avg", "base_7day_avg")]
    alerts = trends.withColumn("base_7day_avg", base).where((F.col("base_7day_avg") > 0) & grown)
    rates = staged_cases.where("reproduction_rate > 1").select(
        KEY, DATE, F.col("reproduction_rate").cast(DecimalType(6, 2)).alias("reproduction_rate")
    )
    return alerts.join(rates, [KEY, DATE]).select(
        KEY, "location", DATE, "new_cases", "cases_7day_avg", "base_7day_avg",
        percent_change(*tenths, 1).cast(DecimalType(20, 1)).alias("growth_pct"), "reproduction_rate",
    )


def surges_by_vaccination_coverage(trends: DataFrame, waves: DataFrame, staged_vaccinations: DataFrame) -> DataFrame:
    """Per coverage tier that countries had on the day, since 2021: surge onsets, their size and case fatality.

    A country counts in each tier it passed through.
    """
    tiers = coverage_tier_as_of_date(trends, staged_vaccinations).select(KEY, DATE, "vacc_tier")
    onsets = waves.select(KEY, F.col("wave_start_date").alias(DATE), "surge_multiplier", F.lit(1).alias("_onset"))
    rows = trends.select(KEY, DATE, "new_cases", "new_deaths").join(tiers, [KEY, DATE]).join(onsets, [KEY, DATE], "left")
    sums = rows.groupBy("vacc_tier").agg(
        F.count_distinct(KEY).alias("countries"),
        F.count(F.lit(1)).alias("reports"),
        F.count("_onset").alias("onsets"),
        F.sum("surge_multiplier").alias("_size"),
        F.count("surge_multiplier").alias("_sized"),
        F.try_sum("new_cases").alias("_cases"),
        F.try_sum("new_deaths").alias("_deaths"),
    )
    return sums.select(
        "vacc_tier",
        "countries",
        "reports",
        "onsets",
        integer_ratio("onsets", "reports", 1000, 1).cast(D20_1).alias("onsets_per_1000_reports"),
        mean_of("_size", "_sized", 1).cast(D20_1).alias("avg_surge_multiplier"),
        fatality_rate("_deaths", "_cases", 3).cast(DecimalType(20, 3)).alias("fatality_rate"),
    )


def _lag_correlations(trends: DataFrame) -> DataFrame:
    """(iso_code, lag_days, correlation) of daily cases with the deaths so many calendar days later.

    Each day gathers the cases of the 28 days before it in its country's window,
    and sums of products over all days give the correlations.  The sums are of
    whole tenths and exact, so equal inputs give equal results.
    """
    day = F.datediff(DATE, F.lit(dt.date(1970, 1, 1)))
    tenths = lambda c: (F.col(c) * 10).cast(DecimalType(14, 0))
    rows = trends.select(KEY, day.alias("day"), tenths("cases_7day_avg").alias("x"), tenths("deaths_7day_avg").alias("y"))
    before = Window.partitionBy(KEY).orderBy("day").rangeBetween(-LONGEST_LAG, 0)
    earlier = F.collect_list(F.struct("day", "x")).over(before)
    pairs = rows.withColumn("earlier", earlier).select(KEY, "y", "day", F.explode("earlier").alias("e"))
    pairs = pairs.select(KEY, (F.col("day") - F.col("e.day")).cast("bigint").alias("lag_days"), F.col("e.x").alias("x"), "y")
    pairs = pairs.where("x is not null and y is not null")
    whole = DecimalType(38, 0)
    products = {"x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "yy": F.col("y") * F.col("y"), "xy": F.col("x") * F.col("y")}
    sums = pairs.groupBy(KEY, "lag_days").agg(F.count("*").cast(whole).alias("n"), *[F.sum(v.cast(whole)).alias(k) for k, v in products.items()])
    spread = lambda a, b: (F.col("n") * F.col(a + b) - F.col(a) * F.col(b)).cast("double")
    usable = sums.where(F.col("n") >= LEAST_PAIRS).select(KEY, "lag_days", spread("x", "x").alias("vx"), spread("y", "y").alias("vy"), spread("x", "y").alias("vxy"))
    return usable.where("vx > 0 AND vy > 0").select(KEY, "lag_days", (F.col("vxy") / F.sqrt("vx") / F.sqrt("vy")).alias("correlation"))


def lag_adjusted_fatality_rate(trends: DataFrame) -> DataFrame:
    """Per country: the days by which deaths trail cases, and deaths in percent of the cases known so many days before.

    The lag is the one whose correlation, to 4 places, is highest, the shortest
    on ties.  Without a lag of at least 28 pairs that vary, only the deaths are known.
    """
    best = _lag_correlations(trends).groupBy(KEY).agg(
        F.max(F.struct(F.round("correlation", 4).alias("r"), F.negative("lag_days").alias("short"), "correlation")).alias("best")
    )
    best = best.select(KEY, F.negative("best.short").alias("lag_days"), "best.correlation")
    # A country has at most one row a day, so its running totals fit in an array.
    totals = trends.groupBy(KEY).agg(
        F.max_by("cumulative_deaths", DATE).alias("cumulative_deaths"),
        F.max(DATE).alias("last"),
        F.collect_list(F.struct(DATE, "cumulative_cases")).alias("days"),
    )
    df = totals.join(best, KEY, "left")
    early = F.filter("days", lambda d: d[DATE] <= F.date_sub("last", F.col("lag_days").cast("int")))
    df = df.withColumn("cases_at_lag", F.when(F.col("lag_days").isNotNull(), F.array_max(early)["cumulative_cases"]))
    rate = fatality_rate("cumulative_deaths", "cases_at_lag", 3).cast(DecimalType(20, 3))
    return df.select(KEY, "lag_days", "correlation", "cumulative_deaths", "cases_at_lag", rate.alias("adjusted_fatality_rate"))
