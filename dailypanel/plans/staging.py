"""Staging: landed text feeds to one typed row per country and day.

Order of the rules matters and is fixed:

1. normalise the code (trim, upper-case) and parse the date text;
2. set aside rows with a blank code or date, aggregate codes (cases only) and
   dates that do not parse;
3. keep one delivery per (code, date): the latest ``loaded_at``, ties going to
   the row greater in its raw fields compared in feed order;
4. type the kept row (numbers that do not parse become NULL);
5. cases only: drop the kept row if it reports negative new cases or deaths.
   An older, valid delivery does not come back.

Step 3 is an aggregation with map-side partial reduction, so a country that
re-sends its history thousands of times costs one row per key and task in
the shuffle, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypanel.functions.parsing import (
    is_blank,
    normalise_code,
    parse_date,
    parse_decimal,
    parse_integer,
)
from dailypanel.operators.cleaning import (
    drop_negative_rows,
    latest_per_key,
    running_max,
)
from dailypanel.schemas import (
    AGGREGATE_CODES,
    CASE_FEED_FIELDS,
    CUMULATIVE_VACCINATION_COLUMNS,
    LOAD_TIME,
    STAGED_CASE_COLUMNS,
    STAGED_VACCINATION_COLUMNS,
    VACCINATION_FEED_FIELDS,
)
from dailypanel.sources.storage import write_and_reread

CODE = "_code"
DATE = "_date"
REASON = "reason"
ROW = "_row"

BLANK_KEY = "blank_key"
AGGREGATE = "aggregate"
BAD_DATE = "bad_date"
SUPERSEDED = "superseded"
NEGATIVE = "negative"

_NEGATIVE_CHECKED = ["new_cases", "new_deaths"]


def classify_rows(raw: DataFrame, exclude: list[str] | None) -> DataFrame:
    """Add the normalised code, parsed date and the row-local rejection reason.

    The reason is NULL for rows that may compete for their (code, date).
    """
    code = normalise_code("iso_code")
    date = parse_date(F.col("report_date"))
    reason = F.when(is_blank("iso_code") | is_blank("report_date"), F.lit(BLANK_KEY))
    if exclude:
        reason = reason.when(code.isin(list(exclude)), F.lit(AGGREGATE))
    reason = reason.when(date.isNull(), F.lit(BAD_DATE))
    return raw.withColumns({CODE: code, DATE: date, REASON: reason})


def _typed(columns, code: Column, date: Column, raw: Callable[[str], Column] = F.col) -> list[Column]:
    """Typed columns from the raw fields that ``raw`` gives."""
    out = []
    for name, kind, precision in columns:
        if name == "iso_code":
            value = code
        elif name == "report_date":
            value = date
        elif kind == "integer":
            value = parse_integer(raw(name))
        elif kind == "decimal":
            value = parse_decimal(raw(name), precision, 2)
        else:
            value = raw(name)
        out.append(value.alias(name))
    return out


def competing_rows(raw: DataFrame, exclude: list[str] | None) -> DataFrame:
    """Landed rows with a usable code and date, which compete for their country and day."""
    return classify_rows(raw, exclude).where(F.col(REASON).isNull() & F.col(CODE).isNotNull() & F.col(DATE).isNotNull())


def winning_deliveries(raw: DataFrame, fields: list[str], exclude: list[str] | None) -> DataFrame:
    """One raw row per (code, date): latest load, then greatest raw fields.

    Returns ``_code``, ``_date``, ``loaded_at`` and the raw fields.
    """
    return latest_per_key(competing_rows(raw, exclude), [CODE, DATE], [LOAD_TIME, *fields])


def type_case_rows(winners: DataFrame) -> DataFrame:
    """Typed case columns of winning deliveries, negative days still present."""
    return winners.select(*_typed(STAGED_CASE_COLUMNS, F.col(CODE), F.col(DATE)))


def stage_cases(raw: DataFrame) -> DataFrame:
    """Clean, typed, de-duplicated case panel: one row per (iso_code, report_date)."""
    winners = winning_deliveries(raw, CASE_FEED_FIELDS, AGGREGATE_CODES)
    return drop_negative_rows(type_case_rows(winners), _NEGATIVE_CHECKED)


def stage_aggregates(raw: DataFrame) -> DataFrame:
    """The pre-aggregated entities that :func:`stage_cases` leaves out, staged under its other rules."""
    winners = winning_deliveries(raw, CASE_FEED_FIELDS, None).where(F.col(CODE).isin(AGGREGATE_CODES))
    return drop_negative_rows(type_case_rows(winners), _NEGATIVE_CHECKED)


def staged_case(winner: Column) -> Column:
    """The staged row, without its key, of a struct with a winning delivery's raw fields.

    NULL without a winner or if staging drops it as negative.
    """
    columns = [c for c in STAGED_CASE_COLUMNS if c[0] not in ("iso_code", "report_date")]
    row = F.struct(*_typed(columns, F.lit(None), F.lit(None), winner.getField))
    return F.when(winner.isNotNull() & ~case_is_negative(winner.getField), row)


def type_vaccination_rows(winners: DataFrame) -> DataFrame:
    """Typed vaccination columns of winning deliveries, before running maxima."""
    return winners.select(*_typed(STAGED_VACCINATION_COLUMNS, F.col(CODE), F.col(DATE)))


def stage_vaccinations(raw: DataFrame) -> DataFrame:
    """Clean vaccination panel whose cumulative columns never decrease.

    No code is excluded and negative values are kept.  Each cumulative column
    becomes its running maximum per code in date order; ``new_vaccinations``
    is left as delivered.
    """
    winners = winning_deliveries(raw, VACCINATION_FEED_FIELDS, None)
    typed = type_vaccination_rows(winners)
    return running_max(typed, "iso_code", "report_date", CUMULATIVE_VACCINATION_COLUMNS)


def split_feed(
    raw: DataFrame,
    fields: list[str],
    exclude: list[str] | None,
    negative_of=None,
) -> tuple[DataFrame, DataFrame]:
    """The winning deliveries, and every landed row staging does not keep, with the first reason that applies.

    Reasons: ``blank_key``, ``aggregate``, ``bad_date``, ``superseded`` and,
    when ``negative_of`` (a function of a typed-value accessor) is given,
    ``negative`` for a winning row that staging drops.  Identical copies of a
    winner all appear except the one staging keeps, so quarantined plus staged
    rows equal the landed rows.

    The classified feed is written once with a number for each row, which also
    decides between identical copies.  Winners are then taken out by that
    number: it is unique, so a key with very many rows is no hot join key, and
    rejected rows pass through no join at all.
    """
    landed = [*fields, LOAD_TIME]
    numbered = classify_rows(raw, exclude).withColumn(ROW, F.monotonically_increasing_id())
    rows = write_and_reread(numbered.select(CODE, DATE, REASON, ROW, *landed), "classified-rows")
    competing = rows.where(F.col(REASON).isNull())
    winners = write_and_reread(latest_per_key(competing, [CODE, DATE], [LOAD_TIME, *fields, ROW]), "winning-rows")
    superseded = competing.join(winners.select(ROW), ROW, "left_anti")
    out = rows.where(F.col(REASON).isNotNull()).select(*landed, REASON)
    out = out.unionByName(superseded.select(*landed, F.lit(SUPERSEDED).alias(REASON)))
    if negative_of is not None:
        out = out.unionByName(winners.where(negative_of(F.col)).select(*landed, F.lit(NEGATIVE).alias(REASON)))
    return winners.drop(ROW), out


def case_is_negative(value) -> Column:
    """True when a case row's typed new cases or new deaths is negative."""
    cond = F.lit(False)
    for name in _NEGATIVE_CHECKED:
        cond = cond | F.coalesce(parse_integer(value(name)) < 0, F.lit(False))
    return cond


def split_cases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged case panel, and the landed rows that it does not keep, with the reason."""
    winners, quarantined = split_feed(raw, CASE_FEED_FIELDS, AGGREGATE_CODES, case_is_negative)
    return drop_negative_rows(type_case_rows(winners), _NEGATIVE_CHECKED), quarantined


def split_vaccinations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged vaccination panel, and the landed rows that it does not keep, with the reason."""
    winners, quarantined = split_feed(raw, VACCINATION_FEED_FIELDS, None, None)
    return running_max(type_vaccination_rows(winners), "iso_code", "report_date", CUMULATIVE_VACCINATION_COLUMNS), quarantined


def country_dimension(staged_cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every observed (code, name, continent) with the lookup's values preferred.

    One row per distinct observed triple, compared exactly; a code spelled two
    ways gives two rows.  The lookup wins for name and continent where it has
    a value; population and the other attributes come only from the lookup.
    Lookup codes never observed do not appear.  The lookup has one row per
    country, so Spark broadcasts it when its measured size allows.
    """
    observed = staged_cases.select("iso_code", "location", "continent").distinct()
    lk = lookup.select(
        "iso_code",
        F.col("location").alias("_lk_location"),
        F.col("continent").alias("_lk_continent"),
        "population",
        "population_density",
        "median_age",
        "gdp_per_capita",
    )
    joined = observed.join(lk, "iso_code", "left")
    return joined.select(
        "iso_code",
        F.coalesce("_lk_location", "location").alias("location"),
        F.coalesce("_lk_continent", "continent").alias("continent"),
        "population",
        "population_density",
        "median_age",
        "gdp_per_capita",
    )


def as_of_load(raw: DataFrame, at) -> DataFrame:
    """The landed rows known at time ``at`` (loaded at or before it)."""
    return raw.where(F.col(LOAD_TIME) <= F.lit(at).cast("timestamp"))
