"""Landing CSV deliveries as positional text fields.

Two entry points share one CSV dialect (comma separated, optional double
quotes, ``""`` for a quote inside a quoted field, ``\\N`` or an unquoted empty
field for NULL, a quoted empty field for ''):

* :func:`load_feed_csv` reads delivery files directly with Spark's CSV reader;
* :func:`land_feed_lines` parses delivery lines already held in a table, one
  row per physical line, keeping the file name and line number of each row.

Both bind fields by position to a fixed all-text schema (never inferred), pad
short rows with NULL and ignore fields past the last column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dailypanel.schemas import CASE_FEED_FIELDS, LOAD_TIME, VACCINATION_FEED_FIELDS

# Options of the delivery dialect, shared by the file reader and the line parser.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "PERMISSIVE",
}

# Report dates are sometimes delivered under this header name.
REPORT_DATE_ALIAS = "date"

_BYTE_ORDER_MARK = "\ufeff"


def text_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def stamp_load_time(df: DataFrame, at=None) -> DataFrame:
    """Add ``loaded_at``: the given time, or the current time when omitted.

    Pass a fixed time for repeatable runs.
    """
    stamp = F.lit(at) if at is not None else F.current_timestamp()
    return df.withColumn(LOAD_TIME, stamp.cast("timestamp"))


def load_feed_csv(
    spark: SparkSession, path: str, fields: list[str], loaded_at=None
) -> DataFrame:
    """Read delivery files at ``path`` as positional text fields plus ``loaded_at``.

    The first line of every file is a header and is skipped whatever its
    names.  The schema is fixed and all-text, never inferred.
    """
    df = spark.read.schema(text_schema(fields)).options(**CSV_DIALECT).csv(path, header=True)
    return stamp_load_time(df, loaded_at)


def load_cases_csv(spark: SparkSession, path: str, loaded_at=None) -> DataFrame:
    """Case delivery files as the 21 positional case fields plus ``loaded_at``."""
    return load_feed_csv(spark, path, CASE_FEED_FIELDS, loaded_at)


def load_vaccinations_csv(spark: SparkSession, path: str, loaded_at=None) -> DataFrame:
    """Vaccination delivery files as the 14 positional fields plus ``loaded_at``."""
    return load_feed_csv(spark, path, VACCINATION_FEED_FIELDS, loaded_at)


def without_carriage_return(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, "\r\\z", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quoted fields.

    As in landing, a quote opens a field only at its start, a doubled quote is
    text, and a quote left open takes the rest of the line.
    """
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*+("|$)', "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parse_line(line: Column, fields: list[str]) -> Column:
    """Parse one CSV line into a struct of ``fields`` (all text)."""
    return F.from_csv(line, text_schema(fields).simpleString(), CSV_DIALECT)


def land_feed_lines(lines: DataFrame, feed: str, fields: list[str]) -> DataFrame:
    """Land the data lines of one feed as ``file_name, line_no``, fields, ``loaded_at``.

    Line 1 of each file (the header) and empty lines are skipped; every other
    line becomes one row.  Parsing is a native expression per row, so files
    are processed in parallel wherever their lines sit.
    """
    text = without_carriage_return(F.col("line"))
    data = (
        lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))
        .select("file_name", "line_no", text.alias("_text"), "delivered_at")
        .where(F.col("_text") != "")
    )
    parsed = data.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        parse_line(F.col("_text"), fields).alias("_f"),
        F.col("delivered_at").alias(LOAD_TIME),
    )
    return parsed.select(
        "file_name", "line_no", *[F.col("_f").getField(f).alias(f) for f in fields], LOAD_TIME
    )


def header_matches(header: Column, fields: list[str]) -> Column:
    """True when a header line lists exactly ``fields`` in order.

    A leading byte-order mark is ignored and ``date`` is accepted for
    ``report_date``.
    """
    line = F.regexp_replace(without_carriage_return(header), f"^{_BYTE_ORDER_MARK}", "")
    parsed = parse_line(line, fields)
    ok = field_count(line) == len(fields)
    for f in fields:
        value = parsed.getField(f)
        same = value == F.lit(f)
        if f == "report_date":
            same = same | (value == F.lit(REPORT_DATE_ALIAS))
        ok = ok & F.coalesce(same, F.lit(False))
    return ok


def audit_feed_files(lines: DataFrame, layouts: dict[str, list[str]]) -> DataFrame:
    """Per delivery file: header shape, data lines and lines of the wrong width.

    ``layouts`` maps a feed name to its field list.  One row per file with
    ``header_ok``, ``data_lines``, ``short_lines``, ``long_lines`` and
    ``delivered_at``.  One aggregation over the lines, grouped by file.
    """
    text = without_carriage_return(F.col("line"))
    expected = F.lit(None).cast("int")
    header_ok = F.lit(False)
    for feed, fields in layouts.items():
        expected = F.when(F.col("feed") == feed, F.lit(len(fields))).otherwise(expected)
        header_ok = F.when(F.col("feed") == feed, header_matches(F.col("line"), fields)).otherwise(
            header_ok
        )
    is_data = (F.col("line_no") > 1) & (text != "")
    n_fields = field_count(text)
    per_line = lines.select(
        "file_name",
        "feed",
        "delivered_at",
        F.when(F.col("line_no") == 1, header_ok).alias("_header_ok"),
        is_data.alias("_data"),
        (is_data & (n_fields < expected)).alias("_short"),
        (is_data & (n_fields > expected)).alias("_long"),
    )
    return per_line.groupBy("file_name").agg(
        F.max("feed").alias("feed"),
        F.coalesce(F.bool_or("_header_ok"), F.lit(False)).alias("header_ok"),
        F.count_if("_data").alias("data_lines"),
        F.count_if("_short").alias("short_lines"),
        F.count_if("_long").alias("long_lines"),
        F.max("delivered_at").alias("delivered_at"),
    )
