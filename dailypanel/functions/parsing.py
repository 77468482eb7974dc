"""Column expressions that read the landed text feeds.

Every feed column lands as text, so typing happens here, once, with rules that
never raise: malformed or oversized values become NULL instead of failing a
whole load.  All helpers return native Spark expressions (no Python UDFs), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Year-month-day with optional zero padding of month and day.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Wide enough to hold any bigint in its integer part while keeping 18
# fractional digits, so truncation toward zero sees the exact fraction.
_INTEGER_READ_TYPE = DecimalType(38, 18)


#: Unicode's white space, and the byte-order mark.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """The text without white space at its ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalise_code(c) -> Column:
    """Country code compared without surrounding white space or letter case."""
    return F.upper(stripped(c))


def is_blank(c) -> Column:
    """True when the text is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (stripped(c) == F.lit(""))


def parse_date(c) -> Column:
    """Year-month-day text (``2021-1-5`` or ``2021-01-05``) to a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_integer(c) -> Column:
    """Text to bigint: a decimal number truncated toward zero, else NULL.

    ``'12.7'`` gives 12, ``' 12 '`` gives 12, ``''``, ``'n/a'`` and ``'12abc'``
    give NULL, and so does a value outside the bigint range.
    """
    as_decimal = stripped(c).try_cast(_INTEGER_READ_TYPE)
    return as_decimal.try_cast("bigint")


def parse_decimal(c, precision: int, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    Out-of-range or malformed text is NULL.
    """
    return stripped(c).try_cast(DecimalType(precision, scale))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
