"""Exact ratios, rates and tiers.

Every ratio and mean in the datasets goes through :func:`ratio`: integers are
widened to narrow decimals, multiplied by the factor *before* dividing, divided
with ``try_divide`` (NULL on a zero or NULL divisor) and rounded once, half away
from zero.  Doubles are never involved, so 23/80 as a percentage is 28.8, not
the 28.7 a binary float gives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Coverage tiers by full-vaccination percentage, highest first.
TIER_HIGH = "high (60%+)"
TIER_MEDIUM = "medium (30-60%)"
TIER_LOW = "low (<30%)"
TIER_NONE = "no data"
HIGH_TIER_FLOOR = 60
MEDIUM_TIER_FLOOR = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator, factor: int = 1, places: int = 1) -> Column:
    """``round(factor * numerator / denominator, places)`` computed exactly.

    Integer operands are read as ``decimal(20,0)``, decimal operands keep their
    scale.  The result is NULL when either side is NULL or the denominator is 0.
    """
    n = _col(numerator)
    d = _col(denominator)
    if factor != 1:
        n = n * F.lit(Decimal(factor))
    return F.round(F.try_divide(n, d), places)


def as_exact(c, precision: int = 20, scale: int = 0) -> Column:
    """Cast an integer column to a decimal so division stays exact."""
    return _col(c).cast(DecimalType(precision, scale))


def integer_ratio(numerator, denominator, factor: int = 1, places: int = 1) -> Column:
    """:func:`ratio` for two integer columns (counts, populations).

    A quotient of long decimals keeps few decimal places, and rounding it again
    could round twice.  So the quotient is cut to whole units of the last place,
    and what remains of the division decides the rounding.
    """
    n = as_exact(numerator) * F.lit(Decimal(factor * 10**places))
    d = F.nullif(as_exact(denominator), F.lit(Decimal(0)))
    rest = n % d
    away = F.when(F.abs(rest) * F.lit(Decimal(2)) < F.abs(d), Decimal(0)).when((n < 0) == (d < 0), Decimal(1)).otherwise(Decimal(-1))
    units = ((n - rest) / d).cast(DecimalType(30, 0)) + away
    digits = 21 + places + (len(str(factor)) + 1 if factor != 1 else 0)
    return (units * F.lit(Decimal(1).scaleb(-places))).cast(DecimalType(digits, places))


def integer_mean(sum_col, count_col, places: int) -> Column:
    """Exact mean from an integer sum and a count, NULL when the count is 0."""
    return integer_ratio(sum_col, count_col, 1, places)


def mean_of(sum_col, count_col, places: int) -> Column:
    """Exact mean from a decimal sum and a count, NULL when the count is 0.

    The sum keeps its own decimal type, so no digit is lost before dividing.
    """
    return ratio(sum_col, as_exact(count_col), 1, places)


def fatality_rate(deaths, cases, places: int = 3) -> Column:
    """Case fatality rate in percent: 100 * deaths / cases, exact.

    NULL when either is NULL or cases is 0.
    """
    return integer_ratio(deaths, cases, 100, places)


def per_million(count, population, places: int = 1) -> Column:
    """1,000,000 * count / population, exact; NULL for a NULL or 0 population."""
    return integer_ratio(count, population, 1_000_000, places)


def percent_change(current, base, places: int = 1) -> Column:
    """100 * (current - base) / base, exact; NULL when base is NULL or 0."""
    return integer_ratio(_col(current) - _col(base), base, 100, places)


def coverage_tier(pct) -> Column:
    """Vaccination tier of a full-coverage percentage (0 and NULL: no data)."""
    p = _col(pct)
    return (
        F.when(p >= HIGH_TIER_FLOOR, F.lit(TIER_HIGH))
        .when(p >= MEDIUM_TIER_FLOOR, F.lit(TIER_MEDIUM))
        .when(p > 0, F.lit(TIER_LOW))
        .otherwise(F.lit(TIER_NONE))
    )
