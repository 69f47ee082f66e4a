"""Exact arithmetic and rounding rules.

Reports round in two ways: half away from zero ("half-up") for means,
shares and most prices, and half to even for a few unit prices and medians.
To make ties land where exact arithmetic puts them, operands are turned into
decimals before dividing or averaging: a double becomes the decimal of its
shortest printed form (``45.35`` stays ``45.35``), so a mean or ratio is the
exact value of the numbers as written, and rounding happens once, at the
end. Division by zero yields NULL rather than failing a whole job.

Every rounded measure leaves as DOUBLE and every count as BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# decimal used for measured values (areas, prices, days): 16 integer digits, 4 places
MEASURE = "decimal(20,4)"
# decimal for counts
COUNT = "decimal(20,0)"
# decimal for unrounded ratios such as price per square metre
FINE = "decimal(30,10)"
# the same for ratios that are multiplied by a count
COUNTED_FINE = "decimal(22,10)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column, kind: str = MEASURE) -> Column:
    return col_(c).cast(kind)


def half_up(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero; exact when ``c`` is a decimal."""
    return F.round(col_(c), scale).cast("double")


def half_even(c: str | Column, scale: int = 0) -> Column:
    """Round half to even; exact when ``c`` is a decimal."""
    return F.bround(col_(c), scale).cast("double")


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in decimal arithmetic; NULL if either is NULL or ``den`` is 0."""
    return F.try_divide(as_decimal(num), as_decimal(den))


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 0,
                  even: bool = False) -> Column:
    """``num / den`` rounded to ``scale`` places (half-up, or half to even), as a
    double; NULL when either is NULL or ``den`` is 0.

    The quotient is computed in doubles, whose error is far below one unit in
    the last kept place; only values within that error of a rounding tie are
    recomputed in decimal arithmetic, so results equal the exact rule while
    most rows avoid 38-digit decimal division.
    """
    n, d = col_(num), col_(den)
    f = float(10 ** scale)
    x = F.when(d != 0, n / d) * f
    ax = F.abs(x)
    nearest = F.signum(x) * F.floor(ax + 0.5) / f
    near_tie = F.abs(ax - F.floor(ax) - 0.5) <= (ax + 1.0) * 1e-12
    exact = (half_even if even else half_up)(exact_ratio(n, d), scale)
    return F.when(near_tie, exact).otherwise(nearest)


def unit_price(price: str | Column = "last_price", area: str | Column = "total_area") -> Column:
    """Unrounded price per square metre as a double; NULL for a zero or missing area."""
    a = col_(area)
    return F.when(a != 0, col_(price) / a).cast("double")


def percent(part: str | Column, whole: str | Column, scale: int = 2, factor: int = 100) -> Column:
    """``factor * part / whole`` rounded half-up; NULL when ``whole`` is 0 or NULL."""
    num = (col_(part) * F.lit(factor)).cast("decimal(23,0)")
    return half_up(F.try_divide(num, col_(whole).cast(COUNT)), scale)


def exact_mean(c: str | Column, scale: int, kind: str = MEASURE) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half-up to ``scale``."""
    v = as_decimal(c, kind)
    return mean_of_sum(F.sum(v), F.count(v), scale, kind)


def mean_of_sum(total: Column, count: Column, scale: int, kind: str = MEASURE) -> Column:
    """``total / count`` rounded half-up; NULL when ``count`` is 0.

    Division keeps as many decimals as the operands' widths leave of 38 digits,
    so both are narrowed to 20 integer digits: 18 decimals remain, and a value
    just below a tie is not rounded twice. A total needs these digits even where
    ``kind``, which holds single values, has fewer.
    """
    width = "decimal(24,4)" if kind == MEASURE else FINE
    return half_up(F.try_divide(total.cast(width), count.cast(COUNT)), scale)
