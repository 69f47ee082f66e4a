"""Calendar expressions: month names and removal dates.

A listing is a publication date plus a nullable duration in days; the
removal date is derived. Two conventions exist: dropping the fractional part
of the duration (the seasonality report) or rounding it half to even (the
settlement ranking). Month names never come from ``element_at`` on a literal
array, which in ANSI mode can turn a NULL month into December; ``get``
keeps NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal.functions.numeric import col_

# Russian month names in the nominative case, January first
MONTH_NAMES_RU = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)


def month_name(month: str | Column, names: tuple[str, ...] = MONTH_NAMES_RU) -> Column:
    """Month number (1-12) to its name; NULL stays NULL."""
    return F.get(F.array(*[F.lit(n) for n in names]), col_(month) - 1)


def removal_date(start: str | Column = "first_day_exposition",
                 days: str | Column = "days_exposition") -> Column:
    """Start plus the whole days of the duration (a part day does not count)."""
    return F.date_add(col_(start), F.floor(col_(days)).cast("int"))


def removal_date_rounded(start: str | Column = "first_day_exposition",
                         days: str | Column = "days_exposition") -> Column:
    """Start plus the duration rounded half to even to whole days."""
    return F.date_add(col_(start), F.bround(col_(days), 0).cast("int"))


def year_range(start: str | Column, first_year: int, last_year: int) -> Column:
    """``year(start) BETWEEN first AND last`` written as a date range.

    A range on the raw column is pushed into the Parquet scan, whereas a
    predicate on ``year(...)`` is not.
    """
    c = col_(start)
    return (c >= F.lit(f"{first_year:04d}-01-01").cast("date")) & (
        c < F.lit(f"{last_year + 1:04d}-01-01").cast("date"))
