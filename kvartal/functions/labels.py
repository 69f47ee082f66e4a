"""Business labels: region, time-on-market band, dwelling flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal.functions.numeric import col_

# the core city's name as stored, and the label of everything around it
CORE_CITY = "Санкт-Петербург"
SURROUNDINGS = "Ленинградская область"
# key of the core city in the settlement table
CORE_CITY_ID = "6X8I"
# the settlement type "town"
TOWN = "город"

# time-on-market bands: label and inclusive day range, shortest first,
# then the label for every other non-NULL duration
DURATION_BANDS = (
    ("Месяц", 1, 30),
    ("Квартал", 31, 90),
    ("Полгода", 91, 180),
)
DURATION_OTHER = "Более полугода"
DURATION_ORDER = tuple(b[0] for b in DURATION_BANDS) + (DURATION_OTHER,)


def region(city: str | Column = "city", core: str = CORE_CITY, other: str = SURROUNDINGS) -> Column:
    """``core`` when the name equals it exactly, else ``other`` (NULL names included)."""
    return F.when(col_(city) == core, F.lit(core)).otherwise(F.lit(other))


def duration_band(days: str | Column = "days_exposition", open_is_null: bool = False) -> Column:
    """Band label of a duration; 0, negatives and in-between values such as 30.5
    fall in the catch-all band. With ``open_is_null`` a NULL duration stays NULL,
    otherwise it also lands in the catch-all band."""
    d = col_(days)
    expr = None
    for label, lo, hi in DURATION_BANDS:
        cond = d.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(DURATION_OTHER)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(expr) if open_is_null else expr


def band_rank(label: str | Column) -> Column:
    """Position of a band label in business order (shortest first)."""
    return F.array_position(F.array(*[F.lit(x) for x in DURATION_ORDER]), col_(label))


def flag(predicate: Column) -> Column:
    """0/1 integer flag that is never NULL."""
    return F.when(predicate, 1).otherwise(0).cast("int")
