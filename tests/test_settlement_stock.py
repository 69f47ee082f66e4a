"""Monthly stock per settlement key against a day-by-day brute force.

The rows are made up for the test: a key whose only listing is never
active, a listing that ends after the last publication month, a NULL key,
an open listing and a part-day duration.
"""

from __future__ import annotations

import calendar
import math
from datetime import date, timedelta

from kvartal.plans.seasonality import open_listings_by_settlement_month
from tests.fixtures import make_listings, rows

# id, city_id, first_day_exposition, days_exposition
LISTINGS = [
    (1, "A", date(2018, 1, 15), 10.0),
    (2, "A", date(2018, 1, 31), 1.0),
    (3, "A", date(2018, 2, 28), None),
    (4, "B", date(2018, 3, 1), 0.5),
    (5, None, date(2018, 2, 10), 400.0),
    (6, "C", date(2018, 4, 30), 61.9),
    (7, "C", date(2018, 2, 1), 27.0),
    (8, "C", date(2018, 2, 1), 28.0),
]


def _month_ends(first: date, last: date):
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        yield date(y, m, calendar.monthrange(y, m)[1])
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def _expected():
    starts = [s for _, _, s, _ in LISTINGS]
    out = []
    for key in sorted({c for _, c, _, _ in LISTINGS}, key=lambda c: (c is None, c or "")):
        for d in _month_ends(min(starts), max(starts)):
            active = sum(
                1 for _, c, s, days in LISTINGS
                if c == key and s <= d
                and (days is None or d < s + timedelta(days=math.floor(days))))
            out.append((key, d, active))
    return out


def test_stock_per_key_matches_brute_force(spark):
    flats = [(i, c, "T0", 40.0, 1, 0.0, 2.5, 1, None) for i, c, _, _ in LISTINGS]
    ads = [(i, s, d, 4_000_000.0) for i, _, s, d in LISTINGS]
    got = rows(open_listings_by_settlement_month(make_listings(spark, flats, ads)))
    assert got == _expected()
    # key B's only listing closes within its first day, yet B keeps its zero rows
    assert [r[2] for r in got if r[0] == "B"] == [0, 0, 0, 0]
