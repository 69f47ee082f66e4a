"""Unit-price bands of closed listings against a brute-force computation.

The rows are made up for the test: tied prices at a band cut, a zero area,
a missing price, open listings, an unknown and a missing settlement key.
"""

from __future__ import annotations

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from kvartal.functions.labels import CORE_CITY
from kvartal.plans.time_on_market import days_on_market_by_price_band
from tests.fixtures import CITIES, make_listings, rows

# id, city_id, total_area, days_exposition, last_price
LISTINGS = [
    (1, "6X8I", 50.0, 10.0, 5_000_000.0),
    (2, "6X8I", 50.0, 20.0, 5_000_000.0),
    (3, "6X8I", 50.0, 30.0, 5_000_000.0),
    (4, "6X8I", 40.0, 45.0, 6_000_000.0),
    (5, "6X8I", 33.3, 7.0, 4_444_444.0),
    (6, "6X8I", 61.0, 100.0, 9_150_000.0),
    (7, "6X8I", 0.0, 5.0, 1_000_000.0),
    (8, "6X8I", 45.0, 12.0, None),
    (9, "6X8I", 45.0, None, 4_500_000.0),
    (10, "C001", 30.0, 1.0, 2_000_000.0),
    (11, "C001", 30.0, 3.0, 2_000_000.0),
    (12, "C002", 45.5, 60.0, 3_003_000.0),
    (13, "C003", 70.0, 200.0, 3_500_000.0),
    (14, "C001", 25.0, 0.0, 1_250_000.0),
    (15, "C002", 52.0, 90.0, 3_900_000.0),
    (16, "C001", 38.0, 15.0, 2_850_000.0),
    (17, "ZZZZ", 40.0, 30.0, 3_000_000.0),
    (18, None, 40.0, 30.0, 3_000_000.0),
    (19, "C003", 48.0, 33.5, 2_400_000.0),
]


def _flats():
    return [(i, c, "T0", a, 1, 0.0, 2.5, 1, None) for i, c, a, _, _ in LISTINGS]


def _ads():
    return [(i, date(2018, 1, 1), d, p) for i, _, _, d, p in LISTINGS]


def _half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def _expected(bands: int = 5):
    names = dict(CITIES)
    by_region: dict[str, list[tuple[Decimal, float]]] = {}
    for _, city_id, area, days, price in LISTINGS:
        if days is None or price is None or not area or city_id not in names:
            continue
        region = CORE_CITY if names[city_id] == CORE_CITY else "Ленинградская область"
        unit = _half_up(Decimal(repr(price)) / Decimal(repr(area)), "0.01")
        by_region.setdefault(region, []).append((unit, days))
    out = []
    for region, items in sorted(by_region.items()):
        prices = sorted(u for u, _ in items)
        n = len(prices)
        cuts = [prices[math.ceil(b * n / bands) - 1] for b in range(1, bands)]
        groups: dict[int, list[tuple[Decimal, float]]] = {}
        for unit, days in items:
            groups.setdefault(1 + sum(unit > c for c in cuts), []).append((unit, days))
        for band, members in sorted(groups.items()):
            days = sorted(d for _, d in members)
            h = 0.5 * (len(days) - 1)
            lo = days[math.floor(h)]
            median = lo + (days[math.ceil(h)] - lo) * (h - math.floor(h))
            mean = _half_up(sum(Decimal(repr(d)) for d in days) / len(days), "0.1")
            out.append((region, band, len(members), float(min(u for u, _ in members)),
                        float(max(u for u, _ in members)), float(mean), median))
    return out


def test_bands_match_brute_force(spark):
    m = make_listings(spark, _flats(), _ads())
    got = rows(days_on_market_by_price_band(m))
    assert got == _expected()
    # the three tied core-city prices share one band
    core = [r for r in got if r[0] == CORE_CITY]
    assert sum(r[2] for r in core) == 6 and any(r[2] == 3 for r in core)
