"""The ten listing reports on the hand-made market, values and row order."""

from __future__ import annotations

from datetime import date

import pytest

from kvartal.plans import exploratory, seasonality, settlements, time_on_market
from tests.fixtures import golden_listings, rows

SPB, LO = "Санкт-Петербург", "Ленинградская область"


@pytest.fixture(scope="module")
def m(spark):
    return golden_listings(spark)


def test_listing_date_range(m):
    assert rows(exploratory.listing_date_range(m)) == [(date(2014, 11, 30), date(2019, 3, 5))]


def test_listings_by_settlement_type(m):
    assert rows(exploratory.listings_by_settlement_type(m)) == [("город", 14), ("посёлок", 1)]


def test_time_on_market_stats(m):
    assert rows(exploratory.time_on_market_stats(m)) == [(0.0, 400.0, 83.06, 31.0)]


def test_closed_listing_share(m):
    assert rows(exploratory.closed_listing_share(m)) == [(86.67,)]


def test_core_city_share(m):
    assert rows(exploratory.core_city_share(m)) == [(35.71,)]


def test_unit_price_stats(m):
    assert rows(exploratory.unit_price_stats(m)) == [(40000.0, 200000.0, 77166.7, 60000.0)]


def test_property_profile(m):
    expected = (
        25.0, 400.0, 70.07, 45.0, 400.0,
        0, 9, 2.07, 1, 9,
        0.0, 5.0, 1.07, 1.0, 5.0,
        2.0, 6.0, 2.79, 2.5, 6.0,
        1, 30, 6.73, 3, 30,
    )
    assert rows(exploratory.property_profile(m)) == [expected]


def test_price_area_bounds(m):
    (b,) = rows(seasonality.price_area_bounds(m))
    assert b[0] == pytest.approx(1542000) and b[1] == pytest.approx(69724000)
    assert b[2] == pytest.approx(25.7) and b[3] == pytest.approx(355.2)


def test_seasonal_cohort_ids(m):
    ids = sorted(r[0] for r in rows(seasonality.seasonal_cohort_ids(m)))
    assert ids == [2, 3, 4, 5, 6, 8, 11, 13]


def test_time_on_market_segments(m):
    assert rows(time_on_market.time_on_market_segments(m)) == [
        (LO, "Квартал", 1, 60000.0, 60000.0, 50.0, 50.0, 0.0, 1.0, 3.0, 0.0, 0.0),
        (LO, "Полгода", 2, 56250.0, 56250.0, 48.0, 48.0, 2.0, 1.0, 17.0, 0.5, 0.5),
        (LO, "Более полугода", 2, 57500.0, 57500.0, 52.0, 52.5, 2.0, 0.5, 1.5, 0.5, 0.5),
        (SPB, "Месяц", 2, 110000.0, 110000.0, 42.0, 42.5, 1.5, 0.5, 3.5, 0.5, 0.5),
        (SPB, "Квартал", 1, 110000.0, 110000.0, 60.0, 60.0, 2.0, 2.0, 9.0, 0.0, 1.0),
    ]


def test_monthly_seasonality(m):
    assert rows(seasonality.monthly_seasonality(m)) == [
        (6, "Август", 1, 6.7, 50000.0, 55.0, 6, "Август", 1, 6.7, 50000.0, 64.0),
        (2, "Май", 2, 13.3, 55000.0, 30.5, 3, "Май", 2, 13.3, 60000.0, 37.5),
        (2, "Март", 2, 13.3, 52500.0, 72.0, 3, "Март", 2, 13.3, 91250.0, 38.5),
        (2, "Сентябрь", 2, 13.3, 50000.0, 43.0, 1, "Сентябрь", 3, 20.0, 51666.7, 59.0),
        (2, "Февраль", 2, 13.3, 90000.0, 47.5, 3, "Февраль", 2, 13.3, 150000.5, 220.0),
        (1, "Январь", 4, 26.7, 110000.3, 129.5, 1, "Январь", 3, 20.0, 83333.3, 46.0),
    ]


def test_settlement_ranking_default_threshold_is_empty(m):
    assert rows(settlements.settlement_ranking(m)) == []


def test_settlement_ranking_without_threshold(m):
    assert rows(settlements.settlement_ranking(m, removed_over=0)) == [
        ("Alder", 7, 6, 0.86, 98.0, 50.0, 55357.1, 1.5, 0.8, 6.4, 1),
        ("Birch", 1, 1, 1.0, 1.0, 59.0, 40000.0, 2.5, 1.5, 1.5, 2),
        (None, 1, 1, 1.0, 20.0, 42.0, 50000.0, 1.0, 0.0, 2.0, 3),
    ]
