"""A hand-made listing market of 16 dwellings with known report results.

All names and numbers are made up for the tests. Each row is one dwelling
and its advertisement; dwelling 16 has no advertisement.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from kvartal.sources.tables import ADVERTISEMENT, CITY, FLATS, SETTLEMENT_TYPE, Listings

CITIES = [("6X8I", "Санкт-Петербург"), ("C001", "Alder"), ("C002", "Birch"), ("C003", "Cedar")]
TYPES = [("T0", "город"), ("T1", "посёлок")]

# id, city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks,
# first_day_exposition, days_exposition, last_price (None, None, None: no advertisement)
ROWS = [
    (1, "6X8I", "T0", 400.0, 9, 5.0, 6.0, 30, 3.0, date(2017, 1, 10), 400.0, 80000000.0),
    (2, "6X8I", "T0", 30.0, 1, 0.0, 2.0, 1, None, date(2017, 1, 20), 10.0, 3000000.0),
    (3, "6X8I", "T0", 40.0, 1, 1.0, 2.5, 2, 0.0, date(2017, 1, 31), 1.0, 4000020.0),
    (4, "6X8I", "T0", 45.0, 2, 0.0, None, 5, None, date(2017, 2, 1), 30.0, 5400000.0),
    (5, "6X8I", "T0", 60.0, 2, 2.0, 2.75, 9, 1.0, date(2017, 12, 15), 31.0, 6600000.0),
    (6, "C001", "T0", 50.0, 0, 1.0, 2.5, 3, None, date(2016, 2, 29), 90.0, 3000000.0),
    (7, "C001", "T0", 32.0, 1, 0.0, 2.5, 4, 2.0, date(2014, 11, 30), 91.0, 2000000.0),
    (8, "C001", "T0", 64.0, 3, 2.0, 3.0, 30, None, date(2018, 3, 1), 180.0, 3200000.0),
    (9, "C001", "T0", 80.0, 3, 1.0, 2.75, 1, 1.0, date(2019, 3, 5), 181.0, 4400000.0),
    (10, "C001", "T0", 25.0, 1, 0.0, 2.5, 2, None, date(2018, 5, 5), 0.0, 1500000.0),
    (11, "C001", "T0", 36.0, 1, 1.0, 2.5, 2, None, date(2018, 5, 20), None, 1800000.0),
    (12, "C002", "T1", 48.0, 2, 1.0, 2.5, 1, None, date(2018, 1, 31), 0.75, 1920000.0),
    (13, "C001", "T0", 55.0, None, None, 2.5, 3, None, date(2018, 8, 1), 45.0, 2750000.0),
    (14, "ZZZZ", "T0", 42.0, 1, 0.0, 2.5, 2, None, date(2018, 9, 9), 20.0, 2100000.0),
    (15, None, "T0", 44.0, 2, 1.0, 2.5, 6, None, date(2018, 9, 10), None, 2200000.0),
    (16, "C002", "T1", 70.0, 3, 2.0, 2.5, 2, None, None, None, None),
]


def golden_listings(spark: SparkSession) -> Listings:
    flats = spark.createDataFrame([r[:9] for r in ROWS], FLATS)
    ads = spark.createDataFrame([(r[0], *r[9:]) for r in ROWS if r[9] is not None], ADVERTISEMENT)
    return Listings(flats, ads, spark.createDataFrame(CITIES, CITY),
                    spark.createDataFrame(TYPES, SETTLEMENT_TYPE))


def make_listings(spark: SparkSession, flats=(), ads=(), cities=CITIES, types=TYPES) -> Listings:
    """Listings from plain tuples, for small single-purpose tests."""
    return Listings(spark.createDataFrame(list(flats), FLATS),
                    spark.createDataFrame(list(ads), ADVERTISEMENT),
                    spark.createDataFrame(list(cities), CITY),
                    spark.createDataFrame(list(types), SETTLEMENT_TYPE))


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
