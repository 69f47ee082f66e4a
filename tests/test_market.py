"""Price index, survival, rank correlation, drill-down, relistings, valuation and the listing mart."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvartal.plans import durations, market, price_index, relistings
from kvartal.sources.sinks import publish_tables, source_key
from tests.fixtures import golden_listings, make_listings, rows

SPB, LO = "Санкт-Петербург", "Ленинградская область"


def flat(id, city="C001", area=50.0, rooms=2, kind="T0"):
    return (id, city, kind, area, rooms, None, 2.5, 3, None)


def test_price_index_equals_dense_least_squares(spark):
    rng = random.Random(2)
    flats, ads, data = [], [], []
    for i in range(300):
        city, rooms = rng.choice(["C001", "C002", "C003"]), rng.choice([1, 2, None])
        quarter, area = rng.randrange(6), rng.choice([0.0, None, 40.0, 55.5])
        price = rng.choice([None, 0.0, 1e6, 2e6, 3.3e6])
        flats.append(flat(i, city, area, rooms))
        ads.append((i, date(2016 + quarter // 4, quarter % 4 * 3 + 2, 5), None, price))
        if area and price:
            data.append((quarter, (city, rooms), np.log(price / area)))
    # a quarter that shares no stratum with the others, and one chained to it
    for i, (quarter, city) in enumerate([(8, "C009"), (8, "C009"), (9, "C009")], 300):
        flats.append(flat(i, city))
        ads.append((i, date(2018, quarter % 4 * 3 + 1, 1), None, 1e6))
    m = make_listings(spark, flats, ads, [("C001", "a"), ("C002", None), ("C003", "c"), ("C009", "far")])
    got = rows(price_index.constant_quality_price_index(m))
    strata = sorted({s for _, s, _ in data}, key=str)
    matrix = np.array([[s == t for t in strata] + [q == k for k in range(1, 6)] for q, s, _ in data], float)
    fitted = np.linalg.lstsq(matrix, np.array([y for *_, y in data]), rcond=None)[0][len(strata):]
    assert [r[:2] for r in got] == [(LO, date(2016 + q // 4, q % 4 * 3 + 1, 1)) for q in (0, 1, 2, 3, 4, 5, 8, 9)]
    assert [r[2] for r in got] == [sum(q == k for q, *_ in data) for k in range(6)] + [2, 1]
    assert [r[3] for r in got[:6]] == pytest.approx([100, *100 * np.exp(fitted)], rel=1e-9)
    assert [r[3] for r in got[6:]] == [None, None]


def test_survival_ends_at_zero_when_the_last_listing_is_removed(spark):
    start, spans = date(2018, 1, 1), [3.0, 3.75, 5.0, None, 9.0, 0.5]
    ads = [(i, start + timedelta(i), d, 1.0) for i, d in enumerate(spans)] + [(99, date(2018, 1, 8), 1.0, 1.0)]
    m = make_listings(spark, [flat(i) for i in range(6)], ads)
    # the open listing is observed for four days, until the last publication
    assert [r[:4] for r in rows(durations.time_on_market_survival(m))] == [
        (LO, 0, 6, 1), (LO, 3, 5, 2), (LO, 5, 2, 1), (LO, 9, 1, 1)]
    shares = [r[4] for r in rows(durations.time_on_market_survival(m))]
    assert shares == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 5 / 6 * 3 / 10, 0])


def test_rank_correlation_ignores_the_scale_of_a_feature(spark):
    m = golden_listings(spark)
    cubed = replace(m, flats=m.flats.withColumn("floor", F.pow("floor", F.lit(3)).cast("int")))
    first, second = (rows(durations.time_on_market_drivers(x)) for x in (m, cubed))
    assert first == second and len(first) == 14
    assert all(r[3] is None or -1 <= r[3] <= 1 for r in first)


def test_rank_correlation_of_ties_and_missing_values(spark):
    rng = random.Random(5)
    homes = [(i, "C001", rng.choice([30.0, 30.5, 41.0, None]), rng.choice([1, 2, None])) for i in range(40)]
    days = [rng.choice([0.5, 3.0, 40.0, None]) for _ in homes]
    # the settlement is listed twice, so its listings count twice
    m = make_listings(spark, [flat(*home) for home in homes], [(i, date(2018, 1, 1), d, None) for i, d in enumerate(days)],
                      [("C001", "Alder")] * 2)
    got = {r[1]: r[2:] for r in rows(durations.time_on_market_drivers(m))}
    ranks = lambda values: [np.mean([i for i, other in enumerate(sorted(values)) if other == v]) for v in values]
    for feature, column in (("total_area", 2), ("rooms", 3)):
        known = [(home[column], d) for home, d in zip(homes, days) if None not in (home[column], d)] * 2
        x, y = zip(*known)
        assert got[feature] == (len(known), pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1]))
    assert got["price_m2"] == got["balcony"] == (0, None) and got["floor"][1] is None


def test_drilldown_levels_add_up(spark):
    flats = [flat(1, "6X8I"), flat(2, "C001"), flat(3, "NONE"), flat(4, "NONE", kind="T9"), flat(5, "C001", area=0.0)]
    ads = [(i, date(2018, 1, i), None if i % 2 else float(i), 100.0 * i) for i in range(1, 6)]
    m = make_listings(spark, flats, ads, [("6X8I", SPB), ("C001", "Alder"), ("NONE", None)], [("T0", "город"), ("T9", None)])
    got = rows(market.market_drilldown(m))
    assert all(sum(r[4] for r in got if r[0] == level) == 5 for level in range(4))
    assert all(sum(r[5] for r in got if r[0] == level) == 3 for level in range(4))
    assert (0, None, None, None, 5, 3, 5.0, 3.0) in got
    assert (2, LO, None, None, 1, 0, 8.0, 4.0) in got
    assert (3, LO, "город", None, 1, 1, 6.0, None) in got and (3, LO, None, None, 1, 0, 8.0, 4.0) in got


def test_drilldown_adds_up_settlements_of_one_name(spark):
    # C001 is listed twice, so its listings count twice; keys that are missing or unknown have no name
    cities = [("C001", "Alder"), ("C001", "Alder"), ("C009", "Alder"), ("C002", "Birch")]
    homes = ["C001", "C009", "C009", "C009", "C002", None, "ZZZZ"]
    days = [7.0, 7.0, 9.0, 4.0, None, 1.0, 1.0]
    flats = [flat(i, city, area=1.0) for i, city in enumerate(homes)]
    ads = [(i, date(2018, 1, 1), d, price) for i, (d, price) in enumerate(zip(days, [5.0, 5.0, 8.0, 2.0, None, 1.0, 1.0]))]
    got = rows(market.market_drilldown(make_listings(spark, flats, ads, cities)))
    assert sorted(got) == [
        (0, None, None, None, 6, 1, 5.0, 7.0), (1, LO, None, None, 6, 1, 5.0, 7.0), (2, LO, "город", None, 6, 1, 5.0, 7.0),
        (3, LO, "город", "Alder", 5, 0, 5.0, 7.0), (3, LO, "город", "Birch", 1, 1, None, None)]


def test_attempts_split_after_more_than_ninety_days(spark):
    day = date(2018, 1, 1)
    spans = [(1, 0, 10.9), (2, 100, 5.0), (3, 196, None), (4, 400, 1.0)]  # gaps of 90 and 91 days
    ads = [(i, day + timedelta(at), days, 1.0) for i, at, days in spans]
    # a long listing covers a short later one; without an area every listing is a dwelling
    ads += [(11, day, 200.0, 1.0), (12, day + timedelta(5), 1.0, 1.0), (13, day + timedelta(250), 2.0, 1.0), (21, day, 1.0, 1.0), (22, day, 1.0, 1.0)]
    flats = [flat(i) for i, *_ in spans] + [flat(i, None) for i in (11, 12, 13)] + [flat(i, area=None) for i in (21, 22)]
    assert sorted(rows(relistings.sale_attempts(make_listings(spark, flats, ads)))) == [
        (1, 2, day, day + timedelta(105), 105), (3, 2, day + timedelta(196), None, None),
        (11, 3, day, day + timedelta(252), 252), (21, 1, day, day + timedelta(1), 1), (22, 1, day, day + timedelta(1), 1)]


def test_valuation_keeps_listings_without_comparables(spark):
    flats = [flat(1, area=10.0), flat(2, area=10.0), flat(3, area=10.0), flat(4, "C002"), flat(5, None), flat(6, None), flat(7, area=10.0)]
    ads = [(1, date(2018, 1, 1), 31.0, 100.0), (2, date(2017, 1, 1), 31.0, 900.0), (3, date(2018, 2, 1), None, 300.0),
           (4, date(2018, 2, 1), None, 100.0), (5, date(2018, 1, 1), 1.0, 100.0), (6, date(2018, 1, 1), None, None),
           (7, date(2018, 1, 30), 1.0, 300.0)]
    # the second one was removed exactly a year before the last publication
    assert sorted(rows(market.open_listing_valuation(make_listings(spark, flats, ads)))) == [
        (3, 30.0, 2, 20.0, 1.5), (4, 2.0, 0, None, None), (6, None, 0, None, None)]


def test_named_tables_show_the_newest_complete_version(spark, scratch_dir):
    one, other = source_key("/data/one/listings/"), source_key("/data/two/listings")
    assert one != other and one == source_key("/data/one/listings")
    for key, size in ((one, 3), (other, 5)):
        publish_tables(spark, str(scratch_dir / key), {"t": spark.range(size)}, names={"t": f"t_{key}"})
    broken = spark.range(4).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_tables(spark, str(scratch_dir / one), {"t": broken}, names={"t": f"t_{one}"})
    assert spark.table(f"t_{one}").count() == 3 and spark.table(f"t_{other}").count() == 5
    publish_tables(spark, str(scratch_dir / one), {"t": spark.range(7)}, names={"t": f"t_{one}"})
    assert spark.table(f"t_{one}").count() == 7 and spark.table(f"t_{other}").count() == 5
