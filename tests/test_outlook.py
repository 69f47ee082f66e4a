"""Competition of listings, combinations of characteristics, removal chances and activity forecasts."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvartal import jobs
from kvartal.plans import combinations, competition, forecasts
from tests.fixtures import golden_listings, make_listings, rows

START = date(2015, 1, 1)


def made_up_market(spark, size=600, seed=4, after=None):
    """Listings of two settlements; ``after`` changes what happens later than that day."""
    rng = random.Random(seed)
    flats, ads = [], []
    for i in range(size):
        flats.append((i, rng.choice(["C001", "C001", "C002", None]), rng.choice(["T0", "T1"]), rng.choice([0.0, None, 40.0, 50.0]),
                      rng.choice([1, 2, None]), rng.choice([0.0, None]), 2.5, rng.choice([1, 2, 3]), None))
        day, days, price = (START + timedelta(rng.randrange(1200)), rng.choice([None, 0.0, 0.75, 5.0, 60.5, 200.0, 700.0]),
                            rng.choice([None, 1e6, 2e6, 2e6]))
        if after and day > after:
            day += timedelta(i % 50)
            days = 1.0
        elif after and days is not None and day + timedelta(int(days)) > after:
            days = None if i % 2 else days + 31
        ads.append((i, day, days, price))
    return make_listings(spark, flats, ads)


def test_competition_equals_pair_by_pair_count(spark):
    m = made_up_market(spark)
    listed = rows(m.advertised().select("id", "city_id", "rooms", "first_day_exposition", "days_exposition",
                                        F.when(F.col("total_area") != 0, F.col("last_price") / F.col("total_area"))))
    want = {}
    for i, city, rooms, day, _, price in listed:
        rivals = [p for j, c, r, start, days, p in listed
                  if j != i and city and rooms and (c, r) == (city, rooms) and start <= day
                  and (days is None or start + timedelta(int(days)) > day)]
        priced = [p for p in rivals if p is not None]
        want[i] = (len(rivals), len(priced), None if price is None else sum(p < price for p in priced))
    got = {r[0]: r[3:] for r in rows(competition.listing_competition(m))}
    assert got == want
    assert max(w[2] or 0 for w in want.values()) > 5


def test_competition_on_a_single_day_and_without_listings(spark):
    flats = [(i, "C001", "T0", 50.0, 1, None, 2.5, 1, None) for i in range(3)]
    m = make_listings(spark, flats, [(i, START, None, 1e6 * (i // 2 + 1)) for i in range(3)])
    assert sorted(r[3:] for r in rows(competition.listing_competition(m))) == [(2, 2, 0), (2, 2, 0), (2, 2, 2)]
    assert rows(competition.listing_competition(make_listings(spark))) == []


def test_competition_keeps_no_copy_of_the_joined_listings(spark, scratch_dir):
    m = golden_listings(spark)
    for name in ("flats", "advertisement", "city", "settlement_type"):
        m.table(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    files = jobs.listing_competition(spark, str(scratch_dir)).inputFiles()
    assert {name for name in ("flats", "advertisement") for f in files if f"/{name}.parquet/" in f} == {"flats", "advertisement"}


def test_sums_of_changes_at_lower_values():
    draw = np.random.default_rng(3)
    group, day, value, change = draw.integers(0, 3, 400), draw.integers(-5, 30, 400), draw.integers(0, 90, 400), draw.integers(-1, 2, 400)
    asked = draw.integers(0, 4, 200), draw.integers(-9, 35, 200), draw.integers(0, 95, 200)
    want = [change[(group == g) & (day <= d) & (value < v)].sum() for g, d, v in zip(*asked)]
    assert competition.sums_below((group, day, value, change), asked).tolist() == want


def test_offers_stand_in_exactly_one_span_around_each_of_their_days(spark):
    widths = [1, 2, 4, 8, 16]
    pairs = spark.createDataFrame([(a, b) for a in range(17) for b in range(a, 18)], "a int, b int")
    spans = competition.spans_covering(F.col("a"), F.col("b"), F.array(*[F.lit(w).cast("bigint") for w in widths]))
    for a, b, covering in rows(pairs.select("a", "b", spans)):
        assert sorted(d for w, start in covering for d in range(start, start + w)) == list(range(a, b))


def test_combinations_leave_out_missing_values_and_rare_ones(spark):
    flats = [(i, "C001", "T0", 48.0 if i < 3 else None, 1 + i // 3, None, 2.5, i, None) for i in range(4)]
    m = make_listings(spark, flats, [(i, START, float(i), 1e6) for i in range(4)])
    got = {tuple(r[1:7]): r[7:] for r in rows(combinations.time_on_market_combinations(m, min_percent=50))}
    assert got == {(kind, rooms, None, None, None, area): (4, 1.5, 0.0) if (rooms, area) == (None, None) else (3, 1.0, -0.5)
                   for kind in ("T0", None) for rooms in (1, None) for area in (40.0, None)
                   for kind in ("город" if kind else None,)}


def test_removal_chance_knows_nothing_later(spark):
    as_of = date(2017, 6, 1)
    chance = lambda after: {r[0]: r[2] for r in rows(forecasts.removal_chance(made_up_market(spark, after=after), as_of))}
    before, changed = chance(None), chance(as_of)
    assert before == changed and len(before) > 50
    assert all(0 < p < 1 for p in before.values())


def test_removal_chance_without_a_past(spark):
    m = make_listings(spark, [(1, "C001", "T0", 50.0, 1, None, 2.5, 1, None)], [(1, START, 90.0, 1e6)])
    assert rows(forecasts.removal_chance(m, START)) == [(1, True, 0.5)]
    assert rows(forecasts.removal_chance(m, START - timedelta(1))) == []


def test_removal_chance_beats_the_true_share(spark, data_dir):
    found = rows(jobs.removal_chance(spark, str(data_dir / "sf0.01")))
    share = sum(r[1] for r in found) / len(found)
    loss = lambda chances: -sum(math.log(p if removed else 1 - p) for removed, p in chances) / len(found)
    assert loss([(r[1], r[2]) for r in found]) < 0.95 * loss([(r[1], share) for r in found])


def test_activity_forecast_counts_months_and_knows_nothing_later(spark):
    first = date(2017, 6, 1)
    m = made_up_market(spark)
    got = {(r[0], r[1]): r[2:] for r in rows(forecasts.settlement_activity_forecast(m, first))}
    months = [date(2017 + (5 + i) // 12, (5 + i) % 12 + 1, 1) for i in range(12)]
    assert set(got) == {(c, day) for c in ("C001", "C002") for day in months}
    listed = [r for r in rows(m.advertised().select("city_id", "first_day_exposition", "days_exposition"))]
    in_month = lambda day, month: (day.year, day.month) == (month.year, month.month)
    for (city, month), (published, removed, *_) in got.items():
        assert published == sum(c == city and in_month(day, month) for c, day, _ in listed)
        assert removed == sum(c == city and days is not None and in_month(day + timedelta(int(days)), month)
                              for c, day, days in listed)
    changed = made_up_market(spark, after=first - timedelta(1))
    later = {(r[0], r[1]): r[2:] for r in rows(forecasts.settlement_activity_forecast(changed, first))}
    assert {k: v[2:] for k, v in later.items()} == {k: pytest.approx(v[2:]) for k, v in got.items()}
    assert {k: v[:2] for k, v in later.items()} != {k: v[:2] for k, v in got.items()}


def test_activity_forecast_beats_last_year(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    now = {(r[0], r[1]): r[2:] for r in rows(jobs.settlement_activity_forecast(spark, folder))}
    first = min(month for _, month in now)
    m = jobs.load_listings(spark, folder)
    year_ago = {(r[0], r[1]): r[2:] for r in rows(forecasts.settlement_activity_forecast(m, first.replace(year=first.year - 1)))}
    for kind in (0, 1):
        ours = sum((v[kind] - v[2 + kind]) ** 2 for v in now.values())
        repeated = sum((v[kind] - year_ago.get((city, month.replace(year=month.year - 1)), (0, 0))[kind]) ** 2
                       for (city, month), v in now.items())
        assert ours < repeated
