"""Single-operator edge cases: percentiles, trimming, bands, dates, shares, tiles."""

from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kvartal.functions.calendar import month_name, removal_date, removal_date_rounded
from kvartal.functions.labels import duration_band
from kvartal.functions.numeric import exact_ratio, half_even, half_up, percent
from kvartal.operators.percentiles import exact_percentiles
from kvartal.operators.trimming import Rule, discrete_bounds, keep_inside
from kvartal.plans import exploratory, settlements
from tests.fixtures import make_listings, rows


def test_median_discrete_and_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    disc = exact_percentiles(df, "v", [0.5]).collect()[0]
    cont = exact_percentiles(df, "v", [0.5], interpolate=True).collect()[0]
    assert disc["value"] == 2.0 and disc["n"] == 4
    assert float(cont["value"]) == 2.5


def test_interpolation_is_exact_in_decimals(spark):
    df = spark.createDataFrame([(45.35,), (45.65,)], "v double")
    cont = exact_percentiles(df, "v", [0.5], interpolate=True)
    assert rows(cont.select(half_even("value")))[0][0] == 46.0


def test_trim_one_to_hundred(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double")
    bounds = discrete_bounds(df, {"hi": ("v", 0.99), "lo": ("v", 0.01)})
    kept = keep_inside(df, bounds, [Rule("v", upper="hi", lower="lo")])
    assert sorted(r[0] for r in rows(kept)) == [float(i) for i in range(2, 99)]


def test_constant_column_loses_every_value(spark):
    df = spark.createDataFrame([(5.0,)] * 10 + [(None,)], "v double")
    bounds = discrete_bounds(df, {"hi": ("v", 0.99)})
    kept = keep_inside(df, bounds, [Rule("v", upper="hi")])
    assert rows(kept) == [(None,)]


def test_odd_durations_fall_in_the_catch_all_band(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (30.5,), (181.0,)], "d double")
    assert {r[0] for r in rows(df.select(duration_band("d")))} == {"Более полугода"}
    df = spark.createDataFrame([(None,), (30.0,)], "d double")
    assert rows(df.select(duration_band("d", open_is_null=True))) == [(None,), ("Месяц",)]


def test_part_days_in_removal_dates(spark):
    df = spark.createDataFrame([(date(2020, 1, 31), 0.6), (date(2020, 1, 1), 2.5)],
                               "first_day_exposition date, days_exposition double")
    out = rows(df.select(removal_date(), removal_date_rounded()))
    assert out == [(date(2020, 1, 31), date(2020, 2, 1)), (date(2020, 1, 3), date(2020, 1, 3))]


def test_null_month_stays_null_with_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(date(2020, 1, 1), None), (date(2020, 1, 1), 400.0)],
                               "first_day_exposition date, days_exposition double")
    out = rows(df.select(month_name(F.month(removal_date()))))
    assert out == [(None,), ("Февраль",)]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(4000020.0, 40.0, 57, 200)], "p double, a double, k long, n long")
    out = rows(df.select(half_up(exact_ratio("p", "a"), 0), half_even(exact_ratio("p", "a"), 0),
                         half_up(F.try_divide(F.col("k").cast("decimal(20,0)"),
                                              F.col("n").cast("decimal(20,0)")), 2),
                         percent("k", "n", 2)))
    assert out == [(100001.0, 100000.0, 0.29, 28.5)]


def test_zero_area_gives_null_unit_price(spark):
    m = make_listings(spark, flats=[(1, "6X8I", "T0", 0.0, 1, 0.0, 2.5, 1, None)],
                      ads=[(1, date(2018, 1, 1), 5.0, 1000000.0)])
    assert rows(exploratory.unit_price_stats(m)) == [(None, None, None, None)]


def test_empty_advertisement_gives_null_share(spark):
    m = make_listings(spark, flats=[], ads=[])
    assert rows(exploratory.closed_listing_share(m)) == [(None,)]


def _settlement_flats(specs):
    """Flats for settlements: (city_id, n_closed, n_open); ids are assigned here."""
    flats, ads, i = [], [], 0
    for city_id, closed, opened in specs:
        for k in range(closed + opened):
            i += 1
            flats.append((i, city_id, "T0", 40.0, 1, 0.0, 2.5, 2, None))
            ads.append((i, date(2018, 1, 1), 10.0 if k < closed else None, 4000000.0))
    return flats, ads


def _with_outliers(flats):
    """Add enough outsized dwellings that every 99th percentile lies above the
    regular values (the outliers themselves are trimmed)."""
    n = len(flats) // 50 + 2
    return flats + [(100_000 + i, "OUT", "T0", 900.0, 9, 5.0, 2.5, 2, None) for i in range(n)]


def test_removal_threshold_is_strict_and_namesakes_merge(spark):
    flats, ads = _settlement_flats([("A1", 50, 0), ("B1", 30, 0), ("B2", 21, 0)])
    flats = _with_outliers(flats)
    cities = [("A1", "Fifty"), ("B1", "Twin"), ("B2", "Twin")]
    m = make_listings(spark, flats, ads, cities=cities)
    out = rows(settlements.settlement_scorecard(m).select("city", "count_rem"))
    assert out == [("Twin", 51)]


def test_settlement_without_advertisements_is_dropped(spark):
    flats = _with_outliers([(1, "A1", "T0", 40.0, 1, 0.0, 2.5, 2, None),
                            (2, "A1", "T0", 41.0, 1, 0.0, 2.5, 2, None)])
    m = make_listings(spark, flats, [], cities=[("A1", "Alone")])
    assert rows(settlements.settlement_scorecard(m, removed_over=0)) == []
    # a median area of 40.5 rounds half to even
    assert rows(settlements.settlement_scorecard(m, removed_over=-1)) == [
        ("Alone", 0, 0, None, None, 40.0, None, 1.0, 0.0, 2.0)]


def test_tiles_of_21_settlements(spark):
    specs = [(f"K{i:02d}", 60 + i, 0) for i in range(21)]
    flats, ads = _settlement_flats(specs)
    flats = _with_outliers(flats)
    m = make_listings(spark, flats, ads, cities=[(c, f"Town{c}") for c, _, _ in specs])
    tiles = rows(settlements.settlement_activity_quartiles(m).select("activity_quartile"))
    assert sorted(t for (t,) in tiles).count(1) == 6
    top = rows(settlements.settlement_ranking(m).select("activity_quartile"))
    assert [t for (t,) in top] == [1] * 6 + [2] * 5 + [3] * 4


def _brute_percentile(values, p, interpolate):
    s = sorted(values)
    n = len(s)
    if interpolate:
        h = Fraction(str(p)) * (n - 1)
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        return Fraction(s[lo]) + (Fraction(s[hi]) - Fraction(s[lo])) * (h - lo)
    return s[max(math.ceil(Fraction(str(p)) * n), 1) - 1]


@pytest.mark.parametrize("interpolate", [False, True])
def test_percentiles_match_brute_force(spark, interpolate):
    rng = random.Random(7)
    data = []
    for g in ["a", "b", None]:
        size = {"a": 3000, "b": 700, None: 50}[g]
        for _ in range(size):
            # heavy ties, a spike and a long tail
            v = rng.choice([rng.random() * 1e5, 77777.5, rng.lognormvariate(10, 2), float(rng.randint(0, 20))])
            data.append((g, v))
    data.append(("a", None))
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    probs = [0.01, 0.07, 0.5, 0.9, 0.99]
    got = exact_percentiles(df, "v", probs, ["g"], interpolate=interpolate)
    got = {(r["g"], r["p"]): r["value"] for r in got.collect()}
    for g in ["a", "b", None]:
        values = [v for k, v in data if k == g and v is not None]
        for p in probs:
            want = _brute_percentile(values, p, interpolate)
            have = got[(g, p)]
            if interpolate:
                assert float(have) == pytest.approx(float(want), rel=1e-12, abs=1e-9)
            else:
                assert have == want


def test_counted_values_match_plain_rows(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(rng.randint(0, 3), rng.random()) for _ in range(2000)],
                               "g int, v double")
    a = exact_percentiles(df, "v", [0.25, 0.5], ["g"]).select("g", "p", "value")
    counted = df.groupBy("g", "v").count()
    b = exact_percentiles(counted, "v", [0.25, 0.5], ["g"], weight="count").select("g", "p", "value")
    assert sorted(rows(a)) == sorted(rows(b))


def test_rounded_ratio_agrees_with_exact_decimals(spark):
    from kvartal.functions.numeric import rounded_ratio

    rng = random.Random(11)
    pairs = [(4000020.0, 40.0), (1000.0, 8.0), (2500.0, 0.04), (7.0, 0.0), (None, 3.0)]
    pairs += [(float(rng.randint(1, 90000) * 1000), rng.randint(100, 90000) / 100) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "p double, a double")
    checks = []
    for scale in (0, 2):
        for even in (False, True):
            fast = rounded_ratio("p", "a", scale, even)
            slow = (half_even if even else half_up)(exact_ratio("p", "a"), scale)
            checks.append(F.sum(F.when(~fast.eqNullSafe(slow), 1).otherwise(0)))
    assert rows(df.agg(*checks)) == [(0, 0, 0, 0)]


def test_medians_of_counted_measures_match_brute_force(spark):
    from kvartal.operators.percentiles import measure_counts, measure_percentiles

    rng = random.Random(5)
    data = [(g, rng.choice([None, float(rng.randint(0, 30)), rng.randint(100, 9999) / 100]))
            for g in range(40) for _ in range(rng.randint(1, 25))]
    df = spark.createDataFrame(data, "g int, v double")
    medians = measure_percentiles(measure_counts(df, ["v"], ["g"]), {"median": ("v", 0.5)}, ["g"], interpolate=True)
    got = {g: None for g, _ in data} | {r[0]: r[1] for r in medians.collect()}
    for g in {k for k, _ in data}:
        values = sorted(v for k, v in data if k == g and v is not None)
        if not values:
            assert got[g] is None
            continue
        want = (Fraction(str(values[(len(values) - 1) // 2])) + Fraction(str(values[len(values) // 2]))) / 2
        assert Fraction(str(got[g])) == want
