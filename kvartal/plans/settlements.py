"""Settlements outside the core city: cohort, scorecard, ranking and friends.

The regional cohort trims dwellings by exact 99th percentiles of area,
rooms and balconies taken over all dwellings (core city included), then
drops the core city by key. Settlements are grouped by *name*, so namesakes
merge and unknown keys share the NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.calendar import removal_date_rounded
from kvartal.functions.labels import CORE_CITY_ID
from kvartal.functions.numeric import (
    COUNT,
    FINE,
    exact_mean,
    half_even,
    half_up,
    percent,
    rounded_ratio,
    unit_price,
)
from kvartal.operators.percentiles import exact_percentiles, measure_counts, measure_percentiles
from kvartal.operators.profiles import counted_mean, counted_total, counted_values, join_on_keys, tiles
from kvartal.operators.trimming import Rule, discrete_bounds, keep_inside
from kvartal.sources.tables import Listings, join_on_id

REGIONAL_BOUNDS = {
    "total_area_limit": ("total_area", 0.99),
    "rooms_limit": ("rooms", 0.99),
    "balcony_limit": ("balcony", 0.99),
}

REGIONAL_RULES = (
    Rule("total_area", upper="total_area_limit", null_passes=False),
    Rule("rooms", upper="rooms_limit"),
    Rule("balcony", upper="balcony_limit"),
)

SCORECARD_COLUMNS = ("city", "count_pub", "count_rem", "share_removal", "avg_days_exposition",
                     "median_area", "avg_price_m2", "avg_rooms", "avg_balcony", "avg_floor")


def regional_cohort(m: Listings, exclude_city_id: str = CORE_CITY_ID) -> DataFrame:
    """Dwellings below the regional thresholds, outside the excluded key."""
    bounds = discrete_bounds(m.flats, REGIONAL_BOUNDS)
    kept = keep_inside(m.flats, bounds, REGIONAL_RULES)
    key = F.col("city_id")
    return kept.where(key.isNotNull() & (key != exclude_city_id))


def regional_cohort_flats(m: Listings, exclude_city_id: str = CORE_CITY_ID) -> DataFrame:
    return regional_cohort(m, exclude_city_id).select("id")


def enriched_regional_listings(m: Listings, exclude_city_id: str = CORE_CITY_ID) -> DataFrame:
    """Every cohort dwelling with its advertisement (if any), settlement name,
    month numbers and half-to-even integer unit price."""
    cohort = regional_cohort(m, exclude_city_id)
    joined = join_on_id(cohort, m.advertisement, "left", tasks=m.join_tasks).join(m.city, "city_id", "left")
    return joined.select(
        "id", "city", "first_day_exposition", "days_exposition",
        F.month("first_day_exposition").alias("month_pub"),
        F.month(removal_date_rounded()).alias("month_rem"),
        rounded_ratio("last_price", "total_area", 0, even=True).alias("price_per_sq"),
        "total_area", "rooms", "balcony", "floor")


def settlement_scorecard(m: Listings, exclude_city_id: str = CORE_CITY_ID,
                         removed_over: int = 50) -> DataFrame:
    """Volume, removal rate, speed and property measures per settlement name,
    for settlements with more than ``removed_over`` removals."""
    rows = enriched_regional_listings(m, exclude_city_id)
    counts = m.keep(measure_counts(rows, ["month_pub", "month_rem", "days_exposition", "total_area", "price_per_sq",
                                          "rooms", "balcony", "floor"], ["city"]))
    removed, published = counted_values("month_rem"), counted_values("month_pub")
    main = counts.groupBy("city").agg(
        published.alias("count_pub"),
        removed.alias("count_rem"),
        half_up(F.try_divide(removed.cast(COUNT), published.cast(COUNT)), 2).alias("share_removal"),
        counted_mean("days_exposition", 0).alias("avg_days_exposition"),
        counted_mean("price_per_sq", 1).alias("avg_price_m2"),
        counted_mean("rooms", 1).alias("avg_rooms"),
        counted_mean("balcony", 1).alias("avg_balcony"),
        counted_mean("floor", 1).alias("avg_floor"),
    ).where(F.col("count_rem") > removed_over)
    medians = measure_percentiles(counts, {"median_area": ("total_area", 0.5)}, ["city"], interpolate=True, few=True)
    return join_on_keys(main, medians, ["city"]).withColumn("median_area", half_even("median_area")).select(
        *SCORECARD_COLUMNS)


def settlement_activity_quartiles(m: Listings, exclude_city_id: str = CORE_CITY_ID,
                                  removed_over: int = 50, n_tiles: int = 4) -> DataFrame:
    """Activity tile of every qualifying settlement (1 = busiest)."""
    card = settlement_scorecard(m, exclude_city_id, removed_over)
    return card.select("city", "count_pub",
                       tiles("count_pub", "city", n_tiles).alias("activity_quartile"))


def settlement_ranking(m: Listings, exclude_city_id: str = CORE_CITY_ID, removed_over: int = 50,
                       n_tiles: int = 4, top: int = 15) -> DataFrame:
    """The busiest settlements: tiles over all qualifying ones, then the top ``top``."""
    card = settlement_scorecard(m, exclude_city_id, removed_over)
    ranked = card.select("*", tiles("count_pub", "city", n_tiles).alias("activity_quartile"))
    return ranked.orderBy(F.desc("count_pub"), F.asc_nulls_last("city")).limit(top)


def namesake_settlements(m: Listings) -> DataFrame:
    """Names held by several settlement keys, with the keys and their dwellings.

    The settlement table is small and fixed; the key map is broadcast by the
    planner and dwellings are counted with a partial aggregation.
    """
    names = (m.city.where(F.col("city").isNotNull())
             .groupBy("city")
             .agg(F.count_distinct("city_id").cast("bigint").alias("keys"),
                  F.array_sort(F.collect_set("city_id")).alias("city_ids"))
             .where(F.col("keys") >= 2))
    keymap = m.city.where(F.col("city").isNotNull()).join(names.select("city"), "city", "left_semi")
    counts = (m.flats.select("city_id").join(keymap, "city_id", "inner")
              .groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("flats")))
    return (names.join(counts, "city", "left").na.fill(0, ["flats"])
            .select("city", "keys", "city_ids", "flats").orderBy("city"))


def rooms_mix_by_settlement(m: Listings) -> DataFrame:
    """Share of dwellings by room count within each settlement key."""
    counts = m.flats.groupBy("city_id", "rooms").agg(F.count(F.lit(1)).cast("bigint").alias("flats"))
    total = F.sum("flats").over(Window.partitionBy("city_id"))
    return counts.select("city_id", "rooms", "flats", percent(F.col("flats"), total, 2).alias("share"))


def _priced_by_city(m: Listings) -> DataFrame:
    joined = join_on_id(m.advertisement.select("id", "first_day_exposition", "last_price"),
                        m.flats.select("id", "city_id", "total_area"), tasks=m.join_tasks).join(m.city, "city_id", "inner")
    return joined.withColumn("unit_price", unit_price())


def settlement_price_rank(m: Listings, min_listings: int = 100) -> DataFrame:
    """Settlements ranked by exact interpolated median unit price."""
    priced = _priced_by_city(m)
    med = exact_percentiles(priced, "unit_price", [0.5], ["city"], interpolate=True)
    kept = med.where(F.col("n") >= min_listings).select(
        "city", F.col("n").alias("priced"), half_up("value", 1).alias("median_price_m2"))
    return kept.select("*", F.rank().over(Window.orderBy(F.desc("median_price_m2")))
                       .cast("bigint").alias("price_rank")).orderBy("price_rank",
                                                                    F.asc_nulls_last("city"))


def top_settlements_by_unit_price(m: Listings, k: int = 10, min_listings: int = 50,
                                  exclude_city_id: str = CORE_CITY_ID) -> DataFrame:
    """The ``k`` settlements with the highest mean unit price (enough listings)."""
    priced = _priced_by_city(m).where(F.col("city_id") != exclude_city_id)
    agg = priced.groupBy("city").agg(
        F.count("unit_price").cast("bigint").alias("listings"),
        exact_mean("unit_price", 1, FINE).alias("avg_price_m2"))
    return (agg.where(F.col("listings") >= min_listings)
            .orderBy(F.desc("avg_price_m2"), F.asc_nulls_last("city")).limit(k))


def median_unit_price_by_settlement_year(m: Listings) -> DataFrame:
    """Median unit price and counts per settlement name and publication year."""
    priced = _priced_by_city(m).withColumn("pub_year", F.year("first_day_exposition"))
    keys = ["city", "pub_year"]
    counts = measure_counts(priced, ["unit_price"], keys)
    main = counts.groupBy(*keys).agg(counted_total("unit_price").alias("listings"),
                                     counted_values("unit_price").alias("priced"))
    out = join_on_keys(main, measure_percentiles(counts, {"median": ("unit_price", 0.5)}, keys, interpolate=True), keys)
    return out.select(*keys, "listings", "priced", half_up("median", 2).alias("median_price_m2"))
