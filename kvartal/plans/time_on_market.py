"""Time on market: outlier trimming, closed listings, duration profiles.

The outlier thresholds are exact discrete percentiles over *all* dwellings,
taken before any other filter; moving a filter ahead of them changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import (
    CORE_CITY,
    TOWN,
    band_rank,
    duration_band,
    flag,
    region,
)
from kvartal.functions.numeric import MEASURE, exact_mean, mean_of_sum, percent, rounded_ratio
from kvartal.operators.percentiles import exact_percentiles, wide
from kvartal.operators.profiles import join_on_keys, segment_profile, share_of_total
from kvartal.operators.trimming import Rule, attach_bounds, discrete_bounds, keep_inside
from kvartal.sources.tables import Listings, join_on_id

# thresholds of the time-on-market analysis: output name -> (column, probability)
OUTLIER_BOUNDS = {
    "total_area_limit": ("total_area", 0.99),
    "rooms_limit": ("rooms", 0.99),
    "balcony_limit": ("balcony", 0.99),
    "ceiling_height_limit_h": ("ceiling_height", 0.99),
    "ceiling_height_limit_l": ("ceiling_height", 0.01),
    "floor_limit": ("floor", 0.99),
}

# the floor threshold is reported but, as in the original analysis, not applied
OUTLIER_RULES = (
    Rule("total_area", upper="total_area_limit", null_passes=False),
    Rule("rooms", upper="rooms_limit"),
    Rule("balcony", upper="balcony_limit"),
    Rule("ceiling_height", upper="ceiling_height_limit_h", lower="ceiling_height_limit_l"),
)

CLOSED_COLUMNS = ("id", "city", "total_area", "rooms", "balcony", "floor", "price_per_sq",
                  "region", "duration_category", "is_studio_apart", "is_with_parks")


def flat_outlier_bounds(m: Listings) -> DataFrame:
    """One row of exact discrete thresholds over all dwellings."""
    return discrete_bounds(m.flats, OUTLIER_BOUNDS)


def trimmed_flats(m: Listings) -> DataFrame:
    """Dwellings strictly inside every applied threshold."""
    return keep_inside(m.flats, flat_outlier_bounds(m), OUTLIER_RULES)


def trimmed_flat_ids(m: Listings) -> DataFrame:
    return trimmed_flats(m).select("id")


def closed_listings(m: Listings, settlement_type: str | None = TOWN,
                    core: str = CORE_CITY) -> DataFrame:
    """Closed, complete, outlier-free listings with unit price, region, band and flags.

    Dwellings are narrowed first (trim, then the settlement type through a
    broadcast join with the tiny type table), and only then joined to the
    advertisements on the unique ``id``.
    """
    types = m.settlement_type
    if settlement_type is not None:
        types = types.where(F.col("type") == settlement_type)
    flats = (trimmed_flats(m)
             .where(F.col("rooms").isNotNull() & F.col("balcony").isNotNull())
             .join(types, "type_id", "inner")
             .join(m.city, "city_id", "inner"))
    ads = m.advertisement.where(F.col("days_exposition").isNotNull()
                                & F.col("last_price").isNotNull())
    joined = join_on_id(ads, flats, tasks=m.join_tasks)
    return joined.select(
        "*",
        rounded_ratio("last_price", "total_area", 0, even=True).alias("price_per_sq"),
        region("city", core).alias("region"),
        duration_band("days_exposition").alias("duration_category"),
        flag(F.col("rooms") == 1).alias("is_studio_apart"),
        flag(F.col("parks_around3000").isNotNull()).alias("is_with_parks"),
    )


def closed_town_listings(m: Listings, settlement_type: str = TOWN,
                         core: str = CORE_CITY) -> DataFrame:
    return closed_listings(m, settlement_type, core).select(*CLOSED_COLUMNS)


def time_on_market_segments(m: Listings, settlement_type: str = TOWN,
                            core: str = CORE_CITY) -> DataFrame:
    """Profile of closed town listings by region and duration band."""
    prof = segment_profile(closed_listings(m, settlement_type, core),
                           ["region", "duration_category"], m.keep)
    return prof.orderBy(F.asc("region"), band_rank("duration_category"))


def settlement_type_segments(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """The same profile for every settlement type, grouped by type name."""
    prof = segment_profile(closed_listings(m, None, core), ["type", "duration_category"])
    return prof.orderBy(F.asc_nulls_last("type"), band_rank("duration_category"))


def outlier_trim_breakdown(m: Listings) -> DataFrame:
    """How many dwellings each threshold removes, alone and together."""
    rules = {rule.column: ~rule.passes() for rule in OUTLIER_RULES}
    any_fails = None
    for cond in rules.values():
        any_fails = cond if any_fails is None else (any_fails | cond)
    rules["all"] = any_fails
    flagged = attach_bounds(m.flats, flat_outlier_bounds(m))
    counts = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule_name"), F.col(name).cast("bigint").alias("failing"))
        for name in rules
    ])).alias("r")
    return counts.select("_rows", rows).select(
        "r.rule_name", "r.failing", percent(F.col("r.failing"), F.col("_rows"), 2).alias("share"))


def duration_band_counts(m: Listings) -> DataFrame:
    """Advertisements per time-on-market band; open listings form a NULL band."""
    bands = m.advertisement.select(
        duration_band("days_exposition", open_is_null=True).alias("duration_category"))
    counts = bands.groupBy("duration_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"))
    return (share_of_total(counts, "listings", "share", 2)
            .orderBy(F.asc_nulls_last(band_rank("duration_category"))))


def duration_percentiles_by_region(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Interpolated quartiles and 90th percentile of closed durations per region."""
    joined = (m.advertisement.where(F.col("days_exposition").isNotNull())
              .transform(lambda a: join_on_id(a, m.flats.select("id", "city_id"), tasks=m.join_tasks))
              .join(m.city, "city_id", "inner")
              .withColumn("region", region("city", core)))
    d = "days_exposition"
    q = F.percentile(d, [0.25, 0.5, 0.75, 0.9])
    out = joined.groupBy("region").agg(F.count(F.lit(1)).cast("bigint").alias("closed"),
                                       q.alias("_q"))
    return out.select("region", "closed", *[
        F.col("_q")[i].cast("double").alias(name)
        for i, name in enumerate(["p25", "p50", "p75", "p90"])
    ])


def time_on_market_by_rooms(m: Listings) -> DataFrame:
    """Closed listings per room count: count, mean days, interpolated quartiles."""
    joined = (m.advertisement.where(F.col("days_exposition").isNotNull())
              .transform(lambda a: join_on_id(a, m.flats.select("id", "rooms"), tasks=m.join_tasks)))
    d = "days_exposition"
    out = joined.groupBy("rooms").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed"),
        exact_mean(d, 1).alias("avg_days"),
        F.percentile(d, [0.25, 0.5, 0.75]).alias("_q"))
    return out.select("rooms", "closed", "avg_days", *[
        F.col("_q")[i].cast("double").alias(name)
        for i, name in enumerate(["p25_days", "p50_days", "p75_days"])
    ])


def closure_curve_by_year(m: Listings, limits: tuple[int, ...] = (30, 90, 180, 365)) -> DataFrame:
    """Per publication year, the share of listings removed within each limit."""
    d = F.col("days_exposition")
    a = m.advertisement.withColumn("pub_year", F.year("first_day_exposition"))
    return (a.groupBy("pub_year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                 *[percent(F.count_if(d.isNotNull() & (d <= lim)), F.count(F.lit(1)), 2)
                   .alias(f"within_{lim}") for lim in limits])
            .orderBy("pub_year"))


def days_on_market_by_price_band(m: Listings, bands: int = 5,
                                 core: str = CORE_CITY) -> DataFrame:
    """Time on market of closed listings per unit-price band within each region.

    Band ``b`` (1 to ``bands``) of a region holds its closed listings whose
    2-place unit price lies above the discrete ``(b-1)/bands`` percentile of
    the region's prices and at most at the ``b/bands`` one; band 1 starts at
    the region's cheapest listing. Listings tied at a cut stay in the lower
    band, so bands may differ in size, and a band no price falls into is
    absent.

    Listings are joined once and counted per price and duration; the cuts, the
    bands and their profiles come from these counts. Columns: region,
    price_band, listings, min_price_m2, max_price_m2, avg_days (half-up, 1
    place) and median_days (interpolated).
    """
    counts = (m.advertisement.where(F.col("days_exposition").isNotNull())
              .transform(lambda a: join_on_id(a, m.flats.select("id", "city_id", "total_area"), tasks=m.join_tasks))
              .join(m.city, "city_id", "inner")
              .select(region("city", core).alias("region"), "days_exposition",
                      rounded_ratio("last_price", "total_area", 2).alias("price_m2"))
              .groupBy("region", "price_m2", "days_exposition").agg(F.count(F.lit(1)).alias("times")))
    probs = {b / bands: f"_cut{b}" for b in range(1, bands)}
    cuts = wide(exact_percentiles(counts, "price_m2", list(probs), ["region"], weight="times"), ["region"], probs)
    band = F.lit(1)
    for name in probs.values():
        band = band + F.when(F.col("price_m2") > F.col(name), 1).otherwise(0)
    keys = ["region", "price_band"]
    banded = join_on_keys(counts, cuts, ["region"]).where(F.col("price_m2").isNotNull()).withColumn(
        "price_band", band.cast("int"))
    days = F.col("days_exposition").cast(MEASURE) * F.col("times").cast("decimal(15,0)")
    main = banded.groupBy(*keys).agg(
        F.sum("times").cast("bigint").alias("listings"),
        F.min("price_m2").alias("min_price_m2"),
        F.max("price_m2").alias("max_price_m2"),
        mean_of_sum(F.sum(days), F.sum("times"), 1).alias("avg_days"))
    median = wide(exact_percentiles(banded, "days_exposition", [0.5], keys, interpolate=True, weight="times"),
                  keys, {0.5: "median_days"})
    return join_on_keys(main, median, keys).withColumn("median_days", F.col("median_days").cast("double")).orderBy(*keys)


def removal_lag_by_settlement_type(m: Listings) -> DataFrame:
    """Interpolated quartiles of days on market of closed listings per
    settlement-type name and publication year.

    Durations have a bounded domain (whole days over a few years), so the
    built-in interpolated percentile keeps a value-count map per group and
    combines it map-side; a group holding most listings costs no more than
    its distinct durations. Columns: type, pub_year, closed, p25_days,
    p50_days, p75_days.
    """
    closed = (m.advertisement.where(F.col("days_exposition").isNotNull())
              .transform(lambda a: join_on_id(a, m.flats.select("id", "type_id"), tasks=m.join_tasks))
              .join(m.settlement_type, "type_id", "inner"))
    out = closed.groupBy("type", F.year("first_day_exposition").alias("pub_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("closed"),
        F.percentile("days_exposition", [0.25, 0.5, 0.75]).alias("_q"))
    return out.select("type", "pub_year", "closed", *[
        F.col("_q")[i].cast("double").alias(name)
        for i, name in enumerate(["p25_days", "p50_days", "p75_days"])
    ]).orderBy(F.asc_nulls_last("type"), "pub_year")
