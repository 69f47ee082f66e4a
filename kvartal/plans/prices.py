"""Price per square metre: per listing, distributions, regional comparisons.

Unit price is ``last_price / total_area``, NULL when either is missing or the
area is 0. Where a report rounds it, the division is done in decimals so
ties round as exact arithmetic says; unrounded prices stay doubles.
Counts, means and medians of one report come from the same count of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY, flag, region
from kvartal.functions.numeric import (
    COUNTED_FINE,
    half_up,
    percent,
    rounded_ratio,
    unit_price,
)
from kvartal.operators.percentiles import exact_percentiles, measure_counts, measure_percentiles
from kvartal.operators.profiles import counted_mean, counted_total, counted_values, join_on_keys
from kvartal.sources.tables import Listings

DECILES = tuple(d / 10 for d in range(1, 10))
EXACT_PROBS = (0.01, 0.5, 0.99)
MEDIAN = {"median": ("unit_price", 0.5)}


def listing_unit_price(m: Listings) -> DataFrame:
    """Unit price of each advertised dwelling under the three roundings in use."""
    return m.advertised().select(
        "id",
        rounded_ratio("last_price", "total_area", 2).alias("price_m2_2dp"),
        rounded_ratio("last_price", "total_area", 0).alias("price_m2_int"),
        rounded_ratio("last_price", "total_area", 0, even=True).alias("price_m2_even"))


def _regional_prices(m: Listings, core: str = CORE_CITY) -> DataFrame:
    joined = m.advertised().join(m.city, "city_id", "inner")
    return joined.withColumn("region", region("city", core)).withColumn("unit_price", unit_price())


def unit_price_deciles_by_region(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Exact discrete deciles of the 2-place unit price per region."""
    prices = _regional_prices(m, core).withColumn(
        "price2", rounded_ratio("last_price", "total_area", 2))
    long = exact_percentiles(prices, "price2", DECILES, ["region"])
    return long.select("region", F.round(F.col("p") * 10).cast("int").alias("decile"),
                       F.col("value").cast("double").alias("price_m2")).orderBy("region", "decile")


def unit_price_histogram(m: Listings, width: float = 10000.0, core: str = CORE_CITY) -> DataFrame:
    """Listings per ``width``-rouble unit-price bucket and region."""
    prices = _regional_prices(m, core).where(F.col("unit_price").isNotNull())
    bucket = (F.floor(F.col("unit_price") / width) * width).cast("double")
    return (prices.groupBy("region", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"))
            .orderBy("region", "bucket_start"))


def parks_price_premium(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Unit price of dwellings with and without a recorded parks count, per region."""
    prices = (_regional_prices(m, core).where(F.col("unit_price").isNotNull())
              .withColumn("with_parks", flag(F.col("parks_around3000").isNotNull())))
    keys = ["region", "with_parks"]
    counts = measure_counts(prices, ["unit_price"], keys)
    main = counts.groupBy(*keys).agg(counted_total("unit_price").alias("listings"),
                                     counted_mean("unit_price", 1, COUNTED_FINE).alias("avg_price_m2"))
    out = join_on_keys(main, measure_percentiles(counts, MEDIAN, keys, interpolate=True), keys)
    return out.select(*keys, "listings", "avg_price_m2",
                      half_up("median", 1).alias("median_price_m2")).orderBy(*keys)


def yearly_price_trend_by_region(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Mean and median unit price, listings and closure share per region and year."""
    prices = _regional_prices(m, core).withColumn("pub_year", F.year("first_day_exposition"))
    keys = ["region", "pub_year"]
    counts = measure_counts(prices, ["unit_price", "days_exposition"], keys)
    main = counts.groupBy(*keys).agg(
        counted_total("unit_price").alias("listings"),
        counted_mean("unit_price", 1, COUNTED_FINE).alias("avg_price_m2"),
        percent(counted_values("days_exposition"), counted_total("days_exposition"), 2).alias("closed_share"))
    out = join_on_keys(main, measure_percentiles(counts, MEDIAN, keys, interpolate=True), keys)
    return out.select(*keys, "listings", "avg_price_m2", half_up("median", 1).alias(
        "median_price_m2"), "closed_share").orderBy(*keys)


def exact_percentiles_at_scale(m: Listings, probs: tuple[float, ...] = EXACT_PROBS) -> DataFrame:
    """Exact discrete percentiles of the unrounded unit price per settlement key, for any group size."""
    priced = m.advertised().select("city_id", unit_price().alias("unit_price"))
    long = exact_percentiles(priced, "unit_price", probs, ["city_id"])
    return long.select("city_id", "p", F.col("n").alias("priced"),
                       F.col("value").cast("double").alias("value")).orderBy(
        F.asc_nulls_last("city_id"), "p")
