"""First look at the market: coverage, types, durations, prices, properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY
from kvartal.functions.numeric import (
    MEASURE,
    exact_mean,
    mean_of_sum,
    percent,
    rounded_ratio,
)
from kvartal.operators.percentiles import exact_percentiles, measure_counts, measure_percentiles, wide
from kvartal.operators.profiles import counted_mean, join_on_keys
from kvartal.sources.tables import Listings

# measures of the property profile: output suffix and column
PROFILE_MEASURES = (
    ("area", "total_area"),
    ("rooms", "rooms"),
    ("balcony", "balcony"),
    ("ceiling_height", "ceiling_height"),
    ("floor", "floor"),
)


def listing_date_range(m: Listings) -> DataFrame:
    """First and last publication date (``max_id`` holds a date)."""
    d = F.col("first_day_exposition")
    return m.advertisement.agg(F.min(d).alias("min_d"), F.max(d).alias("max_id"))


def listings_by_settlement_type(m: Listings) -> DataFrame:
    """Distinct advertised listings per settlement-type name, largest first.

    Names group exactly as stored; the type table is tiny and is broadcast
    by the planner from its file size.
    """
    joined = m.advertised().join(m.settlement_type, "type_id", "inner")
    return (joined.groupBy("type")
            .agg(F.count_distinct("id").cast("bigint").alias("adv"))
            .orderBy(F.desc("adv"), F.asc_nulls_last("type")))


def time_on_market_stats(m: Listings) -> DataFrame:
    """Min, max, exact mean (2 places) and interpolated median of durations."""
    d = "days_exposition"
    return m.advertisement.agg(
        F.min(d).alias("min"), F.max(d).alias("max"), exact_mean(d, 2).alias("sred"),
        F.percentile(d, 0.5).cast("double").alias("mediana"))


def closed_listing_share(m: Listings) -> DataFrame:
    """Percentage of advertisements with a known duration (removed ones)."""
    return m.advertisement.agg(
        percent(F.count("days_exposition"), F.count(F.lit(1)), 2).alias("percent_sold"))


def core_city_share(m: Listings, city: str = CORE_CITY) -> DataFrame:
    """Percentage of dwellings with a known settlement that lie in ``city``."""
    joined = m.flats.join(m.city, "city_id", "inner")
    return joined.agg(
        percent(F.count_if(F.col("city") == city), F.count(F.lit(1)), 2).alias("spb_share"))


def unit_price_stats(m: Listings) -> DataFrame:
    """Min, max, mean and discrete median of the per-row unit price (2 places).

    The listings are joined once and counted per rounded price; extremes, the
    exact mean and the median all come from these counts.
    """
    counts = m.keep(m.advertised()
                    .select(rounded_ratio("last_price", "total_area", 2).alias("pr"))
                    .groupBy("pr").agg(F.count(F.lit(1)).alias("c")))
    median = exact_percentiles(counts, "pr", [0.5], weight="c")
    priced = F.when(F.col("pr").isNotNull(), F.col("c"))
    main = counts.agg(F.min("pr").alias("min_pr"), F.max("pr").alias("max_pr"),
                      mean_of_sum(F.sum(F.col("pr").cast(MEASURE) * priced), F.sum(priced), 2).alias("avg_pr"))
    return join_on_keys(main, median.select(F.col("value").alias("mediana")), [])


def property_profile(m: Listings) -> DataFrame:
    """Extremes, exact mean, discrete median and 99th percentile of five
    dwelling measures over advertised dwellings, from one count of their values."""
    joined = m.advertised()
    types = dict(joined.dtypes)
    counts = m.keep(measure_counts(joined, [column for _, column in PROFILE_MEASURES]))
    main, wanted, order = [], {}, []
    for name, column in PROFILE_MEASURES:
        value = F.when(F.col("measure") == column, F.col("value"))
        main += [F.min(value).cast(types[column]).alias(f"min_{name}"),
                 F.max(value).cast(types[column]).alias(f"max_{name}"),
                 counted_mean(column, 2).alias(f"avg_{name}")]
        wanted |= {f"mediana_{name}": (column, 0.5), f"perc99_{name}": (column, 0.99)}
        order += [f"min_{name}", f"max_{name}", f"avg_{name}",
                  *[F.col(f"{p}_{name}").cast(types[column]).alias(f"{p}_{name}") for p in ("mediana", "perc99")]]
    return join_on_keys(counts.agg(*main), measure_percentiles(counts, wanted, few=True), []).select(*order)


def ceiling_height_profile_by_type(m: Listings) -> DataFrame:
    """Coverage, discrete 1st/50th/99th percentiles and implausible entries of
    ceiling height per settlement-type name."""
    joined = m.flats.join(m.settlement_type, "type_id", "inner")
    h = F.col("ceiling_height")
    main = joined.groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("flats"),
        F.count(h).cast("bigint").alias("measured"),
        F.count_if((h < 2) | (h > 6)).cast("bigint").alias("implausible"))
    pct = wide(exact_percentiles(joined, "ceiling_height", [0.01, 0.5, 0.99], ["type"]),
               ["type"], {0.01: "p01", 0.5: "p50", 0.99: "p99"})
    out = join_on_keys(main, pct, ["type"])
    return out.select("type", "flats", "measured", F.col("p01").cast("double"),
                      F.col("p50").cast("double"), F.col("p99").cast("double"), "implausible")
