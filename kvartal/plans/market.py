"""The market for the dashboard: listing by listing, drilled down, and valued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.calendar import removal_date
from kvartal.functions.labels import CORE_CITY, duration_band, region
from kvartal.functions.numeric import unit_price
from kvartal.operators.percentiles import exact_percentiles, measure_counts, measure_percentiles
from kvartal.operators.profiles import counted_total, counted_values, join_on_keys
from kvartal.sources.tables import Listings, join_on_id

MART_COLUMNS = ("id", "region", "city", "type", "first_day_exposition", "removal_date", "days_exposition",
                "duration_category", "last_price", "price_m2", "total_area", "rooms", "balcony",
                "ceiling_height", "floor", "parks_around3000")
# parts into which the open listings of one settlement and room count are spread
SPREAD = 64


def dashboard_listings(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Every advertised dwelling with names, labels, removal date and unit price.

    Unknown settlement and type keys keep their listing, with NULL names.
    """
    listed = m.advertised().join(m.city, "city_id", "left").join(m.settlement_type, "type_id", "left")
    return listed.withColumns({
        "region": region("city", core), "removal_date": removal_date(), "price_m2": unit_price(),
        "duration_category": duration_band("days_exposition", open_is_null=True)}).select(*MART_COLUMNS)


def market_drilldown(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Listings, open stock, median unit price and median days at four levels.

    Level 0 is the whole market, 1 each region, 2 region and settlement type,
    3 region, type and settlement. Values are counted once, by settlement and
    type key; names and levels are put to these counts. Columns finer than the
    level are NULL; the level tells them from names that are NULL themselves.
    """
    names = ["region", "type", "city"]
    listed = m.advertised().select("city_id", "type_id", unit_price().alias("price_m2"), "days_exposition")
    finest = (measure_counts(listed, ["price_m2", "days_exposition"], ["city_id", "type_id"])
              .join(m.city, "city_id", "inner").join(m.settlement_type, "type_id", "inner")
              .select(region("city", core).alias("region"), "type", "city", "measure", "value", "times"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(names)))).alias("level")
    keys = ["level", *names]
    counts = finest.select("*", levels).withColumns(
        {name: F.when(F.col("level") > i, F.col(name)) for i, name in enumerate(names)})
    listings = counted_total("days_exposition")
    main = counts.groupBy(*keys).agg(listings.alias("listings"),
                                     (listings - counted_values("days_exposition")).alias("open_listings"))
    medians = measure_percentiles(counts, {"median_price_m2": ("price_m2", 0.5), "median_days": ("days_exposition", 0.5)},
                                  keys, interpolate=True, few_groups=True)
    return join_on_keys(main, medians, keys).select(
        *keys, "listings", "open_listings", *[F.col(c).cast("double").alias(c) for c in ("median_price_m2", "median_days")])


def open_listing_valuation(m: Listings, window_days: int = 365) -> DataFrame:
    """The asking price of every open listing against like dwellings removed lately.

    Comparables have the same settlement key and rooms, a unit price, and were
    removed within ``window_days`` before the latest publication. Their median
    is taken from value counts per group and handed back to the single
    listings; a group's listings are spread over several tasks, as the core
    city holds many. Columns: id, price_m2, comparables, market_price_m2,
    price_ratio. Listings without comparables stay.
    """
    listed = join_on_id(m.advertisement, m.flats.select("id", "city_id", "rooms", "total_area"), tasks=m.join_tasks).withColumn("price_m2", unit_price())
    latest = m.advertisement.agg(F.max("first_day_exposition").alias("latest"))
    age = F.datediff("latest", removal_date())
    keys = ["city_id", "rooms"]
    removed = (listed.where(F.col("days_exposition").isNotNull() & F.col("city_id").isNotNull() & F.col("rooms").isNotNull())
               .crossJoin(F.broadcast(latest)).where((age >= 0) & (age < window_days)))
    market = exact_percentiles(removed, "price_m2", [0.5], keys, interpolate=True).select(
        *keys, F.col("n").alias("comparables"), F.col("value").cast("double").alias("market_price_m2"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    still_open = listed.where(F.col("days_exposition").isNull()).select(
        "id", *keys, "price_m2", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part"))
    theirs = market.withColumnsRenamed({k: f"_{k}" for k in [*keys, "part"]})
    # plain equality: a missing key has no comparables
    same = (still_open["city_id"] == theirs["_city_id"]) & (still_open["rooms"] == theirs["_rooms"]) & (
        still_open["part"] == theirs["_part"])
    return still_open.join(theirs, same, "left").select(
        "id", "price_m2", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"), "market_price_m2",
        F.when(F.col("market_price_m2") != 0, F.col("price_m2") / F.col("market_price_m2")).alias("price_ratio"))
