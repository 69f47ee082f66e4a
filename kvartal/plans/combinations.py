"""Combinations of property characteristics that sell unusually fast or slowly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY, region
from kvartal.sources.tables import Listings, join_on_id

CHARACTERISTICS = ("type", "rooms", "balcony", "floor", "parks_around3000", "area_from")
# width of an area class in square metres
AREA_STEP = 10


def time_on_market_combinations(m: Listings, min_percent: float = 1, core: str = CORE_CITY) -> DataFrame:
    """Median days on market of every frequent combination of characteristics, per region.

    A combination sets any of the characteristics to one value each; the others
    are NULL. Only those that at least ``min_percent`` percent of a region's
    closed listings meet are returned, so their number is bounded at any size.
    A value that is too rare by itself cannot be part of one and is blanked
    before combinations are formed from the counted listings, and days are
    counted for the frequent combinations alone. ``difference`` is the median's
    distance from that of the whole region.
    """
    area = F.col("total_area")
    closed = (join_on_id(m.advertisement.where(F.col("days_exposition").isNotNull()).select("id", "days_exposition"), m.flats, tasks=m.join_tasks)
              .join(m.city, "city_id", "inner").join(m.settlement_type, "type_id", "inner")
              .withColumns({"region": region("city", core), "area_from": area - F.pmod(area, F.lit(float(AREA_STEP)))}))
    counted = closed.groupBy("region", *CHARACTERISTICS, "days_exposition").agg(F.count(F.lit(1)).alias("times"))
    enough = F.col("listings") * 100 >= F.col("_all") * min_percent
    totals = F.broadcast(counted.groupBy("region").agg(F.sum("times").alias("_all")))
    value = lambda name: F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
    frequent = (counted.select("region", "times", F.inline(F.array(*map(value, CHARACTERISTICS)))).where("value IS NOT NULL")
                .groupBy("region", "name", "value").agg(F.sum("times").alias("listings")).join(totals, "region").where(enough)
                .groupBy("region").agg(F.collect_set(F.struct("name", "value")).alias("_frequent")))
    kept = counted.join(totals, "region").join(F.broadcast(frequent), "region", "left").select(
        "region", "_all", "days_exposition", "times",
        *[F.when(F.array_contains("_frequent", value(c)), F.col(c)).alias(c) for c in CHARACTERISTICS])
    cells = kept.groupBy("region", "_all", *CHARACTERISTICS, "days_exposition").agg(F.sum("times").alias("times"))
    # each bit of a choice sets one characteristic; a missing value cannot be set
    missing = sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(CHARACTERISTICS)), F.lit(0))
    choices = F.filter(F.sequence(F.lit(0), F.lit((1 << len(CHARACTERISTICS)) - 1)), lambda s: s.bitwiseAND(missing) == 0)
    keys = ["region", "_all", *CHARACTERISTICS]
    combined = lambda rows: rows.withColumn("_choice", F.explode(choices)).withColumns(
        {c: F.when(F.col("_choice").bitwiseAND(1 << i) != 0, F.col(c)) for i, c in enumerate(CHARACTERISTICS)})
    # which combinations are frequent does not depend on days; a struct compares missing values as equal
    combination = F.struct("region", *CHARACTERISTICS).alias("_combination")
    common = (combined(cells.groupBy(*keys).agg(F.sum("times").alias("times")))
              .groupBy(*keys).agg(F.sum("times").alias("listings")).where(enough).select(combination))
    met = (combined(cells).withColumn("_combination", combination).join(F.broadcast(common), "_combination", "left_semi")
           .groupBy(*keys, "days_exposition").agg(F.sum("times").alias("times")))
    medians = met.groupBy(*keys).agg(F.sum("times").cast("bigint").alias("listings"),
                                     F.percentile("days_exposition", 0.5, F.col("times")).alias("median_days"))
    whole = F.max(F.when(F.coalesce(*[F.col(c).cast("string") for c in CHARACTERISTICS]).isNull(), F.col("median_days")))
    return medians.select("region", *CHARACTERISTICS, "listings", "median_days",
                          (F.col("median_days") - whole.over(Window.partitionBy("region"))).alias("difference"))
