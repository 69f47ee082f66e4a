"""How long listings stay on the market, open ones included, and what goes with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY, region
from kvartal.functions.numeric import unit_price
from kvartal.operators.percentiles import measure_counts
from kvartal.operators.profiles import join_on_keys
from kvartal.operators.ranks import mean_ranks, range_starts
from kvartal.sources.tables import Listings, join_on_id

FEATURES = ("total_area", "rooms", "balcony", "ceiling_height", "floor", "parks_around3000", "price_m2")


def time_on_market_survival(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Share of listings still on the market after each number of days, per region.

    A removed listing counts until its last day; an open one until the latest
    publication, when observation ends, and then leaves the count unremoved.
    Listings are counted per day first; running totals and the running product
    go over these few rows. Columns: region, days, at_risk (listings observed
    for that long), removed (on that day), still_listed.
    """
    end = m.advertisement.agg(F.max("first_day_exposition").alias("_end"))
    open_days = F.datediff("_end", "first_day_exposition")
    removed_after = F.floor("days_exposition").cast("int")
    counts = (join_on_id(m.advertisement.select("id", "first_day_exposition", "days_exposition"),
                         m.flats.select("id", "city_id"), tasks=m.join_tasks)
              .join(m.city, "city_id", "inner").crossJoin(F.broadcast(end))
              .groupBy(region("city", core).alias("region"), F.coalesce(removed_after, open_days).alias("days"))
              .agg(F.count(F.lit(1)).alias("leaving"), F.count("days_exposition").alias("removed")))
    per_region = Window.partitionBy("region")
    later = per_region.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = per_region.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = 1 - F.col("removed") / F.col("at_risk")
    return (counts.withColumn("at_risk", F.sum("leaving").over(later)).where(F.col("removed") > 0)
            .select("region", "days", "at_risk", "removed", F.product(stays).over(earlier).alias("still_listed"))
            .orderBy("region", "days"))


def time_on_market_drivers(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Spearman's rank correlation of each property feature with days on market, per region.

    Closed listings are counted per pair of feature value and duration; ranks
    come from these counts, so no listing is sorted. Durations are days, of
    which there are few: their ranks are broadcast and added up per feature
    value, and only these sums go on. Columns: region, feature, listings (with a
    value), correlation (NULL where either side has only one distinct value).
    """
    closed = (join_on_id(m.advertisement.where(F.col("days_exposition").isNotNull()), m.flats, tasks=m.join_tasks)
              .join(m.city, "city_id", "inner")
              .select(region("city", core).alias("region"), "days_exposition", *FEATURES[:-1], unit_price().alias("price_m2")))
    # unknown values get no weight; a filter would have the pairs counted twice
    pairs = measure_counts(closed, FEATURES, ["region", "days_exposition"]).select(
        "region", F.col("measure").alias("feature"), F.col("days_exposition").alias("days"), "value",
        F.when(F.col("value").isNotNull(), F.col("times")).otherwise(0).alias("times"))
    keys = ["region", "feature"]
    # ranks always average to the middle of the group
    off_middle = F.col("mean_rank") - (F.col("group_rows") + 1) / 2
    days = mean_ranks(pairs, "days", "times", keys).select(*keys, "days", "times", off_middle.alias("y"))
    weighed = pairs.join(F.broadcast(days.drop("times")), [*keys, "days"]).withColumn("y", F.col("y") * F.col("times"))
    values = mean_ranks(weighed, "value", "times", keys, sums=["y"],
                        starts=range_starts(pairs, "value", "times", keys)).withColumn("x", off_middle)
    found = join_on_keys(
        values.groupBy(*keys).agg(F.max("group_rows").alias("listings"), F.sum(F.col("x") * F.col("y")).alias("xy"),
                                  F.sum(F.col("x") * F.col("x") * F.col("times")).alias("xx")),
        days.groupBy(*keys).agg(F.sum(F.col("y") * F.col("y") * F.col("times")).alias("yy")), keys)
    spread = F.sqrt("xx") * F.sqrt("yy")
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("xy"), spread)))
    return found.select(*keys, "listings", F.when(spread > 0, correlation).alias("correlation")).orderBy(*keys)
