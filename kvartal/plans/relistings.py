"""Dwellings that are offered again: sale attempts and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.calendar import removal_date
from kvartal.functions.labels import CORE_CITY, region
from kvartal.operators.percentiles import exact_percentiles
from kvartal.operators.profiles import join_on_keys
from kvartal.plans.quality import DWELLING_ATTRIBUTES
from kvartal.sources.tables import Listings


def sale_attempts(m: Listings, max_gap_days: int = 90) -> DataFrame:
    """Join back-to-back listings of one dwelling into attempts to sell it.

    Listings with equal attributes are one dwelling; without an area each is
    its own. A listing opens a new attempt if it starts more than
    ``max_gap_days`` after the latest end of all earlier ones; an open listing
    never ends. Columns: first_id (the attempt's first listing), listings,
    started, ended and days, NULL while any listing is open.
    """
    start = F.col("first_day_exposition")
    dwelling = [*DWELLING_ATTRIBUTES, "single"]
    listed = m.advertised().select(
        "id", *DWELLING_ATTRIBUTES, F.when(F.col("total_area").isNull(), F.col("id")).alias("single"),
        start.alias("start"), removal_date().alias("end"))
    in_order = Window.partitionBy(*dwelling).orderBy("start", "id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.coalesce("end", F.lit("9999-12-31").cast("date"))).over(earlier)
    opens = F.when(F.datediff("start", latest) <= max_gap_days, 0).otherwise(1)
    attempts = listed.withColumn("opens", opens).withColumn(
        "attempt", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ended = F.when(F.count("end") == F.count(F.lit(1)), F.max("end"))
    return attempts.groupBy(*dwelling, "attempt").agg(
        F.min(F.struct("start", "id"))["id"].alias("first_id"), F.count(F.lit(1)).alias("listings"),
        F.min("start").alias("started"), ended.alias("ended")).select(
        "first_id", "listings", "started", "ended", F.datediff("ended", "started").alias("days"))


def price_change_between_relistings_by_region(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Share of repeated listings that ask less than the one before, and the median change.

    Each listing of a dwelling is compared with the one directly before it, if
    both have a price and the earlier is above 0. Columns: region, pub_year
    (of the later listing), relistings, cheaper_share and median_change, both
    in percent and unrounded.
    """
    listed = m.advertised().where(F.col("total_area").isNotNull()).join(m.city, "city_id", "inner")
    before = F.lag("last_price").over(Window.partitionBy(*DWELLING_ATTRIBUTES).orderBy("first_day_exposition", "id"))
    keys = ["region", "pub_year"]
    changes = (listed.withColumn("before", before).where((F.col("before") > 0) & F.col("last_price").isNotNull())
               .select(region("city", core).alias("region"), F.year("first_day_exposition").alias("pub_year"),
                       (100 * (F.col("last_price") - F.col("before")) / F.col("before")).alias("change"))
               .groupBy(*keys, "change").agg(F.count(F.lit(1)).alias("times")))
    cheaper = F.sum(F.when(F.col("change") < 0, F.col("times")).otherwise(0))
    main = changes.groupBy(*keys).agg(F.sum("times").alias("relistings"),
                                      (100 * cheaper / F.sum("times")).alias("cheaper_share"))
    median = exact_percentiles(changes, "change", [0.5], keys, interpolate=True, weight="times")
    return join_on_keys(main, median.select(*keys, F.col("value").cast("double").alias("median_change")), keys).orderBy(*keys)
