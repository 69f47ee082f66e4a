"""Approximate aggregates for fast dashboards.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so memory per group stays fixed whatever the
data size. Groups themselves are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.numeric import unit_price
from kvartal.sources.tables import Listings, join_on_id

# relative standard deviation of the distinct-count sketch
DISTINCT_RSD = 0.01
# quantile sketch accuracy: rank error at most n / accuracy
QUANTILE_ACCURACY = 10_000


def approx_distinct_listings_by_type(m: Listings, rsd: float = DISTINCT_RSD) -> DataFrame:
    joined = m.advertised().join(m.settlement_type, "type_id", "inner")
    return (joined.groupBy("type")
            .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("adv_estimate"))
            .orderBy(F.desc("adv_estimate"), F.asc_nulls_last("type")))


def approx_unit_price_quantiles(m: Listings, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    joined = (m.advertised().join(m.settlement_type, "type_id", "inner")
              .withColumn("unit_price", unit_price())
              .where(F.col("unit_price").isNotNull()))
    out = joined.groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("priced"),
        F.percentile_approx("unit_price", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return out.select("type", "priced", *[F.col("_q")[i].alias(n)
                                          for i, n in enumerate(["p10", "p50", "p90"])])


def approx_median_days_by_settlement(m: Listings, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    closed = (m.advertisement.where(F.col("days_exposition").isNotNull())
              .transform(lambda a: join_on_id(a, m.flats.select("id", "city_id"), tasks=m.join_tasks)))
    return closed.groupBy("city_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed"),
        F.percentile_approx("days_exposition", 0.5, accuracy).cast("double").alias("median_days"))
