"""Shares and means just below a tie are rounded once."""

from __future__ import annotations

from pyspark.sql import functions as F

from kvartal.__main__ import start_session
from kvartal.functions.numeric import COUNTED_FINE, exact_mean, mean_of_sum, percent
from kvartal.operators.profiles import counted_mean


def test_share_and_mean_just_below_a_tie(spark):
    # 1 of 20,001 is 0.00499975 percent
    assert spark.range(1).select(percent(F.lit(1), F.lit(20001), 2)).first()[0] == 0.0
    assert spark.range(1).select(percent(F.lit(1), F.lit(20000), 2)).first()[0] == 0.01
    total = F.lit("1000.0000").cast("decimal(38,4)")
    assert spark.range(1).select(mean_of_sum(total, F.lit(200001), 2)).first()[0] == 0.0
    rows = spark.range(20001).select(F.when(F.col("id") == 0, 1000.0).otherwise(0.0).alias("x"))
    assert rows.agg(exact_mean("x", 1)).first()[0] == 0.0


def test_mean_price_of_a_large_market(spark):
    # the prices of these 50 million listings add up to more than a single price can hold
    counts = spark.createDataFrame([("price", 100000.25, 40_000_000), ("price", 90000.5, 10_000_000)],
                                   "measure string, value double, times bigint")
    assert counts.agg(counted_mean("price", 1, COUNTED_FINE)).first()[0] == 98000.3


def test_command_line_keeps_submitted_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert start_session("again").conf.get("spark.sql.shuffle.partitions") == before
