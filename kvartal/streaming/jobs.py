"""Streaming jobs over the advertisement table.

Each job reads advertisements as a stream, runs to the end of the data that
is available, and returns its result as a batch DataFrame read back from
the sink. Running a job again resumes from its checkpoint: rows already
processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.plans.seasonality import (
    SEASONALITY_COLUMNS,
    calendar_columns,
    month_pairs,
    seasonality_from_pairs,
)
from kvartal.sources.tables import ADVERTISEMENT, join_on_id, read_table
from kvartal.streaming.core import (
    latest_snapshot,
    read_if_there,
    read_stream,
    run_available,
    stream_home,
    write_batch,
)

ADVERTISEMENT_COLUMNS = tuple(f.name for f in ADVERTISEMENT.fields)


def ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Append one micro-batch to the listing table; NULL ids go to quarantine.

    Rows carry their batch id and arrival position so a later copy of an id
    wins when the table is read. Each write reads the batch's files itself: a
    first run takes the whole table as one batch, too large to be kept.
    """
    rows = batch.where(F.col("id").isNotNull()).select(
        *ADVERTISEMENT_COLUMNS, F.lit(batch_id).cast("bigint").alias("_batch"), "_arrival")
    write_batch(rows, table, batch_id)
    bad = batch.where(F.col("id").isNull()).select(
        *ADVERTISEMENT_COLUMNS, F.lit("null_id").alias("reason"))
    write_batch(bad, quarantine, batch_id)


def read_listing_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested listings, one row per id, the latest arrival winning.

    Merge-on-read: ``max`` over (batch, arrival, row) is a partial
    aggregation keyed by the unique id, so no group is large.
    """
    raw = read_if_there(spark, table)
    if raw is None:
        return spark.createDataFrame([], ADVERTISEMENT)
    latest = raw.groupBy("id").agg(F.max(F.struct(
        F.col("_batch").alias("b"), F.col("_arrival").alias("a"),
        *[F.col(c) for c in ADVERTISEMENT_COLUMNS if c != "id"])).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c)
                                 for c in ADVERTISEMENT_COLUMNS if c != "id"])


def advertisement_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate streamed advertisements and append them exactly once."""
    home = stream_home(spark, "advertisement_ingest", base_dir)
    table, quarantine = f"{home}/listings", f"{home}/quarantine"
    run_available(read_stream(spark, base_dir, "advertisement", with_arrival=True),
                  f"{home}/checkpoint",
                  lambda df, bid: ingest_batch(df, bid, table, quarantine))
    return read_listing_table(spark, table)


def read_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    home = stream_home(spark, "advertisement_ingest", base_dir)
    rejected = read_if_there(spark, f"{home}/quarantine")
    if rejected is None:
        return spark.createDataFrame([], "id bigint, first_day_exposition date, "
                                         "days_exposition double, last_price double, reason string")
    return rejected.drop("batch")


def _snapshot_job(spark: SparkSession, base_dir: str, job: str, aggregated: DataFrame,
                  finish, schema: str) -> DataFrame:
    """Run a complete-mode aggregation; each micro-batch writes ``finish(state)``."""
    home = stream_home(spark, job, base_dir)
    snaps = f"{home}/snapshots"
    run_available(aggregated, f"{home}/checkpoint",
                  lambda df, bid: write_batch(finish(df), snaps, bid), output_mode="complete")
    return latest_snapshot(spark, snaps, schema)


def streaming_daily_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running publications and closed listings per publication day.

    No watermark: a late row still updates its own day. The state holds one
    row per calendar day, so it stays small whatever the volume.
    """
    ads = read_stream(spark, base_dir, "advertisement")
    daily = ads.groupBy(F.col("first_day_exposition").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("published"),
        F.count("days_exposition").cast("bigint").alias("closed"))
    return _snapshot_job(spark, base_dir, "daily_publications", daily, lambda df: df,
                         "day date, published bigint, closed bigint").orderBy("day")


def streaming_monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly seasonality report, kept current as advertisements arrive.

    The stream keeps decimal sums per (publication month, removal month)
    pair, at most 156 rows of state; every micro-batch rebuilds the report
    from them with the same code as the batch report.
    """
    ads = read_stream(spark, base_dir, "advertisement")
    flats = read_table(spark, base_dir, "flats").select("id", "total_area")
    pairs = month_pairs(calendar_columns(join_on_id(ads, flats)))
    schema = ("pub_rank bigint, publication_month string, publication_count bigint, "
              "pub_share double, avg_price double, avg_area double, rem_rank bigint, "
              "removal_month string, removal_count bigint, rem_share double, "
              "avg_price_rem double, avg_area_rem double")
    out = _snapshot_job(spark, base_dir, "monthly_seasonality", pairs, seasonality_from_pairs,
                        schema)
    return out.select(*SEASONALITY_COLUMNS).orderBy("publication_month")


def streaming_settlement_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running publications, removals and open listings per settlement key."""
    ads = read_stream(spark, base_dir, "advertisement")
    flats = read_table(spark, base_dir, "flats").select("id", "city_id")
    d = F.col("days_exposition")
    activity = join_on_id(ads, flats).groupBy("city_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("published"),
        F.count(d).cast("bigint").alias("removed"),
        F.count_if(d.isNull()).cast("bigint").alias("open"))
    return _snapshot_job(spark, base_dir, "settlement_activity", activity, lambda df: df,
                         "city_id string, published bigint, removed bigint, open bigint"
                         ).orderBy(F.asc_nulls_last("city_id"))
