"""Refreshing the dashboard tables.

All ten listing reports are computed and written as one run of versioned
tables (see ``kvartal.sources.sinks``): a rerun replaces every report whole,
and a failed run leaves the previous version of each report readable. The
reports share one read and one shuffle of the dwellings and advertisements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.plans import exploratory, seasonality, settlements, time_on_market
from kvartal.sources.sinks import publish_tables, run_table_path
from kvartal.sources.tables import Listings

# the dashboard's reports, by table name
DASHBOARD_REPORTS: dict[str, Callable[[Listings], DataFrame]] = {
    "listing_date_range": exploratory.listing_date_range,
    "listings_by_settlement_type": exploratory.listings_by_settlement_type,
    "time_on_market_stats": exploratory.time_on_market_stats,
    "closed_listing_share": exploratory.closed_listing_share,
    "core_city_share": exploratory.core_city_share,
    "unit_price_stats": exploratory.unit_price_stats,
    "property_profile": exploratory.property_profile,
    "time_on_market_segments": time_on_market.time_on_market_segments,
    "monthly_seasonality": seasonality.monthly_seasonality,
    "settlement_ranking": settlements.settlement_ranking,
}


@contextmanager
def shared_reads(spark: SparkSession, m: Listings) -> Iterator[Listings]:
    """The listings for several reports: both fact tables are read, dealt out and sorted by ``id`` once.

    Joins on ``id`` then need no shuffle or sort. Spark does not reuse a shuffle
    that starts from stored rows, so counts that a report reads several times
    are stored too. All of it waits on the executors' disks, as shuffled rows
    do, leaves the memory to the reports, and is dropped at the end.
    """
    stored: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        stored.append(df.persist(StorageLevel.DISK_ONLY))
        return stored[-1]

    tasks = m.join_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        flats, advertisement = (keep(table.repartition(tasks, "id").sortWithinPartitions("id"))
                                for table in (m.flats, m.advertisement))
        yield replace(m, flats=flats, advertisement=advertisement, join_tasks=None, keep=keep)
    finally:
        for df in stored:
            df.unpersist()


def refresh_dashboard(spark: SparkSession, m: Listings, root: str, prefix: str | None = None) -> DataFrame:
    """Write every report under ``root``; return ``report_name, row_count``.

    With a ``prefix``, readers find each report as ``<prefix>_<report>`` in the catalog.
    The row counts are read back from the committed tables.
    """
    names = {name: f"{prefix}_{name}" for name in DASHBOARD_REPORTS} if prefix else None
    with shared_reads(spark, m) as shared:
        run = publish_tables(spark, root, {name: build(shared) for name, build in DASHBOARD_REPORTS.items()}, names=names)
    counts = None
    for name in DASHBOARD_REPORTS:
        c = spark.read.parquet(run_table_path(root, run, name)).agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts
