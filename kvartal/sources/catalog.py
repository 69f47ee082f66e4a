"""Listing tables kept in the session catalog, the fact tables bucketed by ``id``.

Nearly every report joins dwellings to their advertisements on ``id``. Read
from plain Parquet folders, that join shuffles both fact tables. Written once
as catalog tables bucketed and sorted by ``id`` with the same bucket count,
both sides are already hash-partitioned on the key, so the sort-merge join
runs without an exchange on either side and every report saves its two
largest shuffles.

Pick the bucket count so one bucket file of the larger table holds roughly
256 MB to 1 GB; both fact tables must use the same count. The settlement
tables are small and are stored as plain catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.sources.tables import SCHEMAS, Listings, conform, read_table

FACT_TABLES = ("flats", "advertisement")


def _qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def bucket_listing_tables(spark: SparkSession, base_dir: str, database: str,
                          buckets: int) -> DataFrame:
    """Copy the four tables of ``base_dir`` into catalog database ``database``.

    ``flats`` and ``advertisement`` are bucketed and sorted by ``id`` into
    ``buckets`` buckets. Each is first repartitioned by ``id`` into the same
    number of partitions, which uses the same hash as the bucketing, so every
    write task produces exactly one file per bucket. Existing tables are
    never replaced: the write fails if a table already exists. Returns one
    row per table with the number of rows written.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in SCHEMAS:
        df = read_table(spark, base_dir, name)
        writer = (df.repartition(buckets, "id").write.bucketBy(buckets, "id").sortBy("id")
                  if name in FACT_TABLES else df.write)
        writer.format("parquet").mode("errorifexists").saveAsTable(_qualified(database, name))
    counts = [spark.table(_qualified(database, name)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in SCHEMAS]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def load_catalog_listings(spark: SparkSession, database: str) -> Listings:
    """The four listing tables from catalog database ``database``, with
    declared schemas (checked as for Parquet folders)."""
    return Listings(*(conform(spark.table(_qualified(database, name)), name)
                      for name in SCHEMAS))
