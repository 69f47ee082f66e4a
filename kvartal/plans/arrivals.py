"""Arrival order of advertisements: rows published earlier than rows already seen.

Arrival order is the order in which the table's files were written (file
modification time, then file name on a tie), then row position in the file. For each row, the latest publication date among all
earlier rows is needed. That prefix maximum is computed without sorting the
table into one task: rows are cut into blocks of consecutive positions,
each block's maximum is aggregated, a running maximum over the (few) block
summaries gives each block's starting value, and a window bounded to one
block finishes the job. A block never exceeds ``block_rows`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal.sources.tables import conform, table_path

BLOCK_ROWS = 1_000_000

# lag bands in days: label, inclusive lower bound, inclusive upper bound
LAG_BANDS = (
    ("in_order", None, 0),
    ("1-30 days", 1, 30),
    ("31-90 days", 31, 90),
    ("91-365 days", 91, 365),
    ("over 365 days", 366, None),
)


def read_in_arrival_order(spark: SparkSession, base_dir: str,
                          name: str = "advertisement") -> DataFrame:
    """Read a table with ``_mtime``, ``_file`` and ``_pos`` columns giving its
    arrival order."""
    raw = spark.read.parquet(table_path(base_dir, name))
    body = conform(raw, name)
    meta = raw.select(F.col("_metadata.file_modification_time").alias("_mtime"),
                      F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_pos"), *body.columns)
    return meta


def prior_latest_date(df: DataFrame, date: str = "first_day_exposition",
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_prior_max``: the latest ``date`` among rows that arrived earlier."""
    blocked = df.withColumn("_block", F.floor(F.col("_pos") / block_rows))
    # files in arrival order: modification time when known, then name
    file_order = ["_mtime", "_file"] if "_mtime" in df.columns else ["_file"]
    blocks = blocked.groupBy(*file_order, "_block").agg(F.max(date).alias("_bmax"))
    before = Window.orderBy(*file_order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", F.max("_bmax").over(before).alias("_start"))
    within = Window.partitionBy("_file", "_block").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    return (blocked.join(starts, ["_file", "_block"], "inner")
            .withColumn("_prior_max", F.greatest(F.col("_start"), F.max(date).over(within))))


def late_arrival_report(df: DataFrame, date: str = "first_day_exposition",
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Advertisements by how many days they lag the latest date already seen.

    ``in_order`` counts rows that are not behind any earlier row.
    """
    lagged = prior_latest_date(df, date, block_rows).withColumn(
        "lag_days", F.greatest(F.datediff("_prior_max", date), F.lit(0)))
    lag = F.coalesce(F.col("lag_days"), F.lit(0))
    band = None
    for label, lo, hi in LAG_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    order = F.array_position(F.array(*[F.lit(b[0]) for b in LAG_BANDS]), F.col("lag_band"))
    return (lagged.withColumn("lag_band", band)
            .groupBy("lag_band")
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                 F.min(lag).cast("int").alias("min_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days"))
            .orderBy(order))
