"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.session import job_dir, run_id


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared job folder and read it back.

    The returned DataFrame has no lineage beyond those files, so a lost
    executor costs only the tasks it was running. The folder is new for every
    call and is left to the retention rule of the shared folder.
    """
    path = job_dir(df.sparkSession, "staged", f"{name}-{run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_numbers(df: DataFrame) -> Column:
    """A number for every row of a stored table, the same one at every read.

    The numbers follow the way files are split, and Spark splits them by the
    cores it has at that moment. The session keeps the present count, unless it
    has one already, so losing an executor between two reads changes no number.
    """
    spark, setting = df.sparkSession, "spark.sql.files.minPartitionNum"
    if not spark.conf.get(setting, None):
        spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()
