"""Writing report tables so that readers never see a half-written version.

Each run writes its tables into a fresh folder ``runs/<run_id>/<table>``.
Only after every table of the run is complete does the run append one row to
the ``_commits`` log (an append is an atomic job commit of new files).
Readers resolve the newest committed run, so a failed or interrupted run
leaves the previous version of every table readable, and a rerun replaces
each table whole. Older runs are left in place for readers still using them.

A table can also be found under a fixed name in the session catalog: a view
that is switched to the new run after its commit, in one step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvartal.session import run_id as new_run_id


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def run_table_path(root: str, run: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run}/{table}"


def source_key(source: str) -> str:
    """A readable name for a source folder or database that no other source shares."""
    source = source.rstrip("/")
    label = re.sub(r"\W", "_", source.rsplit("/", 1)[-1].rsplit(":", 1)[-1])
    return f"{label}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                   fmt: str = "parquet", names: Mapping[str, str] | None = None,
                   partition_by: Sequence[str] = ()) -> str:
    """Write every table of one run, then commit the run; return its id.

    ``names`` gives tables a fixed name in the catalog, where readers find the
    newest committed version. ``partition_by`` splits each table into folders
    by these columns, so that a filter on them reads only its own part.
    """
    run = new_run_id()
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(run_table_path(root, run, name))
    commit = spark.createDataFrame([(run, sorted(tables))], "run_id string, tables array<string>")
    commit.coalesce(1).write.mode("append").parquet(_commits_path(root))
    for table, name in (names or {}).items():
        newest = run_table_path(root, latest_run_id(spark, root), table)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {fmt}.`{newest}`")
    return run


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """One-row DataFrame holding the newest committed run id (lazy)."""
    return spark.read.parquet(_commits_path(root)).agg(F.max("run_id").alias("run_id"))


def latest_run_id(spark: SparkSession, root: str) -> str | None:
    return latest_run(spark, root).first()["run_id"]


def read_published(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
                   schema: StructType | None = None) -> DataFrame:
    """Read the newest committed version of ``table``.

    A partitioned table without rows has no files to take a schema from and needs ``schema``.
    """
    run = latest_run_id(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return read_run(spark, root, run, table, fmt, schema)


def read_run(spark: SparkSession, root: str, run: str, table: str, fmt: str = "parquet",
             schema: StructType | None = None) -> DataFrame:
    """Read ``table`` as one run wrote it."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(run_table_path(root, run, table))
