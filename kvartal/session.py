"""Session helpers: where durable intermediate data goes, and sensible defaults.

Everything a job persists (checkpoints, report tables, stream state) lives
under one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (a distributed file system path every executor can
reach). A folder is only chosen here when the session names none, which is
the case in local tests.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "kvartal-work"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for durable job data, setting it up if unset.

    Order of preference: ``spark.checkpoint.dir`` from the session conf, then
    the SparkContext's checkpoint directory, then a sub-folder of the SQL
    warehouse directory (which is shared storage on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # the context appends a random sub-folder; use its parent
            root = current.rsplit("/", 1)[0]
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK_SUBDIR}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    return shared_root(spark)


def materialize(df):
    """Checkpoint ``df`` into the shared folder, computing it only once.

    An eager checkpoint counts the rows and then writes them; caching first
    lets the write read the cached blocks instead of recomputing. The cache
    is released once the checkpoint files exist, and the returned DataFrame
    reads those files, so its lineage is cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Path of a job's folder under the shared root."""
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the reports are tuned for.

    AQE re-plans joins from runtime sizes (small aggregates become broadcast
    joins), coalesces tiny shuffle partitions and splits skewed ones. The
    session time zone is pinned so date arithmetic never depends on the host.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
