"""Shared streaming plumbing: sources, run-to-completion, snapshot sinks.

Sinks are written from ``foreachBatch`` into a folder per micro-batch id.
Spark replays a failed micro-batch with the same id, and the replay
overwrites that folder, so every batch lands exactly once. Stream state and
source offsets live in a checkpoint under the session's shared folder, so a
stopped job resumes where it left off.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.session import job_dir
from kvartal.sources.tables import SCHEMAS, table_path

# bump when the layout of stream outputs changes, so old state is not reused
LAYOUT_VERSION = "v1"


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source (stable across restarts)."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return job_dir(spark, "streams", job, LAYOUT_VERSION, digest)


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None,
                with_arrival: bool = False) -> DataFrame:
    """Stream the files of table ``name`` in ``base_dir`` with its declared schema.

    Files named ``<name>.parquet`` or ``<name>-<anything>.parquet`` are picked
    up as they appear; if ``<name>.parquet`` is a folder of part files, new
    files in that folder are. With ``with_arrival`` the rows carry ``_arrival``, a
    struct (file modification time, file name, row position) that orders
    rows by arrival, also within one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(base_dir, name)
    if _is_folder(spark, folder):
        # a table written as a folder of part files: stream the folder itself
        stream = reader.load(folder)
    else:
        stream = reader.option("pathGlobFilter", f"{name}{{,-*}}.parquet").load(
            base_dir.rstrip("/"))
    if with_arrival:
        stream = stream.select("*", F.struct(
            F.col("_metadata.file_modification_time").alias("time"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("row")).alias("_arrival"))
    return stream


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Any other trouble, such as a damaged file, is an error.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of Parquet part files (not a single file)."""
    table = read_if_there(spark, path)
    marker = path.rstrip("/").rsplit("/", 1)[-1] + "/"
    return table is not None and any(marker in f for f in table.inputFiles())


def run_available(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "append",
                  name: str | None = None) -> None:
    """Process everything available now through ``on_batch`` and stop."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows (a replay overwrites)."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def latest_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of the newest snapshot written by :func:`write_batch`."""
    snaps = read_if_there(spark, root)
    if snaps is None:
        return spark.createDataFrame([], schema)
    newest = snaps.agg(F.max("batch").alias("_newest"))
    return snaps.join(F.broadcast(newest), F.col("batch") == F.col("_newest")).drop(
        "batch", "_newest")
