"""Turn raw documents into packed training sequences, one stored stage after another.

Every stage gets what its predecessor kept. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.jobs import table
from kvartal.llm.line_dedup import dedup_lines
from kvartal.llm.mixing import mix_sources
from kvartal.llm.near_dedup import near_duplicates
from kvartal.llm.packing import pack_documents
from kvartal.llm.staging import row_numbers, staged
from kvartal.llm.toxicity import tag_toxicity, train_toxicity


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = {"doc_id", "text", "source", "n_chars"}


def keeping_columns(stage: Stage) -> Stage:
    """Give columns that no stage reads other names while ``stage`` works, so they never clash with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"carried {i}" for i, c in enumerate(docs.columns) if c not in READ}
        left = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return left.withColumnsRenamed({new: old for old, new in names.items()})

    return run_stage


@keeping_columns
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, judging by the labelled ones."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return tag_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


@keeping_columns
def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents of which nothing is left."""
    left = dedup_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeping_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    kept = near_duplicates(docs).where("kept").select(F.col("row").alias("_row"))
    return docs.withColumn("_row", row_numbers(docs)).join(kept, "_row", "left_semi").select(docs.columns)


@keeping_columns
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    readings = mix_sources(docs).select(F.col("row").alias("_row"), F.explode("positions").alias("_position"))
    return (docs.withColumn("_row", row_numbers(docs)).join(readings.hint("merge"), "_row")
            .orderBy("_position", "_row").select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
