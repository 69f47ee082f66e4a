"""Corpus operators applied to the tables of a data folder.

Every function takes the session and the folder, reads whole tables and returns
the operator's result in the form that downstream checks read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.credentials import find_credentials
from kvartal.llm.exact_dedup import exact_duplicates
from kvartal.llm.hard_negatives import mine_hard_negatives
from kvartal.llm.language_model import language_scores
from kvartal.llm.line_dedup import dedup_lines
from kvartal.llm.mixing import mix_sources
from kvartal.llm.near_dedup import near_duplicates
from kvartal.llm.nearest import nearest_neighbours
from kvartal.llm.packing import pack_documents
from kvartal.llm.phrases import collocations
from kvartal.llm.substring_dedup import remove_repeats
from kvartal.llm.toxicity import tag_toxicity, train_toxicity
from kvartal.llm.warc import read_warc, write_warc
from kvartal.llm.words import id_remainder
from kvartal.session import job_dir, run_id


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens."""
    return pack_documents(table(spark, base_dir, "documents"), with_ids=False)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that training takes from every document, and when."""
    return mix_sources(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC files and return what a reader finds there."""
    path = job_dir(spark, "archives", run_id())
    write_warc(table(spark, base_dir, "pages"), path)
    number = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_warc(spark, path, payloads=False).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids never serves for training."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, table(spark, base_dir, "labels"))
    return tag_toxicity(docs, model).select(
        "doc_id", (id_remainder("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of the ids is held out."""
    scores = language_scores(table(spark, base_dir, "documents"), id_remainder("doc_id") != 1)
    return scores.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    return remove_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without runs of lines that an earlier one has."""
    return dedup_lines(table(spark, base_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents")).drop("row")


def credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    return find_credentials(table(spark, base_dir, "documents"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; each seventh has its label moved by one, as noise."""
    vectors = table(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(table(spark, base_dir, "documents"))
