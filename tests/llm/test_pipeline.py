"""Corpus pipeline on a small folder of made-up documents with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from kvartal.llm.staging import row_numbers

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, row string, position int, "
             "_row int, _removed int, _position int, toxicity int, toxic_spans int")


def words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [words(60, n) for n in range(60)]
    for n in range(0, 60, 3):  # an invented word stands for an offending one
        texts[n] += " grumblefoo" * 3
    texts += [texts[1], texts[1].upper(), texts[2] + " more", None, "", " \n "]
    rows = [(n, text, "xx", None if n % 7 == 0 else f"s{n % 2}", len(text or ""), "own", 5, 1, 2, 3, 4, 5) for n, text in enumerate(texts)]
    spark.createDataFrame([*rows, rows[4], (None, words(60, 99), None, None, None, None, None, 1, 2, 3, 4, 5)], DOCUMENTS).repartition(
        3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n % 3 == 0)) for n in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), name)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    kept = docs.collect()
    clean = {n for n in range(60) if n % 3}
    found = {x.doc_id for x in kept}
    assert clean <= found
    assert not found & {*range(0, 60, 3), 60, 61, 62}  # offending ones and copies
    assert sum(x.doc_id == 4 for x in kept) == 1
    assert {x.row for x in kept} == {"own", None}
    assert {(x._row, x._removed, x._position, x.toxicity, x.toxic_spans) for x in kept} == {(1, 2, 3, 4, 5)}
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, folder)
    assert mixed.columns == docs.columns and {(x._row, x._position, x.toxicity) for x in mixed.collect()} == {(1, 3, 4)}


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {x.doc_id for x in pieces.select("doc_id").collect()} & set(range(60))


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_row_numbers_do_not_follow_the_cores(spark, folder):
    row_numbers(spark.read.parquet(f"{folder}/documents.parquet"))
    assert int(spark.conf.get("spark.sql.files.minPartitionNum")) > 0
