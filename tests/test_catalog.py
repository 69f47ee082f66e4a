"""Catalog tables bucketed by id: same reports, no shuffle of the fact tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException

from kvartal.plans import seasonality, settlements, time_on_market
from kvartal.sources.catalog import bucket_listing_tables, load_catalog_listings
from kvartal.sources.tables import load_listings

REPORTS = [
    time_on_market.time_on_market_segments,
    seasonality.monthly_seasonality,
    settlements.settlement_scorecard,
]


@pytest.fixture(scope="module")
def bucketed(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    database = f"listings_{uuid.uuid4().hex[:8]}"
    counts = dict(tuple(r) for r in bucket_listing_tables(spark, folder, database, 8).collect())
    return folder, database, counts


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_copies_every_row(spark, bucketed):
    folder, _, counts = bucketed
    plain = load_listings(spark, folder)
    assert counts == {name: plain.table(name).count()
                      for name in ("flats", "advertisement", "city", "settlement_type")}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_match_the_parquet_tables(spark, bucketed, report):
    folder, database, _ = bucketed
    got = _sorted(report(load_catalog_listings(spark, database)))
    assert got == _sorted(report(load_listings(spark, folder)))


def test_fact_join_needs_no_exchange(spark, bucketed, capsys):
    _, database, _ = bucketed
    capsys.readouterr()
    load_catalog_listings(spark, database).advertised().explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan


def test_existing_tables_are_never_replaced(spark, bucketed):
    folder, database, _ = bucketed
    with pytest.raises(AnalysisException):
        bucket_listing_tables(spark, folder, database, 8)


def test_jobs_read_a_catalog_source(spark, bucketed):
    from kvartal import jobs

    folder, database, _ = bucketed
    got = _sorted(jobs.settlement_ranking(spark, f"catalog:{database}"))
    assert got == _sorted(jobs.settlement_ranking(spark, folder))
