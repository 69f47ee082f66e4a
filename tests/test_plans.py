"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning at the scan, and shuffle joins between the two fact tables."""

from __future__ import annotations

import re

import pytest

from kvartal import jobs
from kvartal.sources import tables
from tests.fixtures import golden_listings, rows

LAZY_REPORTS = [
    "listing_date_range", "listings_by_settlement_type", "time_on_market_stats",
    "closed_listing_share", "core_city_share", "property_profile", "time_on_market_segments",
    "monthly_seasonality", "settlement_ranking", "cohort_monthly_seasonality",
    "open_listings_at_month_end", "listing_integrity_report", "monthly_listing_volume",
    "settlement_type_segments", "enriched_regional_listings", "late_arrival_report",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_is_jvm_only_without_cartesian_products(spark, folder, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, folder), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "CartesianProduct"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, folder, capsys):
    plan = _plan(jobs.time_on_market_segments(spark, folder), capsys)
    assert "IsNotNull(days_exposition)" in plan and "IsNotNull(last_price)" in plan
    # the advertisement scan reads only what the report needs
    assert "ReadSchema: struct<id:bigint,days_exposition:double,last_price:double>" in plan


def test_year_filter_is_a_pushed_date_range(spark, folder, capsys):
    plan = _plan(jobs.seasonal_cohort_ids(spark, folder), capsys)
    assert "GreaterThanOrEqual(first_day_exposition,2015-01-01)" in plan
    assert "LessThan(first_day_exposition,2019-01-01)" in plan


def test_fact_tables_join_by_shuffle(spark, folder, capsys):
    plan = _plan(jobs.listings_by_settlement_type(spark, folder), capsys)
    assert "SortMergeJoin" in plan


def _fact_joins(plan: str) -> int:
    # tree lines read "SortMergeJoin <type> (<node id>)"; detail lines do not
    return len(re.findall(r"SortMergeJoin \w+ \(\d+\)", plan))


@pytest.mark.parametrize("name", ["monthly_seasonality", "open_listings_by_settlement_month",
                                  "publication_activity", "listings_by_settlement_type"])
def test_listings_are_joined_once(spark, folder, name, capsys):
    assert _fact_joins(_plan(getattr(jobs, name)(spark, folder), capsys)) == 1


def _executed_fact_joins(df) -> int:
    """Joins on ``id`` that ran; an exchange read again counts once."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("SortMergeJoin [id#")


def test_cohort_seasonality_joins_twice_only_for_its_bounds(spark, folder):
    # once for the price and area bounds over all listings, once for the cohort
    assert _executed_fact_joins(jobs.cohort_monthly_seasonality(spark, folder)) == 2


@pytest.mark.parametrize("name", ["time_on_market_segments", "settlement_scorecard", "unit_price_stats", "property_profile",
                                  "yearly_price_trend_by_region", "parks_price_premium", "market_drilldown",
                                  "time_on_market_drivers"])
def test_counts_and_medians_share_one_join(spark, folder, name):
    assert _executed_fact_joins(getattr(jobs, name)(spark, folder)) == 1


@pytest.mark.parametrize("name", ["listings_by_settlement_type", "market_drilldown"])
def test_tasks_of_a_large_join_follow_the_number_of_listings(spark, scratch_dir, name, capsys, monkeypatch):
    m = golden_listings(spark)
    for table in tables.SCHEMAS:
        m.table(table).write.parquet(f"{scratch_dir}/{table}.parquet")
    report = lambda: getattr(jobs, name)(spark, str(scratch_dir))
    few = rows(report())
    monkeypatch.setattr(tables, "FEW_LISTINGS", 10)
    monkeypatch.setattr(tables, "LISTINGS_PER_TASK", 1)
    assert set(re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", _plan(report(), capsys))) == {"16"}
    assert sorted(rows(report()), key=str) == sorted(few, key=str)


def test_drilldown_shuffles_the_values_once_for_all_levels(spark, folder, capsys):
    exchanges = re.findall(r"hashpartitioning\((.*)\)", _plan(jobs.market_drilldown(spark, folder), capsys))
    assert any("value#" in keys for keys in exchanges)
    assert not any("value#" in keys and "level#" in keys for keys in exchanges)


def test_days_are_counted_for_frequent_combinations_only(spark, folder, capsys):
    assert "LeftSemi" in _plan(jobs.time_on_market_combinations(spark, folder), capsys)
