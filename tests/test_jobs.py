"""Jobs with side effects or tolerances: refresh, quality gate, schema checks,
linear models and approximate aggregates."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kvartal import jobs
from kvartal.plans import refresh
from kvartal.session import job_dir
from kvartal.sources.sinks import publish_tables, read_published, source_key
from kvartal.sources.tables import SchemaMismatch, read_table
from tests.fixtures import golden_listings, make_listings, rows


def test_published_tables_survive_a_failed_run(spark, scratch_dir):
    root = str(scratch_dir / "reports")
    publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(5)})
    failing = spark.range(4).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish_tables(spark, root, {"a": spark.range(10), "b": failing})
    assert read_published(spark, root, "a").count() == 3
    assert read_published(spark, root, "b").count() == 5
    publish_tables(spark, root, {"a": spark.range(7), "b": spark.range(1)})
    assert read_published(spark, root, "a").count() == 7
    assert read_published(spark, root, "b").count() == 1


def test_dashboard_refresh_writes_every_report(spark, scratch_dir):
    m = golden_listings(spark)
    root = str(scratch_dir / "dashboard")
    out = dict(rows(refresh.refresh_dashboard(spark, m, root)))
    assert set(out) == set(refresh.DASHBOARD_REPORTS)
    for name, build in refresh.DASHBOARD_REPORTS.items():
        written = read_published(spark, root, name)
        assert written.count() == out[name]
        assert written.dtypes == build(m).dtypes


def test_dashboard_reports_share_their_reads(spark, scratch_dir, monkeypatch):
    m = golden_listings(spark)
    # repeated dwellings and advertisements count as often as in each report alone
    m = make_listings(spark, rows(m.flats.union(m.flats.where("id < 5"))), rows(m.advertisement.union(m.advertisement.where("id in (2, 8)"))))
    stored = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    seen, before = {}, stored()

    def publish(spark, root, reports, **options):
        seen.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in reports.items()})
        return publish_tables(spark, root, reports, **options)

    monkeypatch.setattr(refresh, "publish_tables", publish)
    root = str(scratch_dir / "dashboard")
    refresh.refresh_dashboard(spark, m, root)
    assert stored() == before
    assert all("InMemoryTableScan" in plan for plan in seen.values())
    for name, build in refresh.DASHBOARD_REPORTS.items():
        assert sorted(rows(read_published(spark, root, name)), key=str) == sorted(rows(build(m)), key=str)


def test_missing_column_fails_the_load(spark, scratch_dir):
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()),
                             "city": pa.array(["a", "b"])}), scratch_dir / "city.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(scratch_dir), "city")
    pq.write_table(pa.table({"type_id": pa.array([1, 2], pa.int64()),
                             "type": pa.array(["a", "b"])}), scratch_dir / "settlement_type.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(scratch_dir), "settlement_type")


def test_quality_gate_writes_clean_rows_and_quarantine(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    result = jobs.listing_quality_gate(spark, folder)
    gated = rows(result)
    root = job_dir(spark, "quality_gate", source_key(folder))
    listings = read_published(spark, root, "listings")
    clean, quarantine = (listings.where(F.col("gate") == part) for part in ("clean", "quarantine"))
    assert "clean" not in listings.columns and "last_price" in listings.columns
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert clean.count() == sum(1 for r in gated if r[1])
    assert quarantine.count() == sum(1 for r in gated if not r[1])
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_quality_gate_of_empty_tables(spark, scratch_dir):
    m = make_listings(spark)
    for name in ("flats", "advertisement", "city", "settlement_type"):
        m.table(name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert rows(jobs.listing_quality_gate(spark, str(scratch_dir))) == []


def _tables(folder):
    con = duckdb.connect()
    for t in ("flats", "advertisement", "city", "settlement_type"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _lstsq(con, sql):
    data = np.array(con.execute(sql).fetchall(), dtype=float)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    return np.linalg.lstsq(x, y, rcond=None)[0]


def test_days_on_market_model_matches_least_squares(spark, data_dir):
    folder = data_dir / "sf0.01"
    want = _lstsq(_tables(folder), """
        SELECT a.days_exposition, f.total_area, f.rooms, f.floor, a.last_price / f.total_area,
               CASE WHEN c.city = 'Санкт-Петербург' THEN 1 ELSE 0 END,
               CASE WHEN f.balcony > 0 THEN 1 ELSE 0 END
        FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
        WHERE a.days_exposition IS NOT NULL AND f.total_area > 0 AND f.rooms IS NOT NULL
          AND f.floor IS NOT NULL AND a.last_price IS NOT NULL""")
    got = [r[1] for r in rows(jobs.days_on_market_model(spark, str(folder)))]
    assert got == pytest.approx(list(want), rel=1e-6, abs=1e-9)


def test_unit_price_model_matches_least_squares(spark, data_dir):
    folder = data_dir / "sf0.01"
    want = _lstsq(_tables(folder), """
        SELECT ln(a.last_price / f.total_area),
               CASE WHEN c.city = 'Санкт-Петербург' THEN 1 ELSE 0 END,
               f.rooms, f.total_area, f.ceiling_height, year(a.first_day_exposition) - 2015
        FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
        WHERE a.last_price > 0 AND f.total_area > 0 AND f.rooms IS NOT NULL
          AND f.ceiling_height IS NOT NULL""")
    got = [r[1] for r in rows(jobs.unit_price_model(spark, str(folder)))]
    assert got == pytest.approx(list(want), rel=1e-6, abs=1e-9)


def test_approximate_aggregates_stay_within_their_bounds(spark, data_dir):
    folder = data_dir / "sf0.01"
    con = _tables(folder)
    exact = dict(con.execute("""
        SELECT t.type, count(DISTINCT a.id) FROM advertisement a JOIN flats f ON f.id = a.id
        JOIN settlement_type t ON t.type_id = f.type_id GROUP BY t.type""").fetchall())
    for t, est in rows(jobs.approx_distinct_listings_by_type(spark, str(folder))):
        assert abs(est - exact[t]) <= 0.05 * exact[t]

    prices = {}
    for t, up in con.execute("""
        SELECT t.type, a.last_price / f.total_area FROM advertisement a JOIN flats f ON f.id = a.id
        JOIN settlement_type t ON t.type_id = f.type_id
        WHERE f.total_area <> 0 AND a.last_price IS NOT NULL""").fetchall():
        prices.setdefault(t, []).append(up)
    for t, priced, *qs in rows(jobs.approx_unit_price_quantiles(spark, str(folder))):
        values = sorted(prices[t])
        n = len(values)
        assert priced == n
        for p, q in zip((0.1, 0.5, 0.9), qs):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, "an approximate percentile must be an observed value"
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
