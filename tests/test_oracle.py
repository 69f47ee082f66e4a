"""Every report with reference SQL against DuckDB over the same Parquet tables.

Runs on the sf0.01 tables and on the small odd copy with NULLs and repeats.
Rows are compared as multisets; doubles to a relative 1e-9.
"""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from kvartal import jobs
from kvartal.plans.sql import available, load_sql
from kvartal.streaming import jobs as streams

TABLES = ("flats", "advertisement", "city", "settlement_type")
DATASETS = ("sf0.01", "odd")


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v)
                 if not isinstance(v, (int, float)) else (1, v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sortable(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, (int, float)):
            out.append((1, float(v)))
        elif isinstance(v, date):
            out.append((2, v.toordinal()))
        else:
            out.append((3, str(v)))
    return tuple(out)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        folder = data_dir.parent / request.param
    if not folder.exists():
        pytest.skip(f"{request.param} tables not found")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    want = [tuple(_norm(v) for v in r) for r in con.execute(load_sql(name)).fetchall()]
    df = _job(name)(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert len(df.columns) == len(want[0]) if want else True
    got_s, want_s = sorted(got, key=_sortable), sorted(want, key=_sortable)
    bad = [(g, w) for g, w in zip(got_s, want_s)
           if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
