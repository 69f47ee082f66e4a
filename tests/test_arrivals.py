"""Arrival-order report against a row-by-row walk over the file in order."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kvartal.plans.arrivals import LAG_BANDS, late_arrival_report, read_in_arrival_order


def _brute_force(path):
    days = pq.read_table(path, columns=["first_day_exposition"]).column(0).to_pylist()
    latest, out = None, {}
    for d in days:
        lag = 0 if latest is None or d is None else max((latest - d).days, 0)
        for label, lo, hi in LAG_BANDS:
            if (lo is None or lag >= lo) and (hi is None or lag <= hi):
                n, mn, mx = out.get(label, (0, lag, lag))
                out[label] = (n + 1, min(mn, lag), max(mx, lag))
                break
        if d is not None:
            latest = d if latest is None else max(latest, d)
    return out


@pytest.mark.parametrize("block_rows", [1_000_000, 997, 64])
def test_late_arrivals_match_a_sequential_walk(spark, data_dir, block_rows):
    folder = data_dir / "sf0.01"
    got = late_arrival_report(read_in_arrival_order(spark, str(folder)), block_rows=block_rows)
    got = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert got == _brute_force(folder / "advertisement.parquet")


def test_files_arrive_in_modification_order(spark, data_dir, scratch_dir):
    import os

    rows = pq.read_table(data_dir / "sf0.01" / "advertisement.parquet")
    half = rows.num_rows // 2
    folder = scratch_dir / "advertisement.parquet"
    folder.mkdir()
    # the file named first arrives last
    pq.write_table(rows.slice(half), folder / "part-a.parquet")
    pq.write_table(rows.slice(0, half), folder / "part-b.parquet")
    os.utime(folder / "part-b.parquet", (1_000_000_000, 1_000_000_000))
    os.utime(folder / "part-a.parquet", (1_000_000_100, 1_000_000_100))
    got = late_arrival_report(read_in_arrival_order(spark, str(scratch_dir)), block_rows=997)
    got = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert got == _brute_force(data_dir / "sf0.01" / "advertisement.parquet")
