"""Streaming jobs: restarts, late files, repeated ids and the NULL-id quarantine.

Advertisements here are made up for the tests. Files are dropped into a
fresh folder between runs, as an upstream system would deliver them.
"""

from __future__ import annotations

import time
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kvartal.plans.seasonality import monthly_seasonality
from kvartal.sources.tables import ADVERTISEMENT, FLATS, Listings
from kvartal.streaming import jobs as streams
from tests.fixtures import CITIES, TYPES, rows

ADS_SCHEMA = pa.schema([("id", pa.int64()), ("first_day_exposition", pa.date32()),
                        ("days_exposition", pa.float64()), ("last_price", pa.float64())])
FLATS_SCHEMA = pa.schema([("id", pa.int64()), ("city_id", pa.string()), ("type_id", pa.string()),
                          ("total_area", pa.float64()), ("rooms", pa.int32()),
                          ("balcony", pa.float64()), ("ceiling_height", pa.float64()),
                          ("floor", pa.int32()), ("parks_around3000", pa.float64())])

FIRST = [
    (1, date(2018, 1, 5), 10.0, 3000000.0),
    (2, date(2018, 1, 6), None, 4000000.0),
    (3, date(2018, 2, 1), 45.0, 5000000.0),
    (None, date(2018, 2, 2), 3.0, 1000000.0),
    (4, date(2018, 3, 9), 100.5, 6100000.0),
]
# arrives later: a repeated id with new values, a late row for January, another NULL id
SECOND = [
    (3, date(2018, 2, 1), 50.0, 4800000.0),
    (5, date(2018, 1, 5), 31.0, 2500000.0),
    (None, date(2018, 4, 1), None, 900000.0),
]
FLAT_ROWS = [
    (1, "6X8I", "T0", 40.0, 1, 0.0, 2.6, 2, None),
    (2, "C001", "T0", 50.0, 2, 1.0, 2.6, 3, 1.0),
    (3, "C001", "T0", 60.0, 2, 1.0, 2.6, 4, None),
    (4, None, "T0", 70.0, 3, 2.0, 2.6, 5, None),
    (5, "C002", "T1", 45.5, 1, 0.0, 2.6, 1, None),
]


def _write(path, schema, data):
    cols = list(zip(*data)) if data else [[] for _ in schema]
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(schema, cols)}, schema=schema), path)


@pytest.fixture()
def feed(scratch_dir):
    _write(scratch_dir / "flats.parquet", FLATS_SCHEMA, FLAT_ROWS)
    _write(scratch_dir / "advertisement.parquet", ADS_SCHEMA, FIRST)
    return scratch_dir


def _deliver_second(folder):
    time.sleep(0.05)
    _write(folder / "advertisement-0002.parquet", ADS_SCHEMA, SECOND)


def test_ingest_keeps_no_copy_of_a_batch(spark, feed, monkeypatch):
    kept = []
    write = streams.write_batch

    def checked(df, root, batch_id):
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        write(df, root, batch_id)
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size())

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(streams, "write_batch", checked)
    assert streams.advertisement_stream_ingest(spark, str(feed)).count() == 4
    assert len(kept) == 4 and max(kept) <= before


def test_ingest_exactly_once_with_upsert_and_quarantine(spark, feed):
    first = sorted(rows(streams.advertisement_stream_ingest(spark, str(feed))))
    assert first == sorted(r for r in FIRST if r[0] is not None)
    assert len(rows(streams.read_quarantine(spark, str(feed)))) == 1

    _deliver_second(feed)
    second = sorted(rows(streams.advertisement_stream_ingest(spark, str(feed))))
    want = {r[0]: r for r in FIRST + SECOND if r[0] is not None}
    assert second == sorted(want.values())
    assert dict((r[0], r) for r in second)[3] == SECOND[0]

    again = sorted(rows(streams.advertisement_stream_ingest(spark, str(feed))))
    assert again == second
    quarantined = rows(streams.read_quarantine(spark, str(feed)))
    assert sorted(r[-1] for r in quarantined) == ["null_id", "null_id"]


def test_repeated_id_within_one_run_keeps_the_later_file(spark, feed):
    _deliver_second(feed)
    out = dict((r[0], r) for r in rows(streams.advertisement_stream_ingest(spark, str(feed))))
    assert out[3] == SECOND[0]


def test_daily_publications_count_late_rows_once(spark, feed):
    streams.streaming_daily_publications(spark, str(feed))
    _deliver_second(feed)
    streams.streaming_daily_publications(spark, str(feed))
    out = rows(streams.streaming_daily_publications(spark, str(feed)))
    expected = {}
    for _, day, days, _ in FIRST + SECOND:
        pub, closed = expected.get(day, (0, 0))
        expected[day] = (pub + 1, closed + (days is not None))
    assert sorted(out) == sorted((d, p, c) for d, (p, c) in expected.items())


def test_streamed_seasonality_equals_the_batch_report(spark, feed):
    streams.streaming_monthly_seasonality(spark, str(feed))
    _deliver_second(feed)
    streamed = rows(streams.streaming_monthly_seasonality(spark, str(feed)))
    m = Listings(spark.createDataFrame(FLAT_ROWS, FLATS),
                 spark.createDataFrame(FIRST + SECOND, ADVERTISEMENT),
                 spark.createDataFrame(CITIES, "city_id string, city string"),
                 spark.createDataFrame(TYPES, "type_id string, type string"))
    assert streamed == rows(monthly_seasonality(m))


def test_settlement_activity_after_restart(spark, feed):
    streams.streaming_settlement_activity(spark, str(feed))
    _deliver_second(feed)
    out = rows(streams.streaming_settlement_activity(spark, str(feed)))
    city = {r[0]: r[1] for r in FLAT_ROWS}
    expected = {}
    for ad_id, _, days, _ in FIRST + SECOND:
        if ad_id is None:
            continue
        pub, rem, opened = expected.get(city[ad_id], (0, 0, 0))
        expected[city[ad_id]] = (pub + 1, rem + (days is not None), opened + (days is None))
    assert sorted(out, key=str) == sorted(((k, *v) for k, v in expected.items()), key=str)


def test_ingest_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    table = scratch_dir / "advertisement.parquet"
    table.mkdir()
    _write(table / "part-00000.parquet", ADS_SCHEMA, FIRST)
    out = sorted(rows(streams.advertisement_stream_ingest(spark, str(scratch_dir))))
    assert out == sorted(r for r in FIRST if r[0] is not None)
    _write(table / "part-00001.parquet", ADS_SCHEMA, SECOND)
    out = dict((r[0], r) for r in rows(streams.advertisement_stream_ingest(spark, str(scratch_dir))))
    assert out[3] == SECOND[0] and 5 in out
