"""Streams and incremental loads: reruns change nothing and streams equal their batch form."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from tripmart import storage
from tripmart.operators import cleaning
from tripmart.schemas import RAW_COLUMNS, TRIP_FILE_FIELDS
from tripmart.streaming import incremental, ingest

FILE_NAMES = [f for f, _, _ in TRIP_FILE_FIELDS]


def land(spark, folder, name, rows):
    """Write trips as one landed file with the file field names."""
    df = raw_frame(spark, rows).toDF(*FILE_NAMES)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_ingest_takes_each_file_once(spark, scratch):
    run = uuid.uuid4().hex[:8]
    landing = f"{scratch}/landing_{run}"
    checkpoint = storage.new_work_dir(spark, "ingest_test")
    land(spark, landing, "f1", [trip(vendor_id=1), trip(vendor_id=1)])
    land(spark, landing, "f2", [trip(vendor_id=2)])
    layer = f"stream_{run}"
    got = ingest.stream_ingest(spark, f"{landing}/*", layer, "trips", checkpoint)
    assert got.count() == 3
    assert ingest.stream_ingest(spark, f"{landing}/*", layer, "trips", checkpoint).count() == 3
    land(spark, landing, "f3", [trip(vendor_id=3)])
    got = ingest.stream_ingest(spark, f"{landing}/*", layer, "trips", checkpoint, max_files_per_trigger=1)
    assert sorted(r.vendor_id for r in got.collect()) == [1, 1, 2, 3]
    assert got.columns == RAW_COLUMNS


def test_streamed_daily_counts_equal_the_batch_count(spark, scratch):
    run = uuid.uuid4().hex[:8]
    landing = f"{scratch}/landing_{run}"
    checkpoint = storage.new_work_dir(spark, "daily_counts_test")
    early = [trip(vendor_id=i, pickup_datetime=dt.datetime(2025, 1, 6 + i % 3, 8)) for i in range(6)]
    late = [trip(vendor_id=9, pickup_datetime=dt.datetime(2025, 1, 6, 9)), trip(vendor_id=10, fare_amount=-1.0)]
    land(spark, landing, "f1", early)
    layer = f"counts_{run}"
    ingest.refresh_daily_counts(spark, f"{landing}/*", layer, "daily_counts", checkpoint)
    land(spark, landing, "f2", late)
    got = ingest.refresh_daily_counts(spark, f"{landing}/*", layer, "daily_counts", checkpoint,
                                      max_files_per_trigger=1)
    batch = cleaning.clean_trips(raw_frame(spark, early + late)).groupBy(
        F.to_date("pickup_datetime").alias("trip_date")).count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())
    assert dict(tuple(r) for r in got.collect())[dt.date(2025, 1, 6)] == 3


def test_incremental_append_takes_only_rows_after_the_latest(spark):
    layer = f"inc_{uuid.uuid4().hex[:8]}"
    t = dt.datetime(2025, 1, 6, 8)
    first = cleaning.clean_trips(raw_frame(spark, [trip(vendor_id=1, pickup_datetime=t)]))
    assert incremental.incremental_append(first, layer, "trips").count() == 1
    more = cleaning.clean_trips(raw_frame(spark, [
        trip(vendor_id=1, pickup_datetime=t),
        trip(vendor_id=2, pickup_datetime=t - dt.timedelta(hours=1)),
        trip(vendor_id=3, pickup_datetime=t),
        trip(vendor_id=4, pickup_datetime=t + dt.timedelta(seconds=1)),
    ]))
    got = incremental.incremental_append(more, layer, "trips")
    assert sorted(r.vendor_id for r in got.collect()) == [1, 4]
    assert incremental.incremental_append(more, layer, "trips").count() == 2
    assert incremental.incremental_append(more, layer, "trips", full_refresh=True).count() == 4


def test_retention_rewrites_the_table(spark):
    layer = f"ret_{uuid.uuid4().hex[:8]}"
    raw = raw_frame(spark, [trip(vendor_id=1, pickup_datetime=dt.datetime(2024, 1, 1)),
                            trip(vendor_id=2, pickup_datetime=dt.datetime(2025, 6, 1)),
                            trip(vendor_id=3, pickup_datetime=None, dropoff_datetime=None)])
    stored = storage.save_table(raw, layer, "trips")
    kept = incremental.retain_recent(stored, 365, dt.date(2026, 3, 1), layer, "trips")
    assert sorted(r.vendor_id for r in kept.collect()) == [2, 3]
    kept = incremental.retain_recent(storage.read_layer(spark, layer, "trips"), 365, dt.date(2026, 3, 1), layer,
                                     "trips")
    assert kept.count() == 2


def test_incremental_append_ignores_the_session_time_zone(spark):
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            layer = f"zone_{uuid.uuid4().hex[:8]}"
            first, tied, newer = (trip(vendor_id=i, pickup_datetime=dt.datetime(2025, 1, 6, 8, m))
                                  for i, m in ((1, 0), (2, 0), (3, 1)))
            incremental.incremental_append(raw_frame(spark, [first]), layer, "trips")
            got = incremental.incremental_append(raw_frame(spark, [first, tied, newer]), layer, "trips")
            assert sorted(r.vendor_id for r in got.collect()) == [1, 3], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_retention_replaces_the_table_it_reads(spark):
    layer = f"kept_{uuid.uuid4().hex[:8]}"
    old, new = (trip(vendor_id=i, pickup_datetime=dt.datetime(2025, m, 6)) for i, m in ((1, 1), (2, 6)))
    raw = storage.save_table(raw_frame(spark, [old, new]), layer, "trips")
    incremental.retain_recent(raw, 30, dt.date(2025, 6, 10), layer, "trips")
    assert [r.vendor_id for r in storage.read_layer(spark, layer, "trips").collect()] == [2]
