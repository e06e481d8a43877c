"""Small trip tables for the tests, and the text of a plan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA

BASE_PICKUP = dt.datetime(2025, 1, 6, 8, 0, 0)


def trip(**changes) -> dict:
    """A raw trip that meets every cleaning rule, with some fields changed.

    Base: Monday 2025-01-06 08:00, 600 s, 2.0 miles, zones 100 and 200,
    fare 10, tip 2, total 15, card payment. ``seconds`` sets the drop-off
    relative to the pickup.
    """
    row = {c: None for c in RAW_COLUMNS}
    row.update(
        vendor_id=1, pickup_datetime=BASE_PICKUP, passenger_count=1, trip_distance=2.0,
        ratecode_id=1, store_and_fwd_flag="N", pu_location_id=100, do_location_id=200,
        payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
        improvement_surcharge=1.0, total_amount=15.0, congestion_surcharge=0.0, airport_fee=0.0,
        cbd_congestion_fee=0.0,
    )
    seconds = changes.pop("seconds", 600)
    row.update(changes)
    if "dropoff_datetime" not in changes:
        row["dropoff_datetime"] = row["pickup_datetime"] + dt.timedelta(seconds=seconds)
    return row


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def formatted_plan(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
