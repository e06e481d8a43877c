"""Vendor folders, tables made from CSV exports and fact tables kept by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from tripmart import storage
from tripmart.operators.cleaning import clean_trips, trip_metrics
from tripmart.plans.pipeline import write_facts
from tripmart.schemas import SOURCE_FILE
from tripmart.sources import vendor
from tripmart.streaming.incremental import add_trip_files

GOOD = ["1", "2025-01-06 08:00:00", "2025-01-06 08:10:00", "1", "2.5", "1", "N", "7", "8", "1", "10.00",
        "0", "0.5", "2", "0", "1", "13.5", "0", "0", ""]


def with_fields(separator: str, **changes: str) -> str:
    return separator.join(changes.get(f"f{i}", v) for i, v in enumerate(GOOD))


def test_vendor_folder_keeps_bad_lines_apart(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    commas = ["a header", with_fields(",", f6='"N, ""held"" \\ "'), "", with_fields(",", f10="1,000.00"),
              with_fields(",", f10='"1,000.00"'), with_fields(",") + " "]
    (tmp_path / "a b+c" / "one.csv").write_text("\n".join(commas) + "\n")
    semicolons = [with_fields(";"), with_fields(";"), with_fields(";", f0="x"), "1;2"]
    (tmp_path / "two.txt").write_text("\n".join(semicolons) + "\n")
    objects = ['{"VendorID": 3, "store_and_fwd_flag": " Y "}', '{"VendorID": 3', '{"fare_amount": "1,250.00"}']
    (tmp_path / "three.json").write_text("\n".join(objects) + "\n")

    rows = vendor.load_vendor_files(spark, str(tmp_path), "raw", "vendor_test").collect()
    bad = sorted((r.file_name, r.raw_line) for r in rows if r.is_bad)
    assert bad == sorted([("a b+c/one.csv", commas[3]), ("a b+c/one.csv", commas[4]), ("two.txt", semicolons[2]),
                          ("two.txt", semicolons[3]), ("three.json", objects[1]), ("three.json", objects[2])])
    good = sorted((r.file_name, r.vendor_id, r.store_and_fwd_flag) for r in rows if not r.is_bad)
    assert good == [("a b+c/one.csv", 1, "N"), ("a b+c/one.csv", 1, 'N, "held" \\'), ("three.json", 3, "Y"),
                    ("two.txt", 1, "N"), ("two.txt", 1, "N")]
    assert all(r.vendor_id is None for r in rows if r.is_bad)
    assert storage.read_layer(spark, "raw", "vendor_test").count() == 5
    assert storage.read_layer(spark, "raw", "vendor_test_bad").count() == 6


def test_months_gain_trips_and_files_load_once(spark):
    def landed(file, *months):
        rows = [trip(pickup_datetime=dt.datetime(2025, m, 3)) for m in months]
        return raw_frame(spark, rows).withColumn(SOURCE_FILE, F.lit(file))

    def files_of(table):
        return {f.partition("trip_month=")[2] for f in table.inputFiles()}

    storage.drop_table(spark, "final", "months_test")
    first = add_trip_files(landed("a", 1, 1, 2), "final", "months_test")
    before = files_of(first)
    table = add_trip_files(landed("a", 1, 1, 2).unionByName(landed("b", 2, 3)), "final", "months_test")
    counts = {r.trip_month.month: r["count"] for r in table.groupBy("trip_month").count().collect()}
    assert counts == {1: 2, 2: 2, 3: 1}
    assert before < files_of(table)
    assert not any(f.startswith("2025-01") for f in files_of(table) - before)


def test_a_month_of_facts_lies_in_few_files(spark):
    rows = [trip(pickup_datetime=dt.datetime(2025, month, 3), vendor_id=i) for i in range(40) for month in (1, 2)]
    metrics = trip_metrics(clean_trips(raw_frame(spark, rows).repartition(8)))
    facts = write_facts(metrics, "facts_test")
    assert facts.count() == 80
    assert len(facts.inputFiles()) == 2
