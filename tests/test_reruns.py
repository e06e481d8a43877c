"""Every job that stores a table gives the same rows from a second process over the same warehouse."""

from __future__ import annotations

import glob
import json
import subprocess
import sys

from tripmart import storage
from tripmart.plans import jobs

JOBS = ["load_raw_trips", "daily_summary", "load_seed", "quarantine_rejected_trips", "stream_ingest",
        "refresh_daily_counts", "append_changes", "load_new_files", "load_by_name", "load_tolerant",
        "infer_trip_schema", "star_schema", "mask_personal_data", "fact_trips", "run_checks", "publish_marts",
        "apply_retention", "build_marts_ungated", "refresh_dashboard"]
RUN = """
import json, sys
from pyspark.sql import SparkSession
from tripmart.plans import jobs
folder, data, names = sys.argv[1], sys.argv[2], sys.argv[3:]
spark = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", folder + "/warehouse")
         .config("spark.checkpoint.dir", folder + "/shared").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
print("COUNTS " + json.dumps({n: getattr(jobs, n)(spark, data).count() for n in names}))
"""


def counts(folder: str, data: str) -> dict:
    done = subprocess.run([sys.executable, "-c", RUN, folder, data, *JOBS], capture_output=True, text=True, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.rpartition("COUNTS ")[2])


def test_second_process_replaces_the_tables(tmp_path, data_root):
    first = counts(str(tmp_path), f"{data_root}/sf0.001")
    assert counts(str(tmp_path), f"{data_root}/sf0.001") == first


def test_a_replaced_table_keeps_two_versions_on_disk(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for n in range(5):
        stored = storage.save_table(spark.range(n), "raw", "replaced")
        assert stored.count() == n
    assert len(glob.glob(f"{warehouse}/raw.db/replaced-*")) == 2
    assert storage.save_table(spark.range(3).withColumnRenamed("id", "other"), "raw", "replaced").columns == ["other"]


def test_a_second_run_of_the_stream_takes_new_files_only(spark, data_root, scratch):
    table = jobs.stream_ingest(spark, f"{data_root}/sf0.001")
    rows, files = table.count(), set(table.inputFiles())
    again = jobs.stream_ingest(spark, f"{data_root}/sf0.001")
    assert (again.count(), set(again.inputFiles())) == (rows, files)


def test_a_second_run_of_the_daily_counts_reads_new_files_only(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    landing = f"{scratch}/growing/taxi_trips.parquet"
    trips.coalesce(1).write.parquet(landing)
    first = jobs.refresh_daily_counts(spark, f"{scratch}/growing")
    counts, files = {tuple(r) for r in first.collect()}, set(first.inputFiles())
    again = jobs.refresh_daily_counts(spark, f"{scratch}/growing")
    assert ({tuple(r) for r in again.collect()}, set(again.inputFiles())) == (counts, files)
    trips.coalesce(1).write.mode("append").parquet(landing)
    assert {tuple(r) for r in jobs.refresh_daily_counts(spark, f"{scratch}/growing").collect()} == {
        (day, 2 * n) for day, n in counts}
