"""Every job with a SQL restatement returns the same rows as DuckDB over the same tables.

Runs on the smallest sample and on the odd-rows sample (NULLs, repeated rows
and repeated keys) when that folder is present beside the samples.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tripmart.plans import jobs
from tripmart.plans.sql_statements import statements

TABLES = ["taxi_trips", "zone_lookup", "zone_lookup_prev", "stage_files", "load_history", "landed_lines"]
FOLDERS = ["sf0.001", "odd"]


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_its_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)
    cur = con.execute(statements()[name])
    assert df.columns == [d[0] for d in cur.description]
    want = sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=sort_key)
    assert len(got) == len(want)
    assert got == want
