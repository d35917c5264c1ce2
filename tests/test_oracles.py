"""Every job with a DuckDB statement returns the same rows as that statement (sf0.01 and odd tables)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from streetlens import jobs
from streetlens.oracles import ORACLE_SQL
from streetlens.sources.tables import TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return c


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 4)))
        elif v is None:
            out.append((0, "", 0))
        else:
            out.append((2, repr(v), 0))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


JOB_NAMES = {"daily_traffic": "daily_traffic_means", "daily_weather": "daily_weather_measures"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_oracle(spark, folder, con, name):
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, folder)
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    want = [tuple(_canon(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_canon(v) for v in r) for r in df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
