"""Bucketed neighbour operators equal a plain per-key scan, across bucket edges and empty buckets."""

from __future__ import annotations

import datetime as dt
import random

from streetlens.operators.sequences import bucket_ends, latest_before, previous_row, running_max


def _series(seed, n, keys):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for k in keys:
        t = t0
        for _ in range(n if k == "hot" else n // 10):
            # Mostly seconds apart, sometimes hours: empty buckets in between.
            t += dt.timedelta(seconds=rnd.choice([1, 7, 59, 600, 3601, 7300, 86400]))
            rows.append((k, t, rnd.choice(["a", "b", None]), rnd.choice([None, float(rnd.randint(0, 9))])))
    return rows


SCHEMA = "street string, ts timestamp_ntz, label string, value double"


def test_previous_row_and_running_max(spark):
    rows = _series(1, 600, ["hot", "x", "y"])
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.street, r.ts): (r.prev_ts, r.prev_label) for r in previous_row(df, ["street"], "ts", ["label"]).collect()}
    run = {(r.street, r.ts): r.m for r in running_max(df, ["street"], "ts", "value", "m").collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        best = None
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            assert got[(k, r[1])] == ((prev[1], prev[2]) if prev else (None, None))
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            assert run[(k, r[1])] == best


def test_latest_before(spark):
    ev = _series(2, 400, ["hot", "x"])
    lk = _series(3, 200, ["hot", "x", "z"])
    events = spark.createDataFrame([(k, t) for k, t, _, _ in ev], "street string, ts timestamp_ntz").dropDuplicates()
    lookup = spark.createDataFrame([(k, t, lab) for k, t, lab, _ in lk], "street string, lt timestamp_ntz, label string").dropDuplicates(["street", "lt"])
    got = {(r.street, r.ts): (r.lt, r.label) for r in latest_before(events, lookup, ["street"], "ts", "lt", ["label"]).collect()}
    lk_rows = {}
    for r in lookup.collect():
        lk_rows.setdefault(r.street, []).append((r.lt, r.label))
    for r in events.collect():
        cands = [c for c in lk_rows.get(r.street, []) if c[0] <= r.ts]
        want = max(cands) if cands else (None, None)
        assert got[(r.street, r.ts)] == want


def test_summary_has_one_row_per_street_and_day(spark):
    rows = _series(4, 800, ["hot", "x"])
    df = spark.createDataFrame(rows, SCHEMA)
    ends = {(r.street, r["_bucket"].date()): r["_last"].ts for r in bucket_ends(df, ["street"], "ts", ["ts"]).collect()}
    newest = {}
    for street, ts, _, _ in rows:
        newest[(street, ts.date())] = max(ts, newest.get((street, ts.date()), ts))
    assert ends == newest
    assert bucket_ends(df, ["street"], "ts", ["ts"]).count() == len(newest) < len(rows)
