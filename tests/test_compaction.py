"""Live tables folded into snapshots while the stream goes on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streetlens import jobs
from streetlens.operators.enrich import LIVE_KEY, live_traffic_rows, live_traffic_table
from streetlens.sources import live
from streetlens.sources.live import compact_live_table, folded_through, read_live_table, snapshot_folders, upsert_batch
from streetlens.sources.tables import read_table
from streetlens.sources.topics import landed_stream_scan
from streetlens.streaming import live as streams
from tests.compare import assert_same_rows, rows_of


def _rows(spark, table):
    return rows_of(read_live_table(spark, table, LIVE_KEY, "msg_id"))


def test_folds_change_no_row(spark, sf001, scratch):
    messages, table = read_table(spark, sf001, "traffic_messages"), f"{scratch}/live"
    rows = live_traffic_rows(messages)
    share = lambda n: rows.where(F.pmod("msg_id", F.lit(4)) == n)
    fold = lambda: compact_live_table(spark, table, LIVE_KEY, "msg_id")
    upsert_batch(share(0), 0, table, LIVE_KEY, "msg_id")
    upsert_batch(share(1), 1, table, LIVE_KEY, "msg_id")
    before = _rows(spark, table)
    assert fold() == fold() == 1
    assert_same_rows(_rows(spark, table), before, LIVE_KEY, rel=0, abs_=0)
    upsert_batch(share(1), 1, table, LIVE_KEY, "msg_id")  # replayed after the fold
    one_day = share(2).agg(F.mode(F.to_date("execution_time"))).first()[0]
    upsert_batch(share(2).where(F.to_date("execution_time") == one_day), 2, table, LIVE_KEY, "msg_id")
    assert fold() == 2
    folds = {day: folder.split("through=")[1][0] for day, folder in snapshot_folders(spark, table).items()}
    assert {day for day, n in folds.items() if n == "2"} == {str(one_day)}
    upsert_batch(share(2), 3, table, LIVE_KEY, "msg_id")
    upsert_batch(share(3), 4, table, LIVE_KEY, "msg_id")
    assert_same_rows(_rows(spark, table), rows_of(rows), LIVE_KEY, rel=0, abs_=0)
    assert fold() == 4
    assert_same_rows(_rows(spark, table), rows_of(rows), LIVE_KEY, rel=0, abs_=0)


def test_a_snapshot_that_differs_is_not_used(spark, sf0001, scratch, monkeypatch):
    table = f"{scratch}/live"
    upsert_batch(live_traffic_rows(read_table(spark, sf0001, "traffic_messages")), 0, table, LIVE_KEY, "msg_id")
    before, told = _rows(spark, table), iter([{"a": 1}, {"a": 2}])
    with monkeypatch.context() as m:
        m.setattr(live, "_digest", lambda _: next(told))
        with pytest.raises(live.SnapshotMismatch):
            compact_live_table(spark, table, LIVE_KEY, "msg_id")
    assert folded_through(spark, table) == -1
    assert_same_rows(_rows(spark, table), before, LIVE_KEY, rel=0, abs_=0)
    assert compact_live_table(spark, table, LIVE_KEY, "msg_id") == 0


def test_compaction_job(spark, sf0001):
    found = jobs.live_table_compaction(spark, sf0001)
    expected = live_traffic_table(live_traffic_rows(read_table(spark, sf0001, "traffic_messages")))
    assert_same_rows(rows_of(found), rows_of(expected.withColumn("snapshot_date", F.to_date("execution_time"))), LIVE_KEY, rel=0, abs_=0)


def test_a_stream_that_fails_inside_a_batch_resumes(spark, sf0001, scratch, monkeypatch):
    """The second micro-batch fails between its two writes, after the first was folded."""
    messages = read_table(spark, sf0001, "traffic_messages")
    for n in range(3):
        messages.where(F.pmod("msg_id", F.lit(3)) == n).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    source = lambda: landed_stream_scan(spark, f"{scratch}/landed", 1)
    places = [f"{scratch}/{p}" for p in ("live", "quarantine", "checkpoint")]
    write = streams.upsert_batch

    def fail_once(batch, batch_id, *rest):
        if batch_id == 1:
            raise OSError("made-up failure for the test")
        write(batch, batch_id, *rest)

    with monkeypatch.context() as m:
        m.setattr(streams, "upsert_batch", fail_once)
        with pytest.raises(Exception, match="made-up failure"):
            streams.await_all(spark, [streams.traffic_stream(source(), *places, {"availableNow": True})])
    assert streams.compact(spark, places[0]) == 0
    query = streams.traffic_stream(source(), *places, {"availableNow": True})
    streams.await_all(spark, [query])
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 2
    assert_same_rows(rows_of(streams.read_live_traffic(spark, places[0])), rows_of(live_traffic_table(live_traffic_rows(messages))), LIVE_KEY, rel=0, abs_=0)
