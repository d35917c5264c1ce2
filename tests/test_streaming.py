"""Streams equal batch: several micro-batches, a stop part-way, a restart, and a replay."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streetlens import jobs
from streetlens.operators.enrich import live_traffic_rows, live_weather_rows, traffic_enrich, weather_enrich
from streetlens.sources.live import read_live_table, upsert_batch
from streetlens.sources.tables import read_table
from streetlens.sources.topics import landed_stream_scan
from streetlens.streaming import live as live_streams
from streetlens.streaming import monitors
from tests.compare import assert_same_rows, rows_of

PARTS = 4


def _split(spark, data_dir, topic, folder):
    """Land one topic as several Parquet files, in msg_id order, one file per arrival."""
    msgs = read_table(spark, data_dir, f"{topic}_messages")
    ids = sorted(r.msg_id for r in msgs.select("msg_id").collect())
    bounds = [ids[len(ids) * i // PARTS] for i in range(PARTS)] + [ids[-1] + 1]
    for i in range(PARTS):
        part = msgs.where((F.col("msg_id") >= bounds[i]) & (F.col("msg_id") < bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        # File sources pick files by modification time; copy each file in order.
        import glob
        import shutil

        src = glob.glob(f"{folder}/tmp{i}/*.parquet")[0]
        shutil.copy(src, f"{folder}/landed/part-{i:03d}.parquet")
        time.sleep(0.05)
    return msgs


def _landing(scratch, topic):
    import os

    folder = f"{scratch}/{topic}"
    os.makedirs(f"{folder}/landed")
    return folder


def _wait_batches(q, n, timeout=120):
    start = time.time()
    while time.time() - start < timeout:
        p = q.lastProgress
        if p and p["batchId"] >= n - 1 and p["numInputRows"] >= 0:
            return
        time.sleep(0.2)
    raise AssertionError("stream made no progress")


LIVE_KEY = ["street", "execution_time"]


def test_streams_resume_after_stop_and_equal_batch(spark, sf001, scratch):
    tf, wf = _landing(scratch, "traffic"), _landing(scratch, "weather")
    t = _split(spark, sf001, "traffic", tf)
    w = _split(spark, sf001, "weather", wf)
    paths = {k: f"{scratch}/{k}" for k in ["tl", "wl", "tq", "wq", "tc", "wc"]}

    def start(trigger):
        return [
            live_streams.traffic_stream(landed_stream_scan(spark, f"{tf}/landed", 1), paths["tl"], paths["tq"], paths["tc"], trigger),
            live_streams.weather_stream(landed_stream_scan(spark, f"{wf}/landed", 1), paths["wl"], paths["wq"], paths["wc"], trigger),
        ]

    first = start(None)
    for q in first:
        _wait_batches(q, 2)
    for q in first:
        q.stop()
    second = start({"availableNow": True})
    live_streams.await_all(spark, second)

    got_t = rows_of(live_streams.read_live_traffic(spark, paths["tl"]))
    want_t = rows_of(live_traffic_rows(t).drop("density_score", "msg_id"))
    assert_same_rows(got_t, want_t, LIVE_KEY, rel=0, abs_=0)
    got_w = rows_of(live_streams.read_live_weather(spark, paths["wl"]))
    want_w = rows_of(live_weather_rows(w).drop("msg_id"))
    assert_same_rows(got_w, want_w, LIVE_KEY, rel=0, abs_=0)
    q_ids = {r.msg_id for r in spark.read.parquet(paths["tq"]).collect()}
    assert len(q_ids) == t.count() - traffic_enrich(t).count()


def test_restart_takes_a_delivery_per_batch_however_many_files(spark, sf001, scratch):
    for topic in ("traffic_messages", "weather_messages"):
        read_table(spark, sf001, topic).repartition(4).write.parquet(f"{scratch}/{topic}.parquet")
    live = jobs.stream_restart(spark, scratch)
    assert_same_rows(rows_of(live), rows_of(jobs.traffic_stream(spark, sf001)), LIVE_KEY, rel=0, abs_=0)
    assert len({re.search(r"batch_id=\d+", f)[0] for f in live.inputFiles()}) == 3


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "traffic_messages")
    rows = live_traffic_rows(msgs)
    table = f"{scratch}/live"
    upsert_batch(rows.where(F.col("msg_id") % 2 == 0), 0, table, LIVE_KEY, "msg_id")
    upsert_batch(rows.where(F.col("msg_id") % 2 == 1), 1, table, LIVE_KEY, "msg_id")
    before = rows_of(read_live_table(spark, table, LIVE_KEY, "msg_id"))
    upsert_batch(rows.where(F.col("msg_id") % 2 == 1), 1, table, LIVE_KEY, "msg_id")
    after = rows_of(read_live_table(spark, table, LIVE_KEY, "msg_id"))
    assert_same_rows(after, before, LIVE_KEY, rel=0, abs_=0)
    assert_same_rows(after, rows_of(rows), LIVE_KEY, rel=0, abs_=0)


def test_failing_stream_ends_the_run(spark, scratch):
    ok = spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.format("noop").start()

    def boom(df, batch_id):
        raise RuntimeError("made-up failure for the test")

    bad = spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.foreachBatch(boom).start()
    with pytest.raises(Exception):
        live_streams.await_all(spark, [ok, bad])
    assert not ok.isActive and not bad.isActive


def test_monitor_streams_equal_batch(spark, sf001, scratch):
    tf, wf = _landing(scratch, "traffic"), _landing(scratch, "weather")
    t = _split(spark, sf001, "traffic", tf)
    w = _split(spark, sf001, "weather", wf)
    now = {"availableNow": True}
    windows = ["street", "window_start"]
    runs = [
        (monitors.traffic_window_stream, tf, windows, monitors.read_traffic_windows, monitors.traffic_windows(traffic_enrich(t))),
        (monitors.street_activity_stream, tf, ["street"], lambda s, p: monitors.read_keyed_table(s, p, ["street"]),
         monitors.street_activity(traffic_enrich(t))),
        (monitors.weather_window_stream, wf, windows, monitors.read_weather_windows, monitors.weather_windows(weather_enrich(w))),
    ]
    for i, (start, folder, keys, read, batch) in enumerate(runs):
        started = start(landed_stream_scan(spark, f"{folder}/landed", 1), f"{scratch}/m{i}", f"{scratch}/c{i}", now)
        live_streams.await_all(spark, started if isinstance(started, list) else [started])
        assert_same_rows(rows_of(read(spark, f"{scratch}/m{i}")), rows_of(batch), keys, rel=1e-9)
    q = monitors.weather_alert_stream(landed_stream_scan(spark, f"{wf}/landed", 1), f"{scratch}/alerts", f"{scratch}/ca", now)
    live_streams.await_all(spark, [q])
    assert_same_rows(rows_of(spark.read.parquet(f"{scratch}/alerts")), rows_of(monitors.weather_alerts(weather_enrich(w))), ["msg_id"])


def test_window_admission_drops_only_rows_over_two_hours_late(spark, sf001):
    e = traffic_enrich(read_table(spark, sf001, "traffic_messages"))
    lag = F.timestamp_diff("SECOND", F.col("execution_time"), F.col("broker_time"))
    admitted = e.where(lag <= 7200).count()
    total = monitors.traffic_windows(e).agg(F.sum("observations")).first()[0]
    assert total == admitted < e.count()


def test_windows_do_not_depend_on_reading_order(spark, sf001, scratch):
    """Files read in falling broker time, as after one partition of a topic lags behind, lose no row."""
    t = spark.read.parquet(f"{sf001}/traffic_messages.parquet")
    thirds = t.withColumn("third", F.ntile(3).over(Window.orderBy(F.desc("broker_time"), "msg_id")))
    for n in (1, 2, 3):
        thirds.where(F.col("third") == n).drop("third").coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    source = lambda: landed_stream_scan(spark, f"{scratch}/landed", 1)
    for checkpoint in ("first", "replayed"):
        q = monitors.traffic_window_stream(source(), f"{scratch}/w", f"{scratch}/{checkpoint}", {"availableNow": True})
        live_streams.await_all(spark, [q])
        expected = rows_of(monitors.traffic_windows(traffic_enrich(t)))
        assert_same_rows(rows_of(monitors.read_traffic_windows(spark, f"{scratch}/w")), expected, ["street", "window_start"], rel=1e-9)
