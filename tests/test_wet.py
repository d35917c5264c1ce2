"""Warnings of heavy traffic in the rain do not depend on how the two topics arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streetlens.sources.tables import read_table
from streetlens.sources.topics import landed_stream_scan
from streetlens.streaming import wet
from streetlens.streaming.live import await_all
from tests.compare import assert_same_rows, rows_of

KEY = ["street", "execution_time"]


def test_either_topic_may_run_ahead(spark, sf001, scratch):
    messages = {t: read_table(spark, sf001, f"{t}_messages") for t in ("traffic", "weather")}
    expected = rows_of(wet.wet_congestion(wet.wet_traffic_events(*messages.values())))
    assert expected

    def deliver(topic, part):
        share = messages[topic].where(F.pmod(F.xxhash64("msg_id"), F.lit(3)) == part)
        share.coalesce(1).write.mode("append").parquet(f"{scratch}/{topic}")

    def run():
        sources = (landed_stream_scan(spark, f"{scratch}/{t}", max_files_per_trigger=1) for t in messages)
        await_all(spark, [wet.wet_congestion_stream(*sources, f"{scratch}/table", f"{scratch}/checkpoint", {"availableNow": True})])
        return rows_of(wet.read_wet_congestion(spark, f"{scratch}/table"))

    for topic, part in (("traffic", 0), ("traffic", 1), ("traffic", 2), ("weather", 2)):
        deliver(topic, part)
    assert len(run()) < len(expected)
    deliver("weather", 0)
    deliver("weather", 1)
    assert_same_rows(run(), expected, KEY)
    assert_same_rows(run(), expected, KEY)


def test_window_edges(spark):
    """Made-up rows: rain exactly 30 minutes before counts, a second more doesn't, nor rain afterwards or elsewhere."""
    noon = dt.datetime(2026, 3, 2, 0, 10)
    ago = lambda **d: noon - dt.timedelta(**d)
    rows = [
        ("edge", noon, 90.0, False), ("edge", noon, None, False), ("edge", ago(minutes=30), None, True),
        ("early", noon, 90.0, False), ("early", ago(minutes=30, seconds=1), None, True),
        ("after", noon, 90.0, False), ("after", ago(seconds=-1), None, True),
        ("same", noon, None, False), ("same", noon, None, True), ("same", noon, None, True), ("same", ago(minutes=5), None, True),
        ("dry", noon, 90.0, False),
    ]
    events = spark.createDataFrame(rows, "street string, execution_time timestamp_ntz, score double, is_rain boolean")
    found = {tuple(r) for r in wet.wet_congestion(events).select("street", "execution_time", "score", "rain_time").collect()}
    assert found == {("edge", noon, 90.0, ago(minutes=30)), ("same", noon, None, noon)}
