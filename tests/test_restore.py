"""Serving tables restored from archives and kept messages, and used again by the streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streetlens import jobs
from streetlens.operators.enrich import LIVE_KEY, live_traffic_rows, live_weather_rows, traffic_enrich, weather_enrich
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans import restore
from streetlens.sources.daily import read_daily_table
from streetlens.sources.schemas import DAILY_KEY, DAILY_TRAFFIC_SCHEMA, DAILY_WEATHER_SCHEMA
from streetlens.sources.tables import read_table, table_path
from streetlens.sources.topics import landed_stream_scan
from streetlens.streaming import live as streams
from tests.compare import assert_same_rows, rows_of


def test_all_four_tables_come_back(spark, any_dir, scratch, monkeypatch):
    traffic, weather = (read_table(spark, any_dir, f"{t}_messages") for t in ("traffic", "weather"))
    now = max(m.agg(F.max("broker_time")).first()[0] for m in (traffic, weather))
    archived = F.col("broker_time") < F.lit(str(now.date())).cast("timestamp_ntz")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(restore, "create_daily_table", fail)
        with pytest.raises(OSError):
            jobs.serving_restore(spark, any_dir, scratch)
    found = rows_of(jobs.serving_restore(spark, any_dir, scratch))
    ids = {(r.street, r.execution_time): r.broker_time for r in traffic_enrich(traffic).join(live_traffic_rows(traffic).select("msg_id"), "msg_id").collect()}
    assert {r["source"] for r in found} == {"topic", "archive"}
    assert all((r["source"] == "topic") == (ids[(r["street"], r["execution_time"])] >= now - dt.timedelta(hours=48)) for r in found)

    live = f"{scratch}/live"
    assert_same_rows(rows_of(streams.read_live_traffic(spark, f"{live}/traffic", True)), rows_of(live_traffic_rows(traffic)), LIVE_KEY, rel=0, abs_=0)
    assert_same_rows(rows_of(streams.read_live_weather(spark, f"{live}/weather", True)), rows_of(live_weather_rows(weather)), LIVE_KEY, rel=0, abs_=0)
    for name, schema, expected in (
        ("traffic", DAILY_TRAFFIC_SCHEMA, daily_traffic(traffic_enrich(traffic.where(archived)))),
        ("weather", DAILY_WEATHER_SCHEMA, daily_weather(weather_enrich(weather.where(archived)))),
    ):
        assert_same_rows(rows_of(read_daily_table(spark, f"{scratch}/daily_{name}", schema)), rows_of(expected), DAILY_KEY, rel=1e-6)


def test_streams_go_on_from_a_restored_table(spark, sf0001, scratch):
    """The table is restored without its last messages; a stream with a new checkpoint adds them, and a fold keeps all."""
    messages = read_table(spark, sf0001, "traffic_messages")
    middle = messages.agg(F.expr("percentile_approx(msg_id, 0.5)")).first()[0]
    table = f"{scratch}/live"
    restore.restore_live_table(live_traffic_rows(messages.where(F.col("msg_id") <= middle)), table)
    source = landed_stream_scan(spark, table_path(sf0001, "traffic_messages")).where(F.col("msg_id") > middle)
    streams.await_all(spark, [streams.traffic_stream(source, table, f"{scratch}/quarantine", f"{scratch}/checkpoint", {"availableNow": True})])
    expected = rows_of(live_traffic_rows(messages))
    assert_same_rows(rows_of(streams.read_live_traffic(spark, table, True)), expected, LIVE_KEY, rel=0, abs_=0)
    assert streams.compact(spark, table) == 0
    assert_same_rows(rows_of(streams.read_live_traffic(spark, table, True)), expected, LIVE_KEY, rel=0, abs_=0)
