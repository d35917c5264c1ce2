"""Results do not depend on the session time zone, even across a daylight-saving change."""

from __future__ import annotations

import datetime as dt

import pytest

from streetlens.functions.calendar import seconds_between, truncate_wall_time, wall_time_literal
from streetlens.operators import analytics, quality, serving
from streetlens.operators.enrich import live_traffic_rows, live_weather_rows, traffic_enrich
from streetlens.sources.archive import day_filter
from streetlens.sources.messages import decode_traffic
from streetlens.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

DST_ZONE = "America/New_York"  # clocks jump from 02:00 to 03:00 on 2026-03-08
STREET = "demlukalota_kabophasaloqui"


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return rows_of(fn())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_time_helpers_in_a_gap_hour(spark):
    # Made-up times for the test, the second inside the New York gap hour.
    df = spark.createDataFrame([("2026-03-08 01:59:30", "2026-03-08 02:30:15")], "a string, b string").selectExpr(
        "try_cast(a AS TIMESTAMP_NTZ) AS a", "try_cast(b AS TIMESTAMP_NTZ) AS b"
    )

    def probe():
        return df.select(
            seconds_between("a", "b").alias("s"),
            truncate_wall_time("b", "minute").alias("m"),
            truncate_wall_time("b", "hour").alias("h"),
            wall_time_literal(dt.datetime(2026, 3, 8, 2, 30)).alias("lit"),
        )

    for zone in ("UTC", DST_ZONE):
        r = _in_zone(spark, zone, probe)[0]
        assert r["s"] == 1845.0
        assert r["m"] == dt.datetime(2026, 3, 8, 2, 30) and r["h"] == dt.datetime(2026, 3, 8, 2, 0)
        assert r["lit"] == dt.datetime(2026, 3, 8, 2, 30)


@pytest.mark.parametrize(
    "name",
    ["enrich", "episodes", "outages", "transitions", "asof", "lag", "late", "active", "recent", "day"],
)
def test_operators_agree_across_zones(spark, sf001, name):
    t = read_table(spark, sf001, "traffic_messages")
    w = read_table(spark, sf001, "weather_messages")
    build = {
        "enrich": (lambda: traffic_enrich(t), ["msg_id"]),
        "episodes": (lambda: analytics.congestion_episodes(live_traffic_rows(t)), ["street", "episode_start"]),
        "outages": (lambda: analytics.camera_outages(live_traffic_rows(t), 5), ["street", "gap_start"]),
        "transitions": (lambda: analytics.density_transitions(live_traffic_rows(t)), ["street", "from_density", "to_density"]),
        "asof": (lambda: analytics.traffic_weather_asof(live_traffic_rows(t), live_weather_rows(w)), ["street", "execution_time"]),
        "lag": (lambda: quality.ingest_lag(traffic_enrich(t)), ["street", "obs_date"]),
        "late": (lambda: quality.late_messages(traffic_enrich(t)), ["obs_date"]),
        "active": (lambda: analytics.approx_active_streets(traffic_enrich(t)), ["hour_start"]),
        "recent": (lambda: serving.recent_traffic(live_traffic_rows(t).where("street IS NOT NULL"), STREET, dt.datetime(2026, 3, 8, 2, 30)), ["execution_time"]),
        "day": (lambda: decode_traffic(t).where(day_filter(dt.date(2026, 3, 8))).select("msg_id"), ["msg_id"]),
    }
    fn, key = build[name]
    utc = _in_zone(spark, "UTC", fn)
    dst = _in_zone(spark, DST_ZONE, fn)
    assert utc
    assert_same_rows(dst, utc, key, rel=0, abs_=0)
