"""Sensors to daily tables in one run, and topics: publishing once, and Kafka's columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streetlens import jobs
from streetlens.functions.bundles import generate_date_time_columns, generate_weather_features
from streetlens.operators.detections import detection_counts
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans.chain import daily_conditions_by_key
from streetlens.sources.responses import weather_flatten
from streetlens.sources.schemas import DAILY_KEY, WEATHER_RENAMES
from streetlens.sources.tables import read_table
from streetlens.sources.topics import kafka_columns, landed_batch_scan, publish_once
from tests.compare import assert_same_rows, rows_of


def test_chain_neither_loses_nor_doubles(spark, any_dir, scratch):
    """Equal to rolling up the sensors' rows without any topic or table between; a second run changes nothing."""
    counts = generate_date_time_columns(detection_counts(read_table(spark, any_dir, "camera_detections")))
    weather = weather_flatten(read_table(spark, any_dir, "weather_responses")).withColumnsRenamed(WEATHER_RENAMES)
    expected = daily_conditions_by_key(daily_traffic(counts), daily_weather(generate_date_time_columns(generate_weather_features(weather))))
    found = rows_of(jobs.sensors_to_daily(spark, any_dir, scratch))
    assert_same_rows(found, rows_of(expected), DAILY_KEY, rel=1e-6, abs_=1e-6)
    sent = spark.read.parquet(f"{scratch}/topics/traffic").count()
    assert_same_rows(rows_of(jobs.sensors_to_daily(spark, any_dir, scratch)), found, DAILY_KEY, rel=0, abs_=0)
    assert spark.read.parquet(f"{scratch}/topics/traffic").count() == sent == counts.count()


def test_publishing_again_adds_only_what_is_new(spark, scratch):
    topic = f"{scratch}/topic"
    said = lambda *values: spark.createDataFrame([(v,) for v in values], "value string")
    on_topic = lambda: {r.msg_id: bytes(r.value) for r in landed_batch_scan(spark, topic).collect()}
    publish_once(said("a", "b", "b"), topic)
    first = on_topic()
    publish_once(said("b", "a", "b"), topic)
    assert on_topic() == first and sorted(first.values()) == [b"a", b"b", b"b"]
    publish_once(said("a", "b", "b", "b", "c"), topic)
    publish_once(said(), topic)
    later = {i: v for i, v in on_topic().items() if i not in first}
    assert sorted(later.values()) == [b"b", b"c"] and min(later) > max(first)


def test_kafka_columns_in_any_session_zone(spark):
    """Made-up Kafka rows in 2,000 partitions: ids are unique and rise with time; times are the city's."""
    start, zone = 1_772_413_200_000, spark.conf.get("spark.sql.session.timeZone")
    rows = spark.range(4000).select(
        F.lit("x").cast("binary").alias("value"), (F.col("id") % 2000).cast("int").alias("partition"),
        (F.lit(10**12) + F.col("id") / 2000).cast("long").alias("offset"), F.timestamp_millis(F.lit(start) + F.col("id") * 7).alias("timestamp"), "id",
    )
    seen = []
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            seen.append([(r.msg_id, r.topic_partition, r.broker_time) for r in kafka_columns(rows.orderBy("id")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1]
    ids = [m for m, *_ in seen[0]]
    assert ids == sorted(set(ids)) and len(ids) == 4000
    assert seen[0][1][2] == dt.datetime(2026, 3, 2, 8, 0, 0, 7000)
