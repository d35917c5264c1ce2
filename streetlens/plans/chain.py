"""The whole chain in one run: sensors to topics, live tables, archives and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlens.plans.daily import rollup_traffic_into, rollup_weather_into, traffic_archive_rows, weather_archive_rows
from streetlens.plans.ingest import traffic_ingest, weather_ingest
from streetlens.plans.parallel import run_together
from streetlens.sources.archive import write_archive
from streetlens.sources.daily import create_daily_table
from streetlens.sources.files import names_in
from streetlens.sources.schemas import DAILY_KEY, DAILY_TRAFFIC_SCHEMA, DAILY_WEATHER_SCHEMA, VEHICLE_CLASSES
from streetlens.sources.topics import landed_batch_scan, landed_stream_scan, publish_once
from streetlens.streaming.live import run_live_streams

WEATHER_MEANS = [f"avg_{m}" for m in ("temperature", "humidity", "wind_speed", "humidex", "heat_index")]
TRAFFIC_MEASURES = [c for v in VEHICLE_CLASSES for c in (f"{v}_per_observation", f"max_{v}_count")]


def daily_conditions_by_key(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Both daily tables side by side, with every key that either of them has."""
    both = traffic.select(*DAILY_KEY, "day_of_week", *TRAFFIC_MEASURES).join(weather.select(*DAILY_KEY, "day_of_week", *WEATHER_MEANS), [*DAILY_KEY, "day_of_week"], "full")
    return both.select("street", *TRAFFIC_MEASURES, *WEATHER_MEANS, "part_of_day", "day_of_week", "day", "month", "year")


def sensors_to_daily(spark: SparkSession, detections: DataFrame, responses: DataFrame, root: str, staging: str) -> DataFrame:
    """Publish what the sensors say, and bring everything behind the topics up to date.

    All tables lie in the folder ``root`` and last from run to run; a repeated run
    publishes, streams and counts nothing twice.  ``staging`` is a fresh folder.
    """
    topics = {t: f"{root}/topics/{t}" for t in ("traffic", "weather")}
    archives = {t: f"{root}/archive/{t}" for t in topics}
    tables = {t: f"{root}/daily_{t}" for t in topics}
    run_together(
        lambda: publish_once(traffic_ingest(detections).select("value"), topics["traffic"]),
        lambda: publish_once(weather_ingest(responses).select("value"), topics["weather"]),
    )
    places = [f"{root}/{kind}/{t}" for kind in ("live", "quarantine", "checkpoints") for t in topics]
    run_live_streams(spark, *(landed_stream_scan(spark, f) for f in topics.values()), *places, {"availableNow": True})
    run_together(
        lambda: write_archive(traffic_archive_rows(landed_batch_scan(spark, topics["traffic"])), archives["traffic"]),
        lambda: write_archive(weather_archive_rows(landed_batch_scan(spark, topics["weather"])), archives["weather"]),
    )
    for topic, schema in (("traffic", DAILY_TRAFFIC_SCHEMA), ("weather", DAILY_WEATHER_SCHEMA)):
        if "_SUCCESS" not in names_in(spark, tables[topic]):
            create_daily_table(spark.createDataFrame([], schema), tables[topic], schema)
    traffic, weather = run_together(
        lambda: rollup_traffic_into(spark, archives["traffic"], [], tables["traffic"], f"{staging}/traffic"),
        lambda: rollup_weather_into(spark, archives["weather"], [], tables["weather"], f"{staging}/weather"),
    )
    return daily_conditions_by_key(traffic, weather)
