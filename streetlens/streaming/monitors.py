"""Streaming monitors: windowed traffic and weather, hot-and-humid alerts and running street totals.

Windowed monitors admit a row on its own delivery delay (``broker_time -
execution_time`` at most two hours), whatever was read before it, so the order in
which a topic is read never matters.  They hold no state: every micro-batch writes
its own counts, sums and maxima per (street, window), and readers add them up.  A
replayed micro-batch replaces what it wrote before.

The running street totals aggregate every row in update mode into a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetlens.functions.calendar import seconds_between
from streetlens.operators.enrich import traffic_enrich, weather_enrich
from streetlens.sources.live import read_live_table, upsert_batch
from streetlens.sources.schemas import VEHICLE_CLASSES

MAX_LATENESS_SECONDS = 2 * 60 * 60


def _window_start(ts: str, minutes: int):
    """Start of the clock-aligned window of ``minutes`` holding a zone-less time, as a zone-less time."""
    t = F.col(ts)
    if minutes % 60 == 0 and minutes <= 60:
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    if 60 % minutes:
        raise ValueError("window length must divide an hour")
    minute = F.minute(t) - F.minute(t) % F.lit(minutes)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))


def _lag_seconds():
    return seconds_between("execution_time", "broker_time")


def admitted(enriched: DataFrame, max_lateness_seconds: int) -> DataFrame:
    """Rows delivered at most ``max_lateness_seconds`` after their observation time (future ones too)."""
    return enriched.where(_lag_seconds() <= max_lateness_seconds)


def _keyed_sink(agg: DataFrame, table: str, keys: list[str], checkpoint: str, name: str, trigger: dict | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, keys, None)

    w = (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def traffic_windows(enriched: DataFrame, minutes: int = 5, max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """Per street and clock-aligned window: observations, car and motorcycle totals, mean score (batch form)."""
    return combine_traffic_windows(windowed_partials(enriched, minutes, traffic_partials(), max_lateness_seconds), minutes)


def weather_windows(enriched: DataFrame, minutes: int = 60, max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """Per street and clock hour: observations, mean and top temperature, mean humidex (batch form)."""
    return combine_weather_windows(windowed_partials(enriched, minutes, weather_partials(), max_lateness_seconds), minutes)


def traffic_partials() -> list:
    """Partial aggregates of a traffic window: counts and sums that combine by addition."""
    return [
        F.count(F.lit(1)).alias("observations"),
        F.sum("car").cast("bigint").alias("car_sum"),
        F.sum("motorcycle").cast("bigint").alias("motorcycle_sum"),
        F.sum("density_score").alias("score_sum"),
        F.count("density_score").alias("score_count"),
    ]


def weather_partials() -> list:
    """Partial aggregates of a weather window: counts, sums and maxima."""
    return [
        F.count(F.lit(1)).alias("observations"),
        F.sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperature_count"),
        F.max("temperature").alias("max_temperature"),
        F.sum("humidex").alias("humidex_sum"),
        F.count("humidex").alias("humidex_count"),
    ]


def windowed_partials(enriched: DataFrame, minutes: int, partials: list, max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """Admitted rows aggregated per street and window; partials of several parts of a topic combine."""
    rows = admitted(enriched, max_lateness_seconds).withColumn("window_start", _window_start("execution_time", minutes))
    return rows.groupBy("street", "window_start").agg(*partials)


def combine_traffic_windows(partials: DataFrame, minutes: int = 5) -> DataFrame:
    """Final traffic windows from partial rows of one or more parts."""
    g = partials.groupBy("street", "window_start").agg(
        F.sum("observations").cast("bigint").alias("observations"),
        F.coalesce(F.sum("car_sum"), F.lit(0)).cast("bigint").alias("car_total"),
        F.coalesce(F.sum("motorcycle_sum"), F.lit(0)).cast("bigint").alias("motorcycle_total"),
        F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("avg_score"),
    )
    return g.select(
        "street", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "observations", "car_total", "motorcycle_total", "avg_score",
    )


def combine_weather_windows(partials: DataFrame, minutes: int = 60) -> DataFrame:
    """Final weather windows from partial rows of one or more parts."""
    g = partials.groupBy("street", "window_start").agg(
        F.sum("observations").cast("bigint").alias("observations"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperature_count")).alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.try_divide(F.sum("humidex_sum"), F.sum("humidex_count")).alias("avg_humidex"),
    )
    return g.select(
        "street", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "observations", "avg_temperature", "max_temperature", "avg_humidex",
    )


def street_activity(enriched: DataFrame) -> DataFrame:
    """Running totals per street: observations, vehicles seen (nulls as 0) and latest time."""
    vehicles = sum((F.coalesce(F.col(v), F.lit(0)).cast("bigint") for v in VEHICLE_CLASSES), F.lit(0).cast("bigint"))
    return enriched.groupBy("street").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(vehicles).cast("bigint").alias("vehicles"),
        F.max("execution_time").alias("last_time"),
    )


def weather_alerts(enriched: DataFrame) -> DataFrame:
    """Observations that are both ``hot`` and of ``high`` humidity, with both measures known."""
    hot_humid = (
        F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
        & (F.col("thermal_comfort") == "hot")
        & (F.col("humidity_level") == "high")
    )
    return enriched.where(hot_humid).select("msg_id", "street", "execution_time", "temperature", "humidity", "heat_index")


def _window_stream(enriched: DataFrame, minutes: int, partials: list, table: str, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(windowed_partials(batch, minutes, partials), batch_id, table, ["street", "window_start"], None)

    w = enriched.writeStream.queryName(name).foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def traffic_window_stream(source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream five-minute traffic window partials into ``table``; read them with ``read_traffic_windows``."""
    return _window_stream(traffic_enrich(source), 5, traffic_partials(), table, checkpoint, "traffic_window_stream", trigger)


def weather_window_stream(source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream hourly weather window partials into ``table``; read them with ``read_weather_windows``."""
    return _window_stream(weather_enrich(source), 60, weather_partials(), table, checkpoint, "weather_window_stream", trigger)


def read_traffic_windows(spark: SparkSession, table: str) -> DataFrame:
    """Current traffic windows: the partials of all micro-batches combined."""
    return combine_traffic_windows(spark.read.parquet(table))


def read_weather_windows(spark: SparkSession, table: str) -> DataFrame:
    """Current weather windows: the partials of all micro-batches combined."""
    return combine_weather_windows(spark.read.parquet(table))


def street_activity_stream(source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream running per-street totals into a keyed table (street)."""
    agg = street_activity(traffic_enrich(source))
    return _keyed_sink(agg, table, ["street"], checkpoint, "street_activity_stream", trigger)


def weather_alert_stream(source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert row per hot and very humid observation to a Parquet table."""
    w = (
        weather_alerts(weather_enrich(source))
        .writeStream.queryName("weather_alert_stream")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_keyed_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current value of every group of a keyed monitor table."""
    return read_live_table(spark, table, keys, None)


# DuckDB statements of the final monitor results, for cross-checking.
def _monitors_sql() -> dict[str, str]:
    from streetlens.operators.enrich import TRAFFIC_ENRICH_SQL, WEATHER_ENRICH_SQL

    admitted = f"(epoch_us(broker_time) - epoch_us(execution_time)) <= {MAX_LATENESS_SECONDS * 1_000_000}"
    vehicles = " + ".join(f"coalesce({v}, 0)" for v in VEHICLE_CLASSES)
    return {
        "traffic_window_stream": (
            "SELECT street, time_bucket(INTERVAL 5 MINUTE, execution_time) AS window_start, "
            "time_bucket(INTERVAL 5 MINUTE, execution_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS observations, "
            "CAST(coalesce(sum(car), 0) AS BIGINT) AS car_total, CAST(coalesce(sum(motorcycle), 0) AS BIGINT) AS "
            f"motorcycle_total, avg(density_score) AS avg_score FROM ({TRAFFIC_ENRICH_SQL}) WHERE {admitted} GROUP BY ALL"
        ),
        "weather_window_stream": (
            "SELECT street, date_trunc('hour', execution_time) AS window_start, date_trunc('hour', execution_time) + "
            "INTERVAL 1 HOUR AS window_end, count(*) AS observations, avg(temperature) AS avg_temperature, "
            f"max(temperature) AS max_temperature, avg(humidex) AS avg_humidex FROM ({WEATHER_ENRICH_SQL}) "
            f"WHERE {admitted} GROUP BY ALL"
        ),
        "street_activity_stream": (
            f"SELECT street, count(*) AS observations, CAST(sum({vehicles}) AS BIGINT) AS vehicles, "
            f"max(execution_time) AS last_time FROM ({TRAFFIC_ENRICH_SQL}) GROUP BY street"
        ),
        "weather_alert_stream": (
            f"SELECT msg_id, street, execution_time, temperature, humidity, heat_index FROM ({WEATHER_ENRICH_SQL}) "
            "WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND thermal_comfort = 'hot' AND humidity_level = 'high'"
        ),
    }


MONITORS_SQL = _monitors_sql()
