"""Heavy traffic in the rain: the traffic and weather streams brought together per street.

Both topics feed one query with one checkpoint.  Only high-density observations and rain
are kept; every micro-batch adds its own to a stored table, by batch and date, and works
out anew the warnings of the dates that they can change, from all that is stored of them.
So a warning appears as soon as both sides have arrived, whichever came first and however
far one topic runs ahead, and no state has to be held or given up.  A replayed micro-batch
replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetlens.functions.calendar import seconds_between
from streetlens.operators.analytics import RAINY_WEATHER
from streetlens.operators.enrich import traffic_enrich, weather_enrich
from streetlens.operators.sequences import latest_before
from streetlens.sources.files import names_in
from streetlens.sources.live import batch_folder
from streetlens.streaming.monitors import MAX_LATENESS_SECONDS, admitted

RAIN_WINDOW_SECONDS = 30 * 60
EVENT_SCHEMA = "street string, execution_time timestamp_ntz, score double, is_rain boolean, event_date date"
WARNING_SCHEMA = "street string, execution_time timestamp_ntz, score double, rain_time timestamp_ntz, warning_date date"


def wet_traffic_events(traffic_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """High-density observations (with ``score``) and rain, delivered at most two hours late."""
    high = admitted(traffic_enrich(traffic_messages), MAX_LATENESS_SECONDS).where("traffic_density = 'high'")
    rain = admitted(weather_enrich(weather_messages), MAX_LATENESS_SECONDS).where(F.col("weather_main").isin(RAINY_WEATHER))
    event = lambda rows, score, is_rain: rows.select("street", "execution_time", score.alias("score"), F.lit(is_rain).alias("is_rain"))
    return event(high, F.col("density_score"), False).union(event(rain, F.lit(None).cast("double"), True))


def wet_congestion(events: DataFrame) -> DataFrame:
    """Per street and time with high density: the greatest score and the latest rain of the last 30 minutes."""
    high = events.where("not is_rain").groupBy("street", "execution_time").agg(F.max("score").alias("score"))
    rain = events.where("is_rain").select("street", F.col("execution_time").alias("rain_time")).distinct()
    paired = latest_before(high, rain, ["street"], "execution_time", "rain_time", [])
    return paired.where(seconds_between("rain_time", "execution_time") <= RAIN_WINDOW_SECONDS)


def _write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    spark, events = batch.sparkSession, f"{table}/events"
    own = batch_folder(events, batch_id)
    day = F.to_date("execution_time")
    batch.select("*", day.alias("event_date")).write.mode("overwrite").partitionBy("event_date").parquet(own)
    dates = [dt.date.fromisoformat(n.removeprefix("event_date=")) for n in names_in(spark, own) if n.startswith("event_date=")]
    if not dates:
        return
    # Rain just before midnight counts for the next day, so that day's warnings can change too.
    around = {d + dt.timedelta(days=n) for d in dates for n in (-1, 0, 1)}
    changed = {d + dt.timedelta(days=n) for d in dates for n in (0, 1)}
    folders = f"{events}/batch_id=*/event_date={{{','.join(sorted(map(str, around)))}}}"
    stored = spark.read.schema(EVENT_SCHEMA).option("basePath", events).parquet(folders)
    needed = F.col("is_rain") | F.col("event_date").isin(sorted(changed))
    warnings = wet_congestion(stored.where(needed).select("street", "execution_time", "score", "is_rain"))
    (
        warnings.select("*", day.alias("warning_date"))
        .hint("rebalance", "warning_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("warning_date")
        .parquet(f"{table}/warnings")
    )


def wet_congestion_stream(
    traffic_source: DataFrame, weather_source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the warnings in ``table`` current from both topics; read them with ``read_wet_congestion``."""
    writer = (
        wet_traffic_events(traffic_source, weather_source)
        .writeStream.queryName("wet_congestion_stream")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_wet_congestion(spark: SparkSession, table: str) -> DataFrame:
    """The warnings so far, one row per street and time."""
    return spark.read.schema(WARNING_SCHEMA).parquet(f"{table}/warnings").drop("warning_date")


# DuckDB statement of the warnings after both topics are read, for cross-checking.
def _wet_sql() -> str:
    from streetlens.operators.enrich import TRAFFIC_ENRICH_SQL, WEATHER_ENRICH_SQL

    on_time = f"epoch_us(broker_time) - epoch_us(execution_time) <= {MAX_LATENESS_SECONDS * 1_000_000}"
    rainy = ", ".join(f"'{w}'" for w in RAINY_WEATHER)
    return (
        f"SELECT t.street, t.execution_time, max(density_score) AS score, max(r.execution_time) AS rain_time FROM ({TRAFFIC_ENRICH_SQL}) t "
        f"JOIN (SELECT street, execution_time FROM ({WEATHER_ENRICH_SQL}) WHERE {on_time} AND weather_main IN ({rainy})) r "
        "ON t.street = r.street AND r.execution_time BETWEEN t.execution_time - INTERVAL 30 MINUTE AND t.execution_time "
        f"WHERE t.traffic_density = 'high' AND {on_time.replace('execution_time', 't.execution_time')} GROUP BY ALL"
    )


WET_CONGESTION_SQL = _wet_sql()
