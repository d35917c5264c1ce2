"""The two live streams: decode, enrich and upsert each topic into its keyed live table.

Both are stateless per row.  Each micro-batch goes through ``foreachBatch``:
messages without a key are written to the quarantine side table, valid ones
are reduced to one row per (street, execution_time) and written as the
batch's own folder of the live table.  Progress is checkpointed, so a
restarted query resumes after the last committed batch, and a replayed batch
rewrites the same folders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetlens.functions.calendar import execution_hour
from streetlens.functions.traffic import density_score, traffic_density
from streetlens.functions.bundles import generate_weather_features
from streetlens.operators.enrich import LIVE_KEY, WEATHER_NARROWED, live_traffic_table, live_weather_table
from streetlens.sources.live import batch_folder, compact_live_table, read_live_table, upsert_batch
from streetlens.sources.messages import decode_traffic, decode_weather, is_valid_observation, quarantine
from streetlens.sources.schemas import LIVE_TRAFFIC_SCHEMA, LIVE_WEATHER_SCHEMA
from streetlens.sources.topics import topic_stream_scan

ORDER_COLUMN = "msg_id"


def traffic_live_rows(decoded: DataFrame) -> DataFrame:
    """Live traffic columns (plus ``density_score`` and ``msg_id``) of decoded valid messages."""
    rows = decoded.where(is_valid_observation()).withColumn("density_score", density_score())
    rows = rows.withColumns(
        {"traffic_density": traffic_density("density_score"), "execution_hour": execution_hour()}
    )
    return rows.select(*[f.name for f in LIVE_TRAFFIC_SCHEMA.fields], "density_score", ORDER_COLUMN)


def weather_live_rows(decoded: DataFrame) -> DataFrame:
    """Live weather columns (plus ``msg_id``): labels decided on doubles, then narrowed to float."""
    rows = generate_weather_features(decoded.where(is_valid_observation()))
    rows = rows.withColumn("execution_hour", execution_hour()).withColumns(
        {c: F.col(c).cast("float") for c in WEATHER_NARROWED}
    )
    return rows.select(*[f.name for f in LIVE_WEATHER_SCHEMA.fields], ORDER_COLUMN)


def _upsert_writer(decode, to_rows, live_table: str, quarantine_table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine(decoded).write.mode("overwrite").parquet(batch_folder(quarantine_table, batch_id))
            upsert_batch(to_rows(decoded), batch_id, live_table, LIVE_KEY, ORDER_COLUMN)
        finally:
            decoded.unpersist()

    return write


def _start(stream: DataFrame, writer, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.queryName(name).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def traffic_stream(
    source: DataFrame,
    live_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "traffic_stream",
) -> StreamingQuery:
    """Start the traffic stream from a streaming DataFrame of topic messages."""
    writer = _upsert_writer(decode_traffic, traffic_live_rows, live_table, quarantine_table)
    return _start(source, writer, checkpoint, name, trigger)


def weather_stream(
    source: DataFrame,
    live_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "weather_stream",
) -> StreamingQuery:
    """Start the weather stream from a streaming DataFrame of topic messages."""
    writer = _upsert_writer(decode_weather, weather_live_rows, live_table, quarantine_table)
    return _start(source, writer, checkpoint, name, trigger)


def read_live_traffic(spark: SparkSession, live_table: str, with_extras: bool = False) -> DataFrame:
    """The live traffic table; ``with_extras`` keeps ``density_score`` and ``msg_id``."""
    rows = read_live_table(spark, live_table, LIVE_KEY, ORDER_COLUMN)
    return rows if with_extras else live_traffic_table(rows)


def read_live_weather(spark: SparkSession, live_table: str, with_extras: bool = False) -> DataFrame:
    """The live weather table; ``with_extras`` keeps ``msg_id``."""
    rows = read_live_table(spark, live_table, LIVE_KEY, ORDER_COLUMN)
    return rows if with_extras else live_weather_table(rows)


def compact(spark: SparkSession, live_table: str) -> int:
    """Fold the finished micro-batches of a live table into snapshots; returns the last one folded."""
    return compact_live_table(spark, live_table, LIVE_KEY, ORDER_COLUMN)


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5, batches: int | None = None) -> None:
    """Wait until every query ends; when any fails, stop the others and raise its error.

    With ``batches``, all are stopped once each has finished so many micro-batches, wherever
    they are in the next one.  Only the given queries are watched, not every query of the session.
    """
    finished = lambda q: q.lastProgress["batchId"] + 1 if q.lastProgress else 0
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active or batches is not None and min(map(finished, queries)) >= batches:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_live_streams(
    spark: SparkSession,
    traffic_source: DataFrame,
    weather_source: DataFrame,
    traffic_live: str,
    weather_live: str,
    traffic_quarantine: str,
    weather_quarantine: str,
    traffic_checkpoint: str,
    weather_checkpoint: str,
    trigger: dict | None = None,
    batches: int | None = None,
) -> None:
    """Run both streams in one session, each with its own checkpoint; any failure ends the run.

    With ``batches``, the run stops after so many micro-batches of each; the next run resumes there.
    """
    queries = [
        traffic_stream(traffic_source, traffic_live, traffic_quarantine, traffic_checkpoint, trigger),
        weather_stream(weather_source, weather_live, weather_quarantine, weather_checkpoint, trigger),
    ]
    await_all(spark, queries, 0.1 if batches else 0.5, batches)


def run_from_kafka(spark: SparkSession, servers: str, root: str, trigger: dict | None = None) -> None:
    """Keep both live tables current from their Kafka topics; tables and checkpoints lie in ``root``."""
    sources = (topic_stream_scan(spark, servers, topic) for topic in ("traffic_data", "weather_data"))
    places = (f"{root}/{kind}/{topic}" for kind in ("live", "quarantine", "checkpoints") for topic in ("traffic", "weather"))
    run_live_streams(spark, *sources, *places, trigger)


# DuckDB statements of the live tables the streams leave behind, for cross-checking.
def _live_sql() -> tuple[str, str]:
    from streetlens.operators.enrich import LIVE_TRAFFIC_SQL, LIVE_WEATHER_SQL

    t = ", ".join(f.name for f in LIVE_TRAFFIC_SCHEMA.fields)
    w = ", ".join(f.name for f in LIVE_WEATHER_SCHEMA.fields)
    return f"SELECT {t} FROM ({LIVE_TRAFFIC_SQL})", f"SELECT {w} FROM ({LIVE_WEATHER_SQL})"


TRAFFIC_STREAM_SQL, WEATHER_STREAM_SQL = _live_sql()
