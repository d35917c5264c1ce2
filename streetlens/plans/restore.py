"""Rebuilding the serving tables after their loss, from the archives and what the topics still keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.calendar import execution_hour, wall_time_literal
from streetlens.functions.traffic import density_score
from streetlens.operators.enrich import LIVE_KEY, WEATHER_NARROWED, latest_per_key
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans.daily import traffic_archive_rows, weather_archive_rows
from streetlens.plans.parallel import run_together
from streetlens.sources.archive import read_archive, write_archive
from streetlens.sources.daily import create_daily_table
from streetlens.sources.live import restore_live_table
from streetlens.sources.messages import decode_traffic, decode_weather
from streetlens.sources.schemas import (
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    TRAFFIC_ARCHIVE_SCHEMA,
    WEATHER_ARCHIVE_SCHEMA,
)
from streetlens.streaming.live import ORDER_COLUMN, traffic_live_rows, weather_live_rows

KEPT_HOURS = 48
_ID = T.StructField(ORDER_COLUMN, T.LongType())
ARCHIVES = {
    "traffic": (traffic_archive_rows, T.StructType([*TRAFFIC_ARCHIVE_SCHEMA, _ID])),
    "weather": (weather_archive_rows, T.StructType([*WEATHER_ARCHIVE_SCHEMA, _ID])),
}


def archive_until(messages: dict[str, DataFrame], root: str, midnight: dt.date) -> None:
    """Archive every valid observation delivered before ``midnight``, with its message id, under its own date."""
    def archive(topic: str) -> None:
        delivered = messages[topic].where(F.col("broker_time") < wall_time_literal(midnight))
        rows = ARCHIVES[topic][0](delivered, keep=[ORDER_COLUMN]).where("street is not null")
        write_archive(rows, f"{root}/archive/{topic}")

    run_together(*(lambda t=t: archive(t) for t in ARCHIVES))


def still_kept(messages: DataFrame, now: dt.datetime, hours: int = KEPT_HOURS) -> DataFrame:
    """What a topic still keeps at ``now``."""
    return messages.where(F.col("broker_time") >= wall_time_literal(now - dt.timedelta(hours=hours)))


def restore_serving(spark: SparkSession, kept: dict[str, DataFrame], root: str) -> None:
    """Rebuild both live and both daily tables in ``root`` from its archives and the ``kept`` messages.

    An observation that both hold counts once.  Each table is replaced as a whole, so the
    job may be repeated, also after a run that broke off; any failed write ends it.
    The streams go on from the restored live tables, with new or old checkpoints.
    """
    archived = {t: read_archive(spark, f"{root}/archive/{t}", schema=ARCHIVES[t][1]) for t in ARCHIVES}
    recent = {"traffic": traffic_live_rows(decode_traffic(kept["traffic"])), "weather": weather_live_rows(decode_weather(kept["weather"]))}
    derived = {
        "traffic": {"density_score": density_score(), "execution_hour": execution_hour()},
        "weather": {"execution_hour": execution_hour()} | {c: F.col(c).cast("float") for c in WEATHER_NARROWED},
    }

    def live(topic: str) -> None:
        older = archived[topic].withColumns(derived[topic]).select(recent[topic].columns)
        rows = latest_per_key(older.union(recent[topic]), LIVE_KEY, [ORDER_COLUMN])
        restore_live_table(rows, f"{root}/live/{topic}")

    run_together(
        lambda: live("traffic"),
        lambda: live("weather"),
        lambda: create_daily_table(daily_traffic(archived["traffic"]), f"{root}/daily_traffic", DAILY_TRAFFIC_SCHEMA),
        lambda: create_daily_table(daily_weather(archived["weather"]), f"{root}/daily_weather", DAILY_WEATHER_SCHEMA),
    )


# DuckDB statement of the restored live traffic table, for cross-checking.
def _restore_sql() -> str:
    from streetlens.streaming.live import TRAFFIC_STREAM_SQL

    now = "(SELECT max(t) FROM (SELECT max(broker_time) AS t FROM traffic_messages UNION ALL SELECT max(broker_time) FROM weather_messages))"
    with_id = TRAFFIC_STREAM_SQL.replace("SELECT ", "SELECT msg_id, ", 1)
    return (
        f"SELECT l.* EXCLUDE (msg_id), CASE WHEN m.broker_time >= {now} - INTERVAL {KEPT_HOURS} HOUR THEN 'topic' ELSE 'archive' END AS source "
        f"FROM ({with_id}) l JOIN traffic_messages m USING (msg_id)"
    )


SERVING_RESTORE_SQL = _restore_sql()
