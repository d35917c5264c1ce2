"""The nightly run on lasting tables: each night adds what was delivered since the last one.

A folder holds everything that lasts: one archive per topic with a folder per run and
observation date, both daily tables, and a marker per finished run.  A run takes the
messages delivered since the run before it, archives them under their observation dates,
late and future ones included, and rolls up anew the (street, date, part of day) keys
that they touch, from all archived rows of these keys.

A run may be repeated at any time, after a failure or after later runs: it takes the
same messages, writes the same folder and gives the same rows.  Rows of a run that never
finished are not read.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.calendar import wall_time_literal
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans.daily import traffic_archive_rows, weather_archive_rows
from streetlens.plans.parallel import run_together
from streetlens.sources.archive import PARTITION_COLUMNS
from streetlens.sources.daily import create_daily_table, read_daily_table, replace_rows
from streetlens.sources.files import names_in, put_marker
from streetlens.sources.schemas import (
    DAILY_KEY,
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    TRAFFIC_ARCHIVE_SCHEMA,
    WEATHER_ARCHIVE_SCHEMA,
)

UPDATED_ON = T.StructField("updated_on", T.DateType())
_RUN = T.StructField("run", T.DateType())
_DATE = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/")
# Per topic: observations of messages, their archive's columns, their rollup and its table's columns.
TOPICS = {
    "traffic": (traffic_archive_rows, TRAFFIC_ARCHIVE_SCHEMA, daily_traffic, DAILY_TRAFFIC_SCHEMA),
    "weather": (weather_archive_rows, WEATHER_ARCHIVE_SCHEMA, daily_weather, DAILY_WEATHER_SCHEMA),
}


def _table_schema(topic: str) -> T.StructType:
    return T.StructType([*TOPICS[topic][3], UPDATED_ON])


def finished_runs(spark: SparkSession, root: str) -> list[dt.date]:
    return [dt.date.fromisoformat(name) for name in names_in(spark, f"{root}/runs")]


def create_tables(spark: SparkSession, root: str, prior: dict[str, DataFrame]) -> None:
    """Start both daily tables from earlier rows, unless they exist."""
    def create(topic: str) -> None:
        if "_SUCCESS" not in names_in(spark, f"{root}/daily_{topic}"):
            create_daily_table(prior[topic].withColumn("updated_on", F.lit(None)), f"{root}/daily_{topic}", _table_schema(topic))

    run_together(*(lambda t=t: create(t) for t in TOPICS))


def read_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The daily table of a topic with ``updated_on``, the run that last gave the key new rows."""
    return read_daily_table(spark, f"{root}/daily_{topic}", _table_schema(topic))


def _add(spark: SparkSession, topic: str, delivered: DataFrame, root: str, midnight: dt.date, runs: list[dt.date], staging: str) -> None:
    to_rows, schema, roll_up, _ = TOPICS[topic]
    archive = f"{root}/archive/{topic}"
    own = f"{archive}/run={midnight}"
    to_rows(delivered).hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(own)
    # The dates come from the names of the new files: no job.
    written = spark.read.schema(schema).parquet(own).inputFiles()
    dates = sorted({tuple(map(int, m.groups())) for m in map(_DATE.search, written) if m})
    if not dates:
        return
    places = [f"{archive}/run=*/year={y}/month={m}/day={d}" for y, m, d in dates]
    rows = spark.read.schema(T.StructType([*schema, _RUN])).option("basePath", archive).parquet(*places)
    rows = rows.where(F.col("run").isin([*runs, midnight]))
    touched = rows.groupBy(*DAILY_KEY).agg(F.max("run").alias("updated_on"), F.max(F.col("run") == F.lit(midnight)).alias("touched"))
    updates = roll_up(rows).join(touched.where("touched").drop("touched"), DAILY_KEY)
    replace_rows(spark, f"{root}/daily_{topic}", updates, dates, _table_schema(topic), f"{staging}/{topic}")


def run_night(spark: SparkSession, messages: dict[str, DataFrame], root: str, midnight: dt.date, staging: str) -> None:
    """The run of one midnight: take what was delivered before it and no earlier run took.

    ``messages`` has the topics ``traffic`` and ``weather``; ``staging`` is a fresh folder.
    """
    runs = finished_runs(spark, root)
    if midnight not in runs and runs and runs[-1] > midnight:
        return  # a later run took these messages
    delivered = F.col("broker_time") < wall_time_literal(midnight)
    before = [r for r in runs if r < midnight]
    if before:
        delivered &= F.col("broker_time") >= wall_time_literal(before[-1])
    run_together(*(lambda t=t: _add(spark, t, messages[t].where(delivered), root, midnight, runs, staging) for t in TOPICS))
    put_marker(spark, f"{root}/runs/{midnight}")


def due_midnights(spark: SparkSession, messages: dict[str, DataFrame], root: str) -> list[dt.date]:
    """Midnights without a run, from the first delivery or the last run to the first one after all deliveries."""
    spans = [m.agg(F.min(F.to_date("broker_time")), F.max(F.to_date("broker_time"))).first() for m in messages.values()]
    first, last = min((s[0] for s in spans if s[0]), default=None), max((s[1] for s in spans if s[1]), default=None)
    if first is None:
        return []
    after = max([first, *finished_runs(spark, root)])
    return [after + dt.timedelta(days=n + 1) for n in range((last - after).days + 1)]
