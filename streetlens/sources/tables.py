"""Reading the landed tables of a data folder and conforming frames to declared schemas."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "locations",
    "traffic_messages",
    "weather_messages",
    "weather_responses",
    "camera_detections",
    "camera_frames",
    "frame_boxes",
    "daily_traffic_prior",
    "daily_weather_prior",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns in declared order, cast to declared types."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` setting, which a
    cluster points at shared storage.  Each call returns a new sub-folder so runs
    never share or clear each other's output.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # Driver and executors are one process here, so any folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/streetlens/{name}-{uuid.uuid4().hex}"


def column_or_name(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
