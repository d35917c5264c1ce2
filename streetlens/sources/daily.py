"""Daily serving tables: Parquet partitioned by date, merged by key.

A merge replaces every row whose key (year, month, day, street, part_of_day)
the update produces and leaves every other row as it was.  Only the dates in
the update are read and rewritten.  The merged dates are staged first and then
swapped in with a dynamic partition overwrite, because Spark cannot overwrite
a folder it is reading in the same job.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.operators.enrich import latest_per_key
from streetlens.sources.schemas import DAILY_KEY
from streetlens.sources.tables import conform

PARTITION_COLUMNS = ["year", "month", "day"]
_PARTITION_RE = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/")


def _write_partitioned(df: DataFrame, path: str, dynamic: bool, rebalance: bool = True) -> None:
    # Daily tables hold a few rows per street and date: rebalance on the date
    # so each date partition of the table gets few files of a useful size.
    if rebalance:
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    w = df.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_daily_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a daily table in its declared column order."""
    return conform(spark.read.schema(schema).option("basePath", path).parquet(path), schema)


def create_daily_table(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Create (or fully replace) a daily table from existing rows."""
    _write_partitioned(conform(rows, schema), path, dynamic=False)


def replace_rows(
    spark: SparkSession, path: str, updates: DataFrame, dates: list[tuple[int, int, int]], schema: T.StructType, staging: str
) -> None:
    """Replace the rows of a daily table that have a key of ``updates``, all dated within ``dates`` (year, month, day).

    For updates that are costly to compute: they are read once.  ``staging`` is a fresh folder.
    """
    # One folder per date, so only these are listed and read.
    within = reduce(or_, (reduce(and_, (F.col(c) == v for c, v in zip(PARTITION_COLUMNS, d))) for d in dates))
    existing = read_daily_table(spark, path, schema).where(within)
    both = existing.withColumn("_new", F.lit(0)).unionByName(conform(updates, schema).withColumn("_new", F.lit(1)))
    _write_partitioned(latest_per_key(both, DAILY_KEY, ["_new"]).drop("_new"), staging, dynamic=False, rebalance=False)
    _write_partitioned(conform(spark.read.schema(schema).option("basePath", staging).parquet(staging), schema), path, dynamic=True)


def merge_daily_table(
    spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType, staging: str
) -> None:
    """Merge ``updates`` into the daily table at ``path`` by key; never appends.

    ``staging`` is a fresh folder for this run's intermediate files.
    """
    staged_updates = f"{staging}/updates"
    _write_partitioned(conform(updates, schema), staged_updates, dynamic=False, rebalance=False)
    upd = spark.read.schema(schema).option("basePath", staged_updates).parquet(staged_updates)
    # The dates touched come from the staged folder's file listing: no job.
    dates = sorted({m.groups() for m in map(_PARTITION_RE.search, upd.inputFiles()) if m})
    if not dates:
        return
    cond = None
    for y, m, d in dates:
        c = (F.col("year") == int(y)) & (F.col("month") == int(m)) & (F.col("day") == int(d))
        cond = c if cond is None else cond | c
    existing = spark.read.schema(schema).option("basePath", path).parquet(path).where(cond)
    kept = existing.join(upd.select(*DAILY_KEY), on=DAILY_KEY, how="left_anti")
    merged = conform(kept, schema).unionByName(conform(upd, schema))
    staged_merge = f"{staging}/merged"
    _write_partitioned(merged, staged_merge, dynamic=False, rebalance=False)
    _write_partitioned(
        conform(spark.read.schema(schema).option("basePath", staged_merge).parquet(staged_merge), schema),
        path,
        dynamic=True,
    )
