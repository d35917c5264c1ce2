"""The observation archive: Parquet partitioned by ``year``, ``month`` and ``day``."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.calendar import wall_time_literal

PARTITION_COLUMNS = ["year", "month", "day"]


def day_filter(run_date: dt.date, ts: str = "execution_time"):
    """Half-open range ``[run_date 00:00, next day 00:00)`` on a zone-less time; nulls drop out."""
    start = dt.datetime.combine(run_date, dt.time())
    end = start + dt.timedelta(days=1)
    t = F.col(ts)
    return (t >= wall_time_literal(start)) & (t < wall_time_literal(end))


def partition_path(archive: str, run_date: dt.date) -> str:
    return f"{archive.rstrip('/')}/year={run_date.year}/month={run_date.month}/day={run_date.day}"


def write_archive_day(rows: DataFrame, archive: str, run_date: dt.date) -> None:
    """Replace one date's partition of the archive with ``rows``.

    The partition folder is overwritten as a whole, so rerunning a date leaves
    the same files, an empty day replaces stale rows too, and other dates are
    never touched.
    """
    rows.drop(*[c for c in PARTITION_COLUMNS if c in rows.columns]).write.mode("overwrite").parquet(
        partition_path(archive, run_date)
    )


def write_archive(rows: DataFrame, archive: str) -> None:
    """Write rows of several dates; each date present replaces its partition (dynamic overwrite).

    The ``rebalance`` hint lets adaptive execution cut each date into files of
    the advisory size, instead of every input task writing a small file per date.
    """
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(archive)
    )


def read_archive(
    spark: SparkSession, archive: str, dates: list[dt.date] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Read the archive; with ``dates``, only those partitions are listed and read.

    With ``schema`` (partition columns included) the archive is read as declared,
    which also works when every partition is empty.
    """
    reader = spark.read.option("basePath", archive)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(archive)
    df = df.withColumns({c: F.col(c).cast("int") for c in PARTITION_COLUMNS})
    if dates:
        cond = None
        for d in dates:
            c = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
            cond = c if cond is None else cond | c
        df = df.where(cond)
    return df


_PARTITION_RE = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/")


def archived_files(spark: SparkSession, archive: str, schema: T.StructType) -> dict[str, dt.date]:
    """Every file of the archive with its date, from the file listing alone (no job)."""
    try:
        files = spark.read.schema(schema).option("basePath", archive).parquet(archive).inputFiles()
    except AnalysisException:
        return {}
    return {f: dt.date(*map(int, m.groups())) for f in files if (m := _PARTITION_RE.search(f))}


def replace_archive_dates(rows: DataFrame, archive: str, dates: list[dt.date], schema: T.StructType) -> None:
    """Replace the partitions of all ``dates`` with ``rows``, also of those without new rows.

    New rows are written first; what is left of earlier files of these dates is emptied
    after that.  A run that stops half-way leaves every date with its old or its new rows.
    """
    spark = rows.sparkSession
    before = archived_files(spark, archive, schema)
    write_archive(rows, archive)
    left = {day for f, day in archived_files(spark, archive, schema).items() if f in before}
    for day in sorted(left & set(dates)):
        write_archive_day(rows.limit(0), archive, day)
