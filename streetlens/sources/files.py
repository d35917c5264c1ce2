"""Names and marker files, asked of a path's own file system, which may be one that only Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.getFileStatus(place).isFile()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what the folder holds, in order; none if it doesn't exist."""
    files, place = _place(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def put_marker(spark: SparkSession, path: str) -> None:
    """An empty file: it exists or it doesn't, so readers never see half of it."""
    files, place = _place(spark, path)
    files.create(place, True).close()
