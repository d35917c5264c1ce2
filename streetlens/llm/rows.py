"""Helpers shared by the corpus operators: row identity and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.sources.tables import work_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write rows as Parquet under the shared checkpoint folder and read them back.

    Cuts lineage, so a lost executor costs a reread and not a recomputation, and
    gives later joins plain inputs that Spark can split when a key is hot.  With
    ``free_shuffles``, shuffle files are deleted once the table stands; else they stay on
    the executors' disks until the session collects them.
    """
    spark = rows.sparkSession
    path = f"{work_dir(spark, name)}/{name}"
    before = spark.conf.get(_FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells two rows apart: the id and the text.

    A struct compares its null fields as equal, so rows without an id or text
    join like any other; rows equal in both get one result.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it.

    Unlike a column of its own, this also holds where Spark moves a filter on the outcome
    to the scan, or merges projections so that a lambda would compute the value anew for
    every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
