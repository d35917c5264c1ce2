"""Keyed live tables written by streams: a later write for a key replaces the earlier row.

Each micro-batch is written to its own ``batch_id=<n>`` folder, overwriting
it, so a replayed batch leaves the table exactly as it was and no write ever
touches rows of other keys.  Readers keep one row per key: the one with the
greatest order value (``msg_id`` for topic rows, else the batch id).

``compact_live_table`` folds finished batches into snapshots, one per date, so that readers
need not open a folder per micro-batch forever.  A fold writes only the dates that its
batches touch, compares what it wrote with the table, and then puts a marker beside
them; until then nobody reads them.  Readers take the newest snapshot of each date and the
batches after the last fold.  Snapshots lie in ``_snapshots`` inside the table's folder:
``through=<last batch>/snapshot_date=<date>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.operators.enrich import latest_per_key
from streetlens.sources.files import names_in, put_marker

BATCH_COLUMN = "batch_id"
DATE_COLUMN = "snapshot_date"


class SnapshotMismatch(RuntimeError):
    """A snapshot differs from the live table it was folded from; it is not put to use."""


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}/_snapshots"


def upsert_batch(batch: DataFrame, batch_id: int, table: str, keys: list[str], order: str | None) -> None:
    """Write one micro-batch, reduced to one row per key, to its own batch folder."""
    rows = latest_per_key(batch, keys, [order]) if order else batch
    rows.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def _numbers(names: list[str], before: str, after: str = "") -> list[int]:
    return sorted(int(n[len(before) : len(n) - len(after)]) for n in names if n.startswith(before) and n.endswith(after))


def folded_through(spark: SparkSession, table: str) -> int:
    """The last micro-batch that snapshots in use hold; -1 without any."""
    return max(_numbers(names_in(spark, _snapshots(table)), "ready-"), default=-1)


def snapshot_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The newest snapshot in use of every date."""
    found = {}
    for fold in _numbers(names_in(spark, _snapshots(table)), "ready-"):
        folder = f"{_snapshots(table)}/through={fold}"
        found |= {n.removeprefix(f"{DATE_COLUMN}="): f"{folder}/{n}" for n in names_in(spark, folder) if n.startswith(DATE_COLUMN)}
    return found


def _stored_rows(spark: SparkSession, table: str, snapshots: list[str], batches: list[int]) -> DataFrame | None:
    """Rows of the snapshots and micro-batches, each with its ``batch_id``; snapshots count as earlier."""
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(*snapshots).withColumn(BATCH_COLUMN, F.lit(-1)))
    if batches:
        parts.append(spark.read.option("basePath", table).parquet(*(batch_folder(table, b) for b in batches)))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def _latest(rows: DataFrame, keys: list[str], order: str | None) -> DataFrame:
    return latest_per_key(rows, keys, [order, BATCH_COLUMN] if order else [BATCH_COLUMN]).drop(BATCH_COLUMN)


def read_live_table(spark: SparkSession, table: str, keys: list[str], order: str | None) -> DataFrame:
    """The current contents of a live table: one row per key, the latest write winning."""
    through = folded_through(spark, table)
    snapshots = snapshot_folders(spark, table)
    if not snapshots:
        return _latest(spark.read.parquet(table), keys, order)
    later = [b for b in _numbers(names_in(spark, table), f"{BATCH_COLUMN}=") if b > through]
    return _latest(_stored_rows(spark, table, list(snapshots.values()), later), keys, order)


def restore_live_table(rows: DataFrame, table: str, time: str = "execution_time") -> None:
    """Start a lost live table again from ``rows``, one per key, as snapshots older than any micro-batch."""
    target = f"{_snapshots(table)}/through=-1"
    dated = rows.select("*", F.to_date(time).alias(DATE_COLUMN))
    dated.hint("rebalance", DATE_COLUMN).write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(target)
    put_marker(rows.sparkSession, f"{_snapshots(table)}/ready--1")


def _digest(rows: DataFrame) -> dict:
    """Number of rows per date and a sum of hashes over all their columns."""
    columns = sorted(c for c in rows.columns if c != DATE_COLUMN)
    summed = rows.groupBy(F.col(DATE_COLUMN).cast("string")).agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))
    return {r[0]: (r[1], r[2]) for r in summed.collect()}


def compact_live_table(spark: SparkSession, table: str, keys: list[str], order: str | None, time: str = "execution_time") -> int:
    """Fold the finished micro-batches into one snapshot per date that they touch; returns the last one folded.

    The stream may run on meanwhile.  A fold that was interrupted is done again by the next
    one.  Raises ``SnapshotMismatch``, and leaves the table as it was, if a snapshot differs from it.
    """
    through = folded_through(spark, table)
    batches = [b for b in _numbers(names_in(spark, table), f"{BATCH_COLUMN}=") if b > through]
    while batches and "_SUCCESS" not in names_in(spark, batch_folder(table, batches[-1])):
        batches.pop()  # still being written
    if not batches:
        return through
    day = F.to_date(time).alias(DATE_COLUMN)
    touched = [str(r[0]) for r in _stored_rows(spark, table, [], batches).select(day).distinct().collect()]
    snapshots = snapshot_folders(spark, table)
    rows = _stored_rows(spark, table, [snapshots[d] for d in touched if d in snapshots], batches)
    current = _latest(rows, keys, order).select("*", day)
    target = f"{_snapshots(table)}/through={batches[-1]}"
    current.hint("rebalance", DATE_COLUMN).write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(target)
    # What the whole table says of these dates, read as readers do before the switch.
    live = _latest(_stored_rows(spark, table, list(snapshots.values()), batches), keys, order).select("*", day).where(day.isin(touched))
    if touched and _digest(spark.read.parquet(target)) != _digest(live):
        raise SnapshotMismatch(f"{target} differs from the live table")
    put_marker(spark, f"{_snapshots(table)}/ready-{batches[-1]}")
    return batches[-1]
