"""Neighbour-row operators over time-ordered series, built to split hot keys.

Consecutive-row logic (gaps, transitions, sessions, as-of lookups) is usually
written with ``lag`` over a window partitioned by street.  That puts each
street in one task, and one busy street can hold a third of all rows.  These
helpers split each series into time buckets instead:

1. inside a (street, bucket) partition the neighbour comes from an ordinary
   window function;
2. for the first row of a bucket the neighbour is the last row of the nearest
   earlier non-empty bucket, taken from a summary with one row per key and bucket.

The answer is exactly that of a street-wide ``lag``, but no task ever holds more
than one bucket of one street.  Buckets default to one day.  The live tables hold
at most one row per street and second, so a bucket has at most 86,400 rows however
busy its street is, and the street-wide window over the summary sees one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.functions.calendar import truncate_wall_time

DEFAULT_BUCKET = "day"


def _bucket(ts: str, unit: str) -> Column:
    return truncate_wall_time(ts, unit)


def bucket_ends(
    df: DataFrame, keys: list[str], ts: str, cols: list[str], bucket_unit: str = DEFAULT_BUCKET
) -> DataFrame:
    """The summary of a series: per ``keys`` and ``_bucket``, ``cols`` of the row with the greatest ``ts``, as ``_last``."""
    return df.groupBy(*keys, _bucket(ts, bucket_unit).alias("_bucket")).agg(
        F.max_by(F.struct(*cols), F.col(ts)).alias("_last")
    )


def previous_row(
    df: DataFrame,
    keys: list[str],
    ts: str,
    carry: list[str],
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<c>`` for each ``c`` in ``carry``: the values of
    the row with the same keys and the greatest earlier ``ts`` (null for the first).

    ``ts`` must be unique within ``keys``, as it is in the keyed live tables.
    """
    cols = [ts] + carry
    b = "_bucket"
    data = df.withColumn(b, _bucket(ts, bucket_unit))
    w = Window.partitionBy(*keys, b).orderBy(ts)
    data = data.withColumns({f"_in_{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "_has_prev_in_bucket", F.row_number().over(w) > 1
    )
    last = bucket_ends(df, keys, ts, cols, bucket_unit)
    wb = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("_last").over(wb).alias("_carried"))
    joined = data.join(carried, on=keys + [b], how="left")
    out = joined.withColumns(
        {
            f"prev_{c}": F.when(F.col("_has_prev_in_bucket"), F.col(f"_in_{c}")).otherwise(
                F.col("_carried").getField(c)
            )
            for c in cols
        }
    )
    return out.drop(b, "_has_prev_in_bucket", "_carried", *[f"_in_{c}" for c in cols])


def running_max(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    out: str,
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over rows with the same keys and
    ``ts`` up to and including the current row's, carried across buckets."""
    b = "_bucket"
    data = df.withColumn(b, _bucket(ts, bucket_unit))
    w = Window.partitionBy(*keys, b).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_in_max", F.max(value).over(w))
    per_bucket = data.groupBy(*keys, b).agg(F.max(value).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, b, F.max("_bucket_max").over(wb).alias("_carried_max"))
    joined = data.join(carried, on=keys + [b], how="left")
    return joined.withColumn(out, F.greatest("_in_max", "_carried_max")).drop(
        b, "_in_max", "_carried_max"
    )


def latest_before(
    events: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    ts: str,
    lookup_ts: str,
    lookup_cols: list[str],
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """As-of lookup: for each event row, the lookup row with the same keys and the
    greatest ``lookup_ts`` not after the event's ``ts``.

    Adds ``lookup_ts`` and ``lookup_cols`` (null when there is none).  Events and
    lookup rows are merged into one time-ordered series and the last lookup row
    is carried forward, so no pairs are ever formed.  ``lookup_ts`` must be unique
    within ``keys``.
    """
    carried = [lookup_ts] + lookup_cols
    ev = events.withColumn("_is_event", F.lit(True)).withColumn("_t", F.col(ts))
    lk = lookup.select(
        *keys, F.struct(*[F.col(c) for c in carried]).alias("_lk"), F.col(lookup_ts).alias("_t")
    ).withColumn("_is_event", F.lit(False))
    ev = ev.withColumn("_lk", F.lit(None).cast(lk.schema["_lk"].dataType))
    extra = [c for c in events.columns if c not in keys]
    lk = lk.select(*keys, *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in extra], "_lk", "_t", "_is_event")
    ev = ev.select(*keys, *extra, "_lk", "_t", "_is_event")
    series = ev.unionByName(lk)
    b = "_bucket"
    series = series.withColumn(b, _bucket("_t", bucket_unit))
    # A lookup row at the same time as an event counts as "not after" it.
    order = [F.col("_t"), F.col("_is_event")]
    w = (
        Window.partitionBy(*keys, b)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    series = series.withColumn("_in_last", F.last("_lk", ignorenulls=True).over(w))
    # One summary row per non-empty bucket, with the bucket's last lookup row
    # (null when it has none); the carried value is the last non-null one of
    # the earlier buckets.
    per_bucket = series.groupBy(*keys, b).agg(
        F.max_by(F.col("_lk"), F.when(~F.col("_is_event"), F.col("_t"))).alias("_bucket_last")
    )
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prev = per_bucket.select(
        *keys, b, F.last("_bucket_last", ignorenulls=True).over(wb).alias("_carried")
    )
    rows = series.where(F.col("_is_event")).join(prev, on=keys + [b], how="left")
    found = F.coalesce(F.col("_in_last"), F.col("_carried"))
    return rows.select(
        *keys, *extra, *[found.getField(c).alias(c) for c in carried]
    )
