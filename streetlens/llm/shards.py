"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled with a seed and ranked within their stratum.  Sorting all rows by
fractional rank, (rank - 1/2) / stratum size, interleaves the strata in proportion,
and cutting that order into equal runs gives shards whose sizes differ by one row at
most and whose mixture is that of the whole.

Global ranks need no task that sees a whole stratum: rows fall into buckets of the
shuffled order, bucket sizes are summed up to offsets, and rows are numbered within
their bucket.  Buckets hold about the square root of all rows, so neither a bucket
nor the table of offsets becomes large.

Results for odd input: rows without a stratum form one of their own; repeated rows
take one place each; an empty table gives an empty one; further columns are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_IN_BUCKET = 1000


def _numbered(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within ``group`` by ``bucket`` and ``order``; buckets must rise with the order."""
    keyed = rows.withColumn("_bucket", F.struct(*group, bucket.alias("n")))
    sizes = keyed.groupBy("_bucket").count()
    before = Window.partitionBy(*(f"_bucket.{g}" for g in group)).orderBy("_bucket.n").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return keyed.withColumn(name, place).join(offsets, "_bucket").withColumn(name, F.col(name) + F.col("_offset")).drop("_bucket", "_offset")


def interleave(rows: DataFrame, shards: int, stratum: str = "source", identity: tuple[str, ...] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, without gaps from 0).

    ``identity`` names the columns that tell rows apart; with the seed they decide
    the shuffled order, so a rerun gives the same shards.
    """
    total = rows.count()
    buckets = max(1, total // max(LEAST_IN_BUCKET, math.isqrt(total)))
    in_bucket = lambda share: F.least(F.floor(share * buckets), F.lit(buckets - 1))

    shuffled = rows.withColumn("_stratum", F.struct(F.col(stratum).alias("value"))).withColumn("_draw", F.xxhash64(F.lit(seed), *identity))
    share = F.shiftrightunsigned("_draw", 11) / F.lit(2.0**53)
    order = [F.shiftrightunsigned("_draw", 11), "_draw", *identity]
    ranked = _numbered(shuffled, ["_stratum"], in_bucket(share), order, "_rank")
    sizes = rows.groupBy(F.struct(F.col(stratum).alias("value")).alias("_stratum")).agg(F.count("*").alias("_size"))
    mixed = ranked.join(sizes, "_stratum").withColumn("_share", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = _numbered(mixed, [], in_bucket(F.col("_share")), ["_share", "_stratum", *order[1:]], "_place")

    # Integer division keeps the cuts exact for any number of rows.
    shard = F.expr(f"(_place * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_place") - first).cast("long"))
        .drop("_stratum", "_draw", "_rank", "_size", "_share", "_place")
    )


def write_shards(sharded: DataFrame, shards: int, path: str) -> None:
    """Write one folder per shard, ``shard=N``, each sorted by slot."""
    sharded.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
