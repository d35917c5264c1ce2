from collections import Counter

from pyspark.sql import functions as F

from streetlens.llm import shards
from tests.llm.samples import documents, odd_documents


def check(rows, n):
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes[i] for i in range(n)) <= 1
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(shards, "LEAST_IN_BUCKET", 50)  # several buckets even for a small table
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then 'big' when id % 50 = 1 then null else 's' || id % 7 end").alias("source"))
    rows = shards.interleave(docs, 16).collect()
    check(rows, 16)
    whole, part = Counter(r.source for r in rows), Counter((r.shard, r.source) for r in rows)
    assert all(abs(part[s, source] - n / 16) <= 2 for source, n in whole.items() for s in range(16))
    assert {(r.doc_id, r.shard, r.slot) for r in shards.interleave(docs.repartition(5), 16).collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_odd_rows(spark):
    docs = odd_documents(spark, ["a"] * 20)
    rows = shards.interleave(docs, 4).collect()
    assert len(rows) == docs.count() and set(docs.columns) <= set(rows[0].asDict())
    check(rows, 4)
    assert shards.interleave(docs.limit(0), 4).count() == 0
    check(shards.interleave(documents(spark, ["a", "b"]), 4).collect(), 2)


def test_write_shards(spark, scratch):
    shards.write_shards(shards.interleave(documents(spark, ["a"] * 9), 3), 3, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").groupBy("shard").count().where("count = 3").count() == 3
