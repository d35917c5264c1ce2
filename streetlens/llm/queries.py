"""The corpus operators applied to a folder of landed tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm import archives, decontaminate, lines, overlap, passages, personal, pieces, quality, search, secrets, shards, simhash
from streetlens.llm.rows import row_key
from streetlens.sources.tables import read_table, work_dir


def _listed(spans: Column, kind) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of the plain identifiers, and all spans, disguised ones included."""
    found = personal.personal_data(read_table(spark, data_dir, "documents"))
    kind = lambda s: s.kind
    order = lambda s: F.array_position(F.array(*map(F.lit, personal.KINDS)), s.kind)
    every = F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(s.start.alias("start"), order(s).alias("order"), s.end.alias("end"), s.kind.alias("kind"))))
    return found.select(
        "doc_id",
        *(_count(k).alias(f"n_{k}") for k in personal.KINDS),
        F.sha2(_listed(F.col("plain"), kind), 256).alias("base_sha256"),
        _listed(every, kind).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures per document and whether the rules keep it."""
    measured = quality.apply_quality_rules(read_table(spark, data_dir, "documents")).select("doc_id", "measures.*", "failed_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards that each match the mixture of sources; row counts differ by one at most."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = shards.interleave(docs, 16, identity=("doc_id", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and digest of the base rules' spans, and the spans of all rules."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.secret_spans(docs)
    base = [r.name for r in secrets.BASE_RULES]
    spans = F.coalesce(F.col("spans"), F.array().cast(found.schema["spans"].dataType))
    rows = docs.select("doc_id", row_key().alias("key")).join(found, "key", "left").withColumn("spans", spans)
    rows = rows.withColumn("base", F.filter("spans", lambda s: s.rule.isin(base)))
    kind = lambda s: F.element_at(F.array(*map(F.lit, secrets.KINDS)), s.order + 1)
    count = lambda k: F.size(F.filter("base", lambda s: s.order == k)).cast("long")
    return rows.select(
        "doc_id",
        *(count(n).alias(f"n_{k}") for n, k in enumerate(secrets.KINDS)),
        F.sha2(_listed(F.col("base"), kind), 256).alias("base_sha256"),
        _listed(F.array_distinct(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.order.alias("order"), s.end.alias("end")))), kind).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("group").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the edits between passage and item."""
    return decontaminate.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to the text again.

    The environment variable TOKENIZER_DIR names the folder of the model.
    """
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.decode(pieces.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, in the order of the merged capture index.

    Pages carry no capture time; ids rise with capture, so they stand in as seconds.
    """
    path = f"{work_dir(spark, 'archives')}/warc"
    archives.write_archives(read_table(spark, data_dir, "pages"), path, F.timestamp_seconds("page_id"))
    merged = archives.merge_runs(archives.capture_runs(spark, path))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "range", "place")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    found = passages.drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word shingles and group of linked documents of every document."""
    return overlap.similar_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("group", "component_id")
