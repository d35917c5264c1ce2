"""Reading and publishing the two message topics.

On a cluster the topics live in Kafka: ``topic_stream_scan`` and
``topic_batch_scan`` read them with Spark's Kafka source and
``publish_messages`` writes with its Kafka sink (the connector jar must be on
the classpath).  Landed copies of a topic, stored as Parquet with the columns
``msg_id``, ``topic_partition``, ``broker_time`` and ``value``, are read with the
``landed_*`` functions; they give the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetlens.sources.files import is_file, names_in
from streetlens.sources.schemas import LANDED_MESSAGE_SCHEMA

CITY_ZONE = "Asia/Ho_Chi_Minh"


def kafka_columns(rows: DataFrame, zone: str = CITY_ZONE) -> DataFrame:
    """Rows of Spark's Kafka source with the columns of a landed topic.

    ``msg_id`` orders messages by time, partition and offset: its 38 digits are the
    milliseconds, 6 digits of the partition and 19 of the offset.  ``broker_time`` is
    the city's wall time, as observation times are, whatever the session's zone.
    """
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros("timestamp") / F.lit(1_000_000).cast("decimal(18,6)"))
    place = F.concat(F.unix_millis("timestamp"), F.lpad(F.col("partition").cast("string"), 6, "0"), F.lpad(F.col("offset").cast("string"), 19, "0"))
    return rows.select(
        place.cast("decimal(38,0)").alias("msg_id"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).alias("broker_time"),
        F.col("value"),
    )


def topic_stream_scan(spark: SparkSession, servers: str, topic: str, max_messages: int = 10_000_000, **options: str) -> DataFrame:
    """Unbounded read of one Kafka topic from the earliest offset, ``max_messages`` per micro-batch at most."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_messages))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_columns(reader.load())


def topic_batch_scan(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Bounded read of everything a Kafka topic still retains."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return kafka_columns(df)


def landed_batch_scan(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a landed topic stored as Parquet."""
    return spark.read.schema(LANDED_MESSAGE_SCHEMA).parquet(path)


def landed_stream_scan(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a landed topic: each new Parquet file is picked up once.

    ``path`` is a folder of Parquet files, or one Parquet file, which is then
    watched inside its folder.
    """
    reader = spark.readStream.schema(LANDED_MESSAGE_SCHEMA)
    if path.endswith(".parquet") and is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def publish_messages(messages: DataFrame, target: str, servers: str | None = None, topic: str | None = None) -> None:
    """Publish unkeyed JSON messages (a string ``value`` column) to a topic.

    With ``servers`` and ``topic`` the rows go to Kafka; otherwise they are
    appended as Parquet to the landing folder ``target``.
    """
    if servers and topic:
        (
            messages.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    messages.write.mode("append").parquet(target)


def unsent(messages: DataFrame, on_topic: DataFrame) -> DataFrame:
    """The messages that a topic lacks, given everything that it holds.

    Unkeyed messages with equal payloads can't be told apart, so a payload is sent as
    often as ``messages`` has it, less the copies already there.
    """
    copies = Window.partitionBy("value").orderBy("value")
    sent = on_topic.groupBy(F.col("value").cast("string").alias("value")).agg(F.count("*").alias("_sent"))
    numbered = messages.withColumn("_copy", F.row_number().over(copies)).join(sent, "value", "left")
    return numbered.where(F.col("_copy") > F.coalesce("_sent", F.lit(0))).select(messages.columns)


def publish_once(messages: DataFrame, topic: str, zone: str = CITY_ZONE) -> None:
    """Add those of the messages (a string ``value``) to a landed topic that it lacks.

    ``messages`` are all that their source has to say so far; publishing them again adds nothing.
    """
    spark = messages.sparkSession
    last = -1
    if "_SUCCESS" in names_in(spark, topic):
        on_topic = landed_batch_scan(spark, topic)
        last = on_topic.agg(F.coalesce(F.max("msg_id"), F.lit(-1))).first()[0]
        messages = unsent(messages, on_topic)
    now = F.convert_timezone(F.current_timezone(), F.lit(zone), F.localtimestamp())
    landed = messages.select(
        (F.monotonically_increasing_id() + F.lit(last + 1)).alias("msg_id"), F.lit(0).alias("topic_partition"), now.alias("broker_time"), F.col("value").cast("binary").alias("value")
    )
    landed.write.mode("append").parquet(topic)
