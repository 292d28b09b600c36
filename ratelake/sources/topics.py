"""Message topics: batch reads, stream subscriptions, message encoding and publishing.

A topic row is ``msg_id bigint, topic_part int, ts timestamp, value string``. Offline a topic is a
Parquet table (or a folder of them); with a broker it is a Kafka topic, whose offset, partition
and timestamp give the same columns (``msg_id`` then orders a key only within its partition).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import TOPIC_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    ``kind`` is ``"parquet"`` (``path`` a folder, ``pattern`` the name of one table within it, which
    may be a file or itself a folder of files) or
    ``"kafka"`` (``path`` the bootstrap servers, ``topic`` the topic name).
    """

    kind: str
    path: str
    topic: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None


FILES_PER_TRIGGER = 1024


def parquet_topic(root: str, table: str, topic: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> TopicSource:
    """The topic kept as the Parquet table ``{root}/{table}.parquet``.

    A stream over it takes at most ``max_files_per_trigger`` files per micro-batch, so a large
    backlog is consumed in bounded batches rather than one.
    """
    return TopicSource(kind="parquet", path=root.rstrip("/"), topic=topic, pattern=f"{table}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if source.kind == "kafka":
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", source.path)
               .option("subscribe", source.topic).option("startingOffsets", "earliest").load())
        return _from_kafka(raw)
    return spark.read.schema(TOPIC_SCHEMA).parquet(_table_path(source))


def stream_subscribe(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A topic as a streaming DataFrame, from its earliest message, tolerating lost offsets."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source.path)
                  .option("subscribe", source.topic).option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(_table_path(source))


def _table_path(source: TopicSource) -> str:
    """The topic's table as a glob that only it matches: streams take a file by glob, not by its plain path."""
    return f"{source.path}/{source.pattern[:-1]}[{source.pattern[-1]}]" if source.pattern else source.path


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("offset").alias("msg_id"), F.col("partition").alias("topic_part"),
                      F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))


def encode_messages(df: DataFrame, key: str, fields: list[str], seq: str) -> DataFrame:
    """One message per row: ``seq``, the key, and a JSON object of ``fields`` with nulls written out.

    A NaN double is written as JSON null.
    """
    cols = []
    for name in fields:
        c = F.col(name)
        if dict(df.dtypes)[name] in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    body = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.col(seq).cast("bigint").alias("seq"), F.col(key).alias("key"), body.alias("value"))


def stream_publish(messages: DataFrame, sink: TopicSource, mode: str = "append") -> None:
    """Write messages (``key``, ``value`` and optional ``seq``) to a topic, from the executors."""
    if sink.kind == "kafka":
        (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").option("kafka.bootstrap.servers", sink.path)
         .option("topic", sink.topic).save())
        return
    messages.withColumn("topic", F.lit(sink.topic)).write.mode(mode).parquet(f"{sink.path}/{sink.topic}")


publish = stream_publish
