"""Stream ingestion of the three topics into keyed stores.

Each ingest reads its topic as a stream from the earliest message, skips empty micro-batches,
writes unusable messages to a quarantine table, curates the usable ones and upserts them into the
keyed store. Every output is partitioned by batch and overwritten on replay, and rows carry their
message id, so a restart resumes from the checkpoint and a replayed batch changes nothing. The
current state is the latest accepted message per key, whatever the batch boundaries were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.entities import BUSINESS, REVIEW, USER, Entity
from ratelake.operators.decode import classify, rejected_records, usable_records
from ratelake.operators.dedup import duplicate_gate
from ratelake.plans.curate import (BUSINESS_STORE_COLUMNS, BUSINESS_STORE_SCHEMA, REVIEW_STORE_COLUMNS, REVIEW_STORE_SCHEMA,
                                   USER_STORE_COLUMNS, USER_STORE_SCHEMA, accept_business, shape_business, shape_user)
from ratelake.sources.store import KeyedStore
from ratelake.sources.topics import TopicSource, stream_subscribe
from ratelake.streaming.runner import micro_batch

USER_BATCH_SIZE = 2000
BATCHES_PER_FOLDER = 128


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingest: keyed store, quarantine, checkpoint, and the gate's staging area."""

    base: str

    @property
    def store(self) -> str:
        return f"{self.base}/store"

    @property
    def rejects(self) -> str:
        return f"{self.base}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    @property
    def staging(self) -> str:
        return f"{self.base}/staging"

    @property
    def gate_rejects(self) -> str:
        return f"{self.base}/gate_rejects"


def _quarantine(classified: DataFrame, entity: Entity, layout: IngestLayout, batch_id: int) -> None:
    rejected_records(classified, entity).write.mode("overwrite").parquet(f"{layout.rejects}/_batch_id={batch_id}")


def read_rejects(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.option("basePath", layout.rejects).parquet(layout.rejects).drop("_batch_id")


def business_store(layout: IngestLayout) -> KeyedStore:
    return KeyedStore(layout.store, "business_id", "msg_id", BUSINESS_STORE_COLUMNS, schema=BUSINESS_STORE_SCHEMA)


def review_store(layout: IngestLayout) -> KeyedStore:
    return KeyedStore(layout.store, "review_id", "msg_id", REVIEW_STORE_COLUMNS, schema=REVIEW_STORE_SCHEMA)


def user_store(layout: IngestLayout) -> KeyedStore:
    return KeyedStore(layout.store, "user_id", "msg_id", USER_STORE_COLUMNS, accepted="_accepted", schema=USER_STORE_SCHEMA)


def ingest_business(spark: SparkSession, source: TopicSource, layout: IngestLayout,
                    trigger: dict | None = None) -> KeyedStore:
    """Keep the latest accepted version of every business (a real latitude and a category list)."""
    store = business_store(layout)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = classify(batch, BUSINESS).persist()
        _quarantine(c, BUSINESS, layout, batch_id)
        store.upsert(shape_business(accept_business(usable_records(c, BUSINESS))), batch_id)
        c.unpersist()

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint, trigger)
    return store


def ingest_review(spark: SparkSession, source: TopicSource, layout: IngestLayout,
                  trigger: dict | None = None) -> KeyedStore:
    """Keep the latest version of every review, unchanged otherwise."""
    store = review_store(layout)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = classify(batch, REVIEW).persist()
        _quarantine(c, REVIEW, layout, batch_id)
        store.upsert(usable_records(c, REVIEW), batch_id)
        c.unpersist()

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint, trigger)
    return store


def partitioned_review_store(layout: IngestLayout) -> KeyedStore:
    """Reviews ordered by time, then partition, then offset, which together name a broker's message."""
    schema = T.StructType([*REVIEW_STORE_SCHEMA.fields, T.StructField("topic_part", T.IntegerType()), T.StructField("msg_id", T.LongType())])
    return KeyedStore(layout.store, "review_id", ("ts", "topic_part", "msg_id"), tuple(schema.fieldNames()), schema=schema)


def ingest_partitioned_review(spark: SparkSession, source: TopicSource, layout: IngestLayout,
                              trigger: dict | None = None) -> KeyedStore:
    """Keep the latest version of every review from a topic whose ``msg_id`` is an offset within its partition.

    Offsets repeat across partitions, so the order of versions is that of producer time; equal times go to
    the higher partition, then the higher offset. The result is the same in whatever order partitions are
    read, and however often messages are delivered.
    """
    store = partitioned_review_store(layout)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = classify(batch, REVIEW).persist()
        rejected_records(c, REVIEW, ("topic_part", "msg_id")).write.mode("overwrite").parquet(f"{layout.rejects}/_batch_id={batch_id}")
        store.upsert(usable_records(c, REVIEW, ("topic_part", "msg_id", "ts")), batch_id)
        c.unpersist()

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint, trigger)
    return store


def ingest_user(spark: SparkSession, source: TopicSource, layout: IngestLayout, batch_size: int = USER_BATCH_SIZE,
                policy: str = "skip_batch", trigger: dict | None = None,
                batches_per_folder: int = BATCHES_PER_FOLDER) -> KeyedStore:
    """Keep the latest accepted version of every user, behind the duplicate gate.

    The gate judges logical batches of ``batch_size`` message ids. A logical batch may span two
    micro-batches, so usable messages are staged, and every folder of ``batches_per_folder``
    logical batches that a micro-batch touches is re-judged over all of its staged messages and
    rewritten whole. Rows of a skipped batch stay in the store marked as not accepted, and are also
    written to the gate's rejects table. A skipped batch stays skipped as messages are added to it,
    so rewriting only the folders that hold skipped rows keeps that table exact.
    """
    store = user_store(layout)

    def process(batch: DataFrame, epoch: int) -> None:
        c = classify(batch, USER).persist()
        _quarantine(c, USER, layout, epoch)
        d = (usable_records(c, USER, ("msg_id", "topic_part", "ts")).withColumn("batch_id", F.floor(F.col("msg_id") / batch_size).cast("bigint"))
             .withColumn("_folder", F.floor(F.col("batch_id") / batches_per_folder).cast("bigint")))
        d.repartition("_folder").write.mode("overwrite").partitionBy("_folder") \
            .parquet(f"{layout.staging}/_epoch={epoch}")
        c.unpersist()
        staged = spark.read.schema(d.withColumn("_epoch", F.lit(0).cast("bigint")).schema) \
            .option("basePath", layout.staging).parquet(layout.staging)
        touched = d.select("_folder").distinct()
        group = (staged.join(touched, "_folder", "left_semi").drop("_epoch")
                 .dropDuplicates(["topic_part", "msg_id"]))
        ok, bad = duplicate_gate(group, "user_id", "batch_id", policy)
        judged = ok.withColumn("_accepted", F.lit(True)).unionByName(bad.withColumn("_accepted", F.lit(False)))
        rows = shape_user(judged).select(F.col("_folder").alias("_batch_id"), "batch_id", "_accepted", "msg_id", "ts",
                                         *USER_STORE_COLUMNS)
        store.replace_partitions(rows)
        skipped = rows.where(~F.col("_accepted")).drop("_accepted")
        (skipped.repartition("_batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id").parquet(layout.gate_rejects))

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint, trigger)
    return store


def gated_out(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Messages of the user batches the duplicate gate skipped."""
    from ratelake.session import list_dirs
    if not list_dirs(spark, layout.gate_rejects):
        return spark.createDataFrame([], user_store(layout).history(spark).drop("_accepted").schema)
    return spark.read.option("basePath", layout.gate_rejects).parquet(layout.gate_rejects)
