"""Ingestion jobs: stream ingests of the three topics and batch backfills from the source files.

Each job writes its keyed store under a new run folder in the shared root and returns the store's
current state as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW, USER
from ratelake.plans import messages
from ratelake.plans.curate import (BUSINESS_STORE_COLUMNS, REVIEW_STORE_COLUMNS, USER_STORE_COLUMNS,
                                   business_pipeline, source_lines, user_pipeline)
from ratelake.session import run_folder
from ratelake.sources.store import KeyedStore
from ratelake.sources.topics import TopicSource, parquet_topic
from ratelake.streaming.ingest import (IngestLayout, gated_out, ingest_business, ingest_partitioned_review, ingest_review,
                                       ingest_user, read_rejects)


def topic_source(root: str, entity):
    return parquet_topic(root, entity.topic_table, entity.topic)


def run_business_ingest(spark: SparkSession, root: str, base: str | None = None) -> KeyedStore:
    layout = IngestLayout(base or run_folder(spark, "business_ingest"))
    return ingest_business(spark, topic_source(root, BUSINESS), layout)


def run_review_ingest(spark: SparkSession, root: str, base: str | None = None) -> KeyedStore:
    layout = IngestLayout(base or run_folder(spark, "review_ingest"))
    return ingest_review(spark, topic_source(root, REVIEW), layout)


def run_user_ingest(spark: SparkSession, root: str, base: str | None = None) -> KeyedStore:
    layout = IngestLayout(base or run_folder(spark, "user_ingest"))
    return ingest_user(spark, topic_source(root, USER), layout)


def business_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The keyed business store after consuming the whole business topic."""
    return run_business_ingest(spark, root).current(spark)


def review_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The keyed review store after consuming the whole review topic."""
    return run_review_ingest(spark, root).current(spark)


def user_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The keyed user store after consuming the whole user topic behind the duplicate gate."""
    return run_user_ingest(spark, root).current(spark)


def review_partitioned_ingest(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The keyed review store after consuming a topic as a broker delivers it, with offsets per partition."""
    store = ingest_partitioned_review(spark, source, IngestLayout(run_folder(spark, "review_partitioned_ingest")))
    return store.current(spark).withColumnRenamed("msg_id", "topic_offset")


def _backfill(spark: SparkSession, rows: DataFrame, job: str, key: str, columns) -> DataFrame:
    store = KeyedStore(f"{run_folder(spark, job)}/store", key, "line_no", tuple(columns))
    store.upsert(rows, 0)
    return store.current(spark)


def business_file_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The keyed business store loaded from the source file in one batch."""
    rows = business_pipeline(source_lines(spark, root, BUSINESS), "line_no")
    return _backfill(spark, rows, "business_backfill", "business_id", BUSINESS_STORE_COLUMNS)


def review_file_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The keyed review store loaded from the source file, latest line per review."""
    return _backfill(spark, source_lines(spark, root, REVIEW), "review_backfill", "review_id", REVIEW_STORE_COLUMNS)


def user_file_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The keyed user store loaded from the source file, latest line per user, no gate."""
    rows = user_pipeline(source_lines(spark, root, USER), "line_no", on_duplicate="keep_latest")
    return _backfill(spark, rows, "user_backfill", "user_id", USER_STORE_COLUMNS)


def user_upsert_keep_latest(spark: SparkSession, root: str) -> DataFrame:
    """Decoded user messages applied as whole-row upserts, keep-latest, with the winning id."""
    d = messages.user_topic_decode(spark, root)
    store = KeyedStore(f"{run_folder(spark, 'user_keep_latest')}/store", "user_id", "msg_id",
                       tuple(USER.field_names))
    store.upsert(d, 0)
    return store.current(spark, with_order=True).withColumnRenamed("msg_id", "last_msg_id")


def user_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """User micro-batches skipped by the duplicate gate; their messages go to a rejects table."""
    _, rejected = messages.user_gate(spark, root)
    path = f"{run_folder(spark, 'user_gate')}/rejects"
    rejected.write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    per_key = kept.groupBy("batch_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("distinct_users"),
        F.count_if(F.col("_n") > 1).alias("repeated_users"))


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    return read_rejects(spark, IngestLayout(base))


def skipped_user_messages(spark: SparkSession, base: str) -> DataFrame:
    return gated_out(spark, IngestLayout(base))
