"""Jobs over the message topics read as batches: decoding, quarantine, quality and completeness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, ENTITIES, REVIEW, USER, Entity
from ratelake.functions import parse_utc_instant
from ratelake.operators.decode import classify, decode_messages, field_quality, message_rejects as rejects_of, typed_field
from ratelake.operators.dedup import batch_key_counts, duplicate_gate, latest_by_key
from ratelake.operators.late import delay_seconds, flag_late
from ratelake.operators.successors import with_next
from ratelake.session import run_folder
from ratelake.sources.topics import parquet_topic, read_topic

USER_BATCH_SIZE = 2000


def topic_messages(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return read_topic(spark, parquet_topic(root, entity.topic_table, entity.topic))


def all_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the three topics with its ``topic`` name."""
    parts = [topic_messages(spark, root, e).withColumn("topic", F.lit(e.topic)) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def business_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Usable business messages as typed source records."""
    return decode_messages(topic_messages(spark, root, BUSINESS), BUSINESS)


def user_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Usable user messages as typed source records."""
    return decode_messages(topic_messages(spark, root, USER), USER)


def review_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Usable review messages as typed source records."""
    return decode_messages(topic_messages(spark, root, REVIEW), REVIEW)


def all_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unusable messages of the three topics with their reasons."""
    parts = [rejects_of(topic_messages(spark, root, e), e) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write every message that cannot be decoded to a quarantine table, with the reason, and return that table."""
    rejects = all_rejects(spark, root)
    path = f"{run_folder(spark, 'message_rejects')}/quarantine"
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def message_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and field, how message bodies deviate from the entity schema."""
    parts = [field_quality(topic_messages(spark, root, e), e) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def late_flags(spark: SparkSession, root: str) -> DataFrame:
    """All messages with ``max_seen_ts`` and ``is_late`` (per topic, in msg_id order)."""
    return flag_late(all_topics(spark, root), by=["topic"])


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose time is more than an hour behind what their topic has already shown."""
    late = late_flags(spark, root).where("is_late")
    return late.select("topic", "msg_id", "ts", "max_seen_ts", delay_seconds("ts", "max_seen_ts").alias("delay_seconds"))


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, rejects, time and id spans, late messages."""
    judged = [classify(topic_messages(spark, root, e), e).select(F.lit(e.topic).alias("topic"), "topic_part", "msg_id", "ts", "_reason")
              for e in ENTITIES.values()]
    return flag_late(reduce(DataFrame.unionByName, judged), by=["topic"]).groupBy("topic", "topic_part").agg(
        F.count(F.lit(1)).alias("messages"), F.count("_reason").alias("rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id"),
        F.count_if("is_late").alias("late"))


def late_review_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Streamed reviews arriving more than a week after they were written."""
    d = review_topic_decode(spark, root).withColumn("review_date", parse_utc_instant("date"))
    late = d.where(F.col("review_date") < F.col("ts") - F.expr("INTERVAL 7 DAYS"))
    lag_days = F.floor((F.unix_micros("ts") - F.unix_micros("review_date")) / 86_400_000_000).cast("bigint")
    return late.select("msg_id", "review_id", "business_id", "review_date", "ts", lag_days.alias("lag_days"))


def user_batches(decoded: DataFrame, size: int = USER_BATCH_SIZE) -> DataFrame:
    """Assign each decoded user message its micro-batch, ``msg_id div size``."""
    return decoded.withColumn("batch_id", F.floor(F.col("msg_id") / size).cast("bigint"))


def user_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """User micro-batches the duplicate gate discards, with their counts."""
    batched = user_batches(user_topic_decode(spark, root))
    return batch_key_counts(batched, "user_id", "batch_id").where(F.col("repeated_users") > 0)


def user_gate(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Decoded user messages split by the duplicate gate into (accepted, rejected)."""
    return duplicate_gate(user_batches(user_topic_decode(spark, root)), "user_id", "batch_id")


def user_upsert_keep_latest(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row user upserts under keep-latest, with the winning message id."""
    d = user_topic_decode(spark, root).drop("ts")
    return latest_by_key(d, "user_id", "msg_id").select(
        *USER.field_names, F.col("msg_id").alias("last_msg_id"))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and reject reason: quarantined messages and their id span, for producer fixes."""
    return all_rejects(spark, root).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"))


def _judged(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Every message of a topic with its key and why the store did not accept it, null if it did."""
    parsed = classify(topic_messages(spark, root, entity), entity)
    usable = F.col("_reason").isNull()
    outcome = F.when(~usable, F.lit("rejected"))
    if entity is BUSINESS:
        wanted = typed_field(F.col("_v"), "latitude", "double").isNotNull() & typed_field(F.col("_v"), "categories", "string").isNotNull()
        outcome = outcome.when(~wanted, F.lit("dropped"))
    rows = parsed.select(F.lit(entity.topic).alias("topic"), "msg_id",
                         F.when(usable, typed_field(F.col("_v"), entity.key, "string")).alias("key"), outcome.alias("outcome"))
    if entity is not USER:
        return rows
    rows = user_batches(rows)
    skipped = batch_key_counts(rows.where("outcome is null"), "key", "batch_id").where("repeated_users > 0")
    rows = rows.join(skipped.select("batch_id", F.lit("skipped").alias("_skipped")), "batch_id", "left")
    return rows.select("topic", "msg_id", "key", F.coalesce("outcome", "_skipped").alias("outcome"))


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the three topics with what became of it.

    A message is rejected, dropped or skipped where the stores do not accept it. Of the accepted ones, the
    last of each key is stored and the others are superseded by the next.
    """
    judged = reduce(DataFrame.unionByName, [_judged(spark, root, e) for e in ENTITIES.values()])
    path = f"{run_folder(spark, 'message_outcomes')}/judged"
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    accepted = with_next(judged.where("outcome is null"), "msg_id", ["topic", "key"], "superseded_by")
    others = judged.where("outcome is not null").withColumn("superseded_by", F.lit(None).cast("bigint"))
    ending = F.when(F.col("superseded_by").isNull(), F.lit("stored")).otherwise(F.lit("superseded"))
    return accepted.withColumn("outcome", ending).unionByName(others)


# Reference SQL (DuckDB) for the late-message jobs, over the topics registered as views.
_ALL_TOPICS = """
t AS (SELECT 'business' AS topic, * FROM business_topic UNION ALL SELECT 'users', * FROM user_topic
      UNION ALL SELECT 'reviews', * FROM review_topic),
m AS (SELECT *, max(ts) OVER (PARTITION BY topic ORDER BY msg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts FROM t)
"""

LATE_MESSAGES_SQL = f"""
WITH {_ALL_TOPICS}
SELECT topic, msg_id, ts, max_seen_ts,
       CAST(floor((epoch_us(max_seen_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM m WHERE ts < max_seen_ts - INTERVAL 1 HOUR
"""
