"""Sessionization without a per-key sort in one task.

A message starts a session when the previous message of its key is more than ``gap`` earlier.
Both "the previous time" and "the start of my session" are running maxima in time order, which
``prior_max`` computes per bucket of the time range; a key with many messages simply gets more
buckets, so a hot user is spread over many tasks.

For streams, ``user_sessions`` is an aggregation per user, whose state Spark keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.late import prior_max


def sessionize(df: DataFrame, key: str, ts: str, gap: str) -> DataFrame:
    """Add ``session_start`` to every row: the time of the first row of its session."""
    t = df.withColumn("_us", F.unix_micros(F.col(ts)))
    t = prior_max(t, "_us", "_us", [key], out="_prev")
    gap_us = F.expr(f"INTERVAL {gap}")
    starts = F.col("_prev").isNull() | (F.col(ts) > F.timestamp_micros(F.col("_prev")) + gap_us)
    t = t.withColumn("_start", F.when(starts, F.col("_us")))
    t = prior_max(t, "_us", "_start", [key], out="_prev_start")
    session = F.coalesce(F.col("_start"), F.col("_prev_start"))
    return t.withColumn("session_start", F.timestamp_micros(session)).drop("_us", "_prev", "_start", "_prev_start")


def user_sessions(messages: DataFrame, gap: int) -> DataFrame:
    """``(user_id, sessions)`` of messages ``(user_id, at, review_id)``, with times and ``gap`` in microseconds.

    A session is ``(first, last, messages, reviews)``. On a stream, Spark's state keeps each user's times and
    reviews, and a micro-batch gives anew the sessions of the users that it has messages of.
    """
    held = messages.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "review_id"))).alias("held"))
    # The places in the list at which sessions start, and its end.
    starts = held.withColumn("starts", F.expr(f"""
        concat(filter(sequence(0, size(held) - 1), i -> i = 0 OR held[i].at > held[i - 1].at + {gap}), array(size(held)))"""))
    return starts.select("user_id", F.expr("""
        transform(slice(starts, 1, size(starts) - 1), (start, n) -> struct(
            held[start].at AS first, held[starts[n + 1] - 1].at AS last, CAST(starts[n + 1] - start AS BIGINT) AS messages,
            CAST(size(array_distinct(slice(held, start + 1, starts[n + 1] - start).review_id)) AS BIGINT) AS reviews))""").alias("sessions"))
