"""Jobs over the topics read as streams; each runs to the end of its topic and returns the view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, ENTITIES, REVIEW
from ratelake.functions import clean_text, map_state, trim_space
from ratelake.operators.late import delay_seconds
from ratelake.plans.curate import current_lines, source_lines
from ratelake.session import run_folder
from ratelake.sources.topics import parquet_topic
from ratelake.streaming import views
from ratelake.streaming.views import ViewLayout


def _review_source(root: str):
    return parquet_topic(root, REVIEW.topic_table, REVIEW.topic)


def business_live_rating(spark: SparkSession, root: str) -> DataFrame:
    """Live review count, mean stars and last message id per business from the review stream."""
    return views.live_rating(spark, _review_source(root), ViewLayout(run_folder(spark, "live_rating")))


def review_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Review messages per producer-time hour, with usable and late counts."""
    return views.hourly_arrivals(spark, _review_source(root), ViewLayout(run_folder(spark, "hourly_arrivals")))


def review_resend_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The review stream without producer resends: the first copy of every body."""
    return views.resend_dedup(spark, _review_source(root), ViewLayout(run_folder(spark, "resend_dedup")))


def user_review_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's streamed reviews grouped into sessions split by 30 minutes of silence."""
    return views.review_sessions(spark, _review_source(root), ViewLayout(run_folder(spark, "review_sessions")))


def business_review_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Streamed review messages per business in 24-hour windows sliding by an hour."""
    return views.review_velocity(spark, _review_source(root), ViewLayout(run_folder(spark, "review_velocity")))


def approx_daily_active_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per day of the review stream."""
    return views.daily_active_reviewers(spark, _review_source(root), ViewLayout(run_folder(spark, "daily_reviewers")))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Late messages of the three topics read as streams."""
    base = run_folder(spark, "late_messages")
    parts = []
    for e in ENTITIES.values():
        late = views.late_stream(spark, parquet_topic(root, e.topic_table, e.topic), ViewLayout(f"{base}/{e.name}"))
        parts.append(late.select(F.lit(e.topic).alias("topic"), "msg_id", "ts", "max_seen_ts",
                                 delay_seconds("ts", "max_seen_ts").alias("delay_seconds")))
    return reduce(DataFrame.unionByName, parts)


def review_stream_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed review with its business's current city and state from the source file."""
    b = current_lines(spark, root, BUSINESS, "city", "state").select(
        "business_id", clean_text("city").alias("city"), map_state(trim_space("state")).alias("state"))
    return views.enrich_reviews(spark, _review_source(root), b, ViewLayout(run_folder(spark, "enrichment")))


def negative_review_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Three or more negative reviews in a row of a business, among the reviews that are new in the stream."""
    known = source_lines(spark, root, REVIEW).select("review_id").distinct()
    return views.negative_streaks(spark, _review_source(root), known, ViewLayout(run_folder(spark, "negative_streaks")))
