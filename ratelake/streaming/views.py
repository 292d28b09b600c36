"""Views of the message streams, maintained micro-batch by micro-batch.

Two patterns are used. Aggregations Spark can keep in its own state store (windowed counts,
approximate distinct counts, the first copy of each body, sessions) run as streaming aggregations in
update mode; each batch of changed result rows is written under its batch id, and the view is the
newest row per result key. Streaks use a state of their own per business. Late flags, which need message order, and ratings, where a new version replaces another, run in ``foreachBatch`` against durable tables
kept beside the checkpoint. No watermark is set, because no message may be dropped for lateness.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ratelake.entities import REVIEW
from ratelake.operators.decode import classify, decode_messages
from ratelake.operators.late import flag_late
from ratelake.operators.sessions import user_sessions
from ratelake.operators.streaks import FIRST_MESSAGE, OPEN_RUN, STREAK_ROW, streak_updates
from ratelake.operators.versions import RATING_ROW, VERSION_CHANGE, add_changes, last_counted, version_changes
from ratelake.session import list_dirs
from ratelake.sources.keyed_table import KeyedTable
from ratelake.sources.topics import TopicSource, read_topic, stream_subscribe
from ratelake.streaming.runner import micro_batch, run_aggregation

SESSION_GAP = dt.timedelta(minutes=30)


@dataclass(frozen=True)
class ViewLayout:
    base: str

    def __getattr__(self, name: str) -> str:
        return f"{self.base}/{name}"


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch_id={epoch}")
    return write


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key across batch partitions (the view of an update-mode aggregation)."""
    hist = spark.read.option("basePath", path).parquet(path).withColumn("_batch_id", F.col("_batch_id").cast("bigint"))
    others = [c for c in hist.columns if c not in keys and c != "_batch_id"]
    return (hist.groupBy(*keys).agg(F.max_by(F.struct(*others), "_batch_id").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def review_velocity(spark: SparkSession, source: TopicSource, layout: ViewLayout, hours: int = 24) -> DataFrame:
    """Messages per business in windows of ``hours`` that slide by one hour, from the review stream.

    The stream counts each message once, in the pane of its hour. Windows add up the panes that they share
    when the view is read.
    """
    d = decode_messages(stream_subscribe(spark, source), REVIEW).where(F.col("business_id").isNotNull())
    panes = d.groupBy("business_id", F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    run_aggregation(panes.select("business_id", F.col("w.start").alias("hour"), "messages"), layout.checkpoint, _epoch_writer(layout.updates))
    start = F.explode(F.sequence(F.col("hour") - F.expr(f"INTERVAL {hours - 1} HOURS"), F.col("hour"), F.expr("INTERVAL 1 HOUR")))
    windows = newest_rows(spark, layout.updates, ["business_id", "hour"]).select("business_id", start.alias("window_start"), "messages")
    return windows.groupBy("business_id", "window_start").agg(F.sum("messages").alias("messages")).select(
        "business_id", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {hours} HOURS")).alias("window_end"), "messages")


def daily_active_reviewers(spark: SparkSession, source: TopicSource, layout: ViewLayout, lg_k: int = 14) -> DataFrame:
    """Messages and an estimate of distinct reviewers per UTC day of the review stream.

    Each micro-batch adds a count and an HLL sketch per day; the view merges the sketches of all
    batches, so a restart or a late message only adds another mergeable partial.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        d = decode_messages(batch, REVIEW).where(F.col("user_id").isNotNull())
        day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
        d.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("messages"),
                                        F.hll_sketch_agg("user_id", lg_k).alias("sketch")) \
            .write.mode("overwrite").parquet(f"{layout.partials}/_batch_id={epoch}")

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint)
    parts = spark.read.option("basePath", layout.partials).parquet(layout.partials)
    return parts.groupBy("day").agg(F.sum("messages").cast("bigint").alias("messages"),
                                    F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("reviewers"))


def resend_dedup(spark: SparkSession, source: TopicSource, layout: ViewLayout) -> DataFrame:
    """The first copy (lowest msg_id) of every distinct message body, with its number of copies.

    The state holds a digest, the first id and a count for each body; the texts are fetched from the topic
    when the view is read.
    """
    body = F.sha2("value", 256).alias("_body")
    s = stream_subscribe(spark, source).where(F.col("value").isNotNull())
    agg = s.groupBy(body).agg(F.min(F.struct("msg_id", "topic_part")).alias("first"), F.count(F.lit(1)).alias("copies"))
    run_aggregation(agg.select("_body", "first.*", "copies"), layout.checkpoint, _epoch_writer(layout.updates))
    first = newest_rows(spark, layout.updates, ["_body"])
    texts = read_topic(spark, source).where(F.col("value").isNotNull()).select("msg_id", "topic_part", "ts", "value", body)
    return texts.join(first, ["_body", "msg_id", "topic_part"]).dropDuplicates(["_body"]).select("msg_id", "ts", "value", "copies")


def enrich_reviews(spark: SparkSession, source: TopicSource, businesses: DataFrame, layout: ViewLayout) -> DataFrame:
    """Each streamed review joined, as it arrives, to a static table of business attributes."""
    d = decode_messages(stream_subscribe(spark, source), REVIEW)
    out = d.join(businesses, "business_id", "left").select("msg_id", "review_id", "business_id", "stars", "city", "state")
    q = (out.writeStream.format("parquet").option("path", layout.enriched)
         .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(layout.enriched)


class GreatestSeen:
    """The greatest ``column`` (by default producer time) of each processed micro-batch, kept beside the checkpoint."""

    def __init__(self, path: str, column: str = "ts"):
        self.path, self.column = path, column

    def before(self, spark: SparkSession, epoch: int):
        if not list_dirs(spark, self.path):
            return None
        st = spark.read.option("basePath", self.path).parquet(self.path)
        return st.where(F.col("_batch_id").cast("bigint") < epoch).agg(F.max(f"max_{self.column}")).first()[0]

    def record(self, batch: DataFrame, epoch: int) -> None:
        batch.agg(F.max(self.column).alias(f"max_{self.column}")).write.mode("overwrite").parquet(f"{self.path}/_batch_id={epoch}")


def flag_stream_batch(spark: SparkSession, batch: DataFrame, state: GreatestSeen, epoch: int) -> DataFrame:
    """Late flags for one micro-batch, continuing the running maximum of earlier batches.

    Batches are taken to arrive in append order, as a topic's micro-batches do.
    """
    prior = state.before(spark, epoch)
    t = batch.withColumn("_prior", F.lit(prior).cast("timestamp"))
    return flag_late(t, initial="_prior").drop("_prior")


def late_stream(spark: SparkSession, source: TopicSource, layout: ViewLayout) -> DataFrame:
    """Late messages of one topic stream (ts more than an hour behind the greatest earlier ts)."""
    state = GreatestSeen(layout.late_state)

    def process(batch: DataFrame, epoch: int) -> None:
        flagged = flag_stream_batch(spark, batch, state, epoch)
        flagged.where("is_late").select("msg_id", "ts", "max_seen_ts").write.mode("overwrite") \
            .parquet(f"{layout.late}/_batch_id={epoch}")
        state.record(batch, epoch)

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint)
    return spark.read.option("basePath", layout.late).parquet(layout.late).drop("_batch_id")


def hourly_arrivals(spark: SparkSession, source: TopicSource, layout: ViewLayout) -> DataFrame:
    """Per producer-time hour: messages, usable and late messages, summed over micro-batches."""
    state = GreatestSeen(layout.late_state)

    def process(batch: DataFrame, epoch: int) -> None:
        flagged = flag_stream_batch(spark, batch, state, epoch)
        usable = classify(flagged, REVIEW)
        partial = usable.groupBy(F.window("ts", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_reason").isNull()).alias("usable"),
            F.count_if("is_late").alias("late"))
        partial.write.mode("overwrite").parquet(f"{layout.partials}/_batch_id={epoch}")
        state.record(batch, epoch)

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint)
    parts = spark.read.option("basePath", layout.partials).parquet(layout.partials)
    return parts.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "usable", "late")])


def review_sessions(spark: SparkSession, source: TopicSource, layout: ViewLayout, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """User sessions over the review stream, from a state that holds the times and reviews of each user.

    A micro-batch reads those of its own users from the state, never old messages, and writes all their sessions,
    as a late message may extend an old session or join two. Spark keeps the state beside the checkpoint, in step
    with the messages taken in.
    """
    d = decode_messages(stream_subscribe(spark, source), REVIEW).where(F.col("user_id").isNotNull())
    sessions = user_sessions(d.select("user_id", F.unix_micros("ts").alias("at"), "review_id"), gap // dt.timedelta(microseconds=1))
    run_aggregation(sessions, layout.checkpoint, _epoch_writer(layout.updates))
    newest = newest_rows(spark, layout.updates, ["user_id"]).select("user_id", F.explode("sessions").alias("s"))
    return newest.select("user_id", F.timestamp_micros("s.first").alias("session_start"),
                         (F.timestamp_micros("s.last") + F.lit(gap)).alias("session_end"), "s.messages", "s.reviews")


def live_rating(spark: SparkSession, source: TopicSource, layout: ViewLayout) -> DataFrame:
    """Per business: reviews, mean stars and last message id over the latest review versions.

    A micro-batch compares its reviews with their counted versions, and writes down what enters and leaves the
    counts. That is added to the rows of the touched businesses, in a table that is merged in place. Message ids are
    looked through again only where a business loses its last message.
    """
    schema = T.StructType.fromDDL(VERSION_CHANGE)
    ratings = KeyedTable(layout.ratings, "business_id", T.StructType.fromDDL(RATING_ROW))
    write = _epoch_writer(layout.changes)

    def log(last: int) -> DataFrame:
        names = [f"{layout.changes}/{n}" for n in list_dirs(spark, layout.changes) if int(n.split("=")[1]) <= last]
        return spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)

    def process(batch: DataFrame, epoch: int) -> None:
        write(version_changes(decode_messages(batch, REVIEW), log(epoch - 1)), epoch)
        new = spark.read.schema(schema).parquet(f"{layout.changes}/_batch_id={epoch}")
        rows = add_changes(ratings.read(spark), new).persist()
        lost = rows.where("reviews > 0 and last_left >= last_msg_id").select("business_id")
        if not lost.isEmpty():
            last = last_counted(log(epoch), lost)
            rows = rows.join(last, "business_id", "left").withColumn("last_msg_id", F.coalesce("_last", "last_msg_id"))
        if ratings.state(spark) is None:
            ratings.create(spark, rows, str(epoch))
        else:
            ratings.merge(spark, rows.withColumn("_gone", F.col("reviews") == 0), str(epoch), deleted="_gone")
        rows.unpersist()

    micro_batch(stream_subscribe(spark, source), process, layout.checkpoint)
    return ratings.read(spark).select("business_id", "reviews", (F.col("stars") / F.nullif("rated", F.lit(0))).alias("avg_stars"), "last_msg_id")


def negative_streaks(spark: SparkSession, source: TopicSource, known: DataFrame, layout: ViewLayout) -> DataFrame:
    """Runs of three or more negative reviews of a business, over the reviews that ``known`` does not list.

    A first stream passes on each new review once, by its first message; a second one follows the runs of each
    business. A streak's alert is written to ``alerts`` by the micro-batch that brings its third review.
    Messages are taken to arrive in append order, as a topic's micro-batches do: what a batch adds has greater ids
    than all before it.
    """
    d = decode_messages(stream_subscribe(spark, source), REVIEW).join(known.select("review_id"), "review_id", "left_anti")
    first = d.groupBy("review_id").agg(F.min(F.struct("msg_id", "business_id", "stars")).alias("first")).select("review_id", "first.*")
    newest = GreatestSeen(layout.newest, "msg_id")

    def pass_on(batch: DataFrame, epoch: int) -> None:
        path = f"{layout.reviews}/_batch_id={epoch}"
        batch.where(F.col("msg_id") > F.coalesce(F.lit(newest.before(spark, epoch)), F.lit(-1))).write.mode("overwrite").parquet(path)
        newest.record(spark.read.schema(FIRST_MESSAGE).parquet(path), epoch)

    run_aggregation(first, layout.reviews_checkpoint, pass_on)
    if not list_dirs(spark, layout.reviews):
        return spark.createDataFrame([], STREAK_ROW).drop("alerted")
    rated = spark.readStream.schema(FIRST_MESSAGE).parquet(layout.reviews).where("business_id is not null and stars between 1 and 5")
    runs = rated.groupBy("business_id").applyInPandasWithState(
        streak_updates, STREAK_ROW, OPEN_RUN, "update", GroupStateTimeout.NoTimeout)
    write, alert = _epoch_writer(layout.updates), _epoch_writer(layout.alerts)

    def follow(batch: DataFrame, epoch: int) -> None:
        write(batch, epoch)
        seen = spark.read.schema(batch.schema).parquet(f"{layout.updates}/_batch_id={epoch}")
        alert(seen.where("alerted").select("business_id", "first_msg_id", "alert_msg_id"), epoch)

    run_aggregation(runs, layout.checkpoint, follow)
    if not list_dirs(spark, layout.updates):
        return spark.createDataFrame([], STREAK_ROW).drop("alerted")
    return newest_rows(spark, layout.updates, ["business_id", "first_msg_id"]).select(
        "business_id", "first_msg_id", "alert_msg_id", "last_msg_id", "reviews", "ended")
