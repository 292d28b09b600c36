"""Ratings over the latest version of each review, kept up to date by what changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.dedup import latest_by_key

VERSION = ["msg_id", "business_id", "stars"]
#: A version of a review that enters (1) or leaves (-1) the counts.
VERSION_CHANGE = "review_id string, msg_id bigint, business_id string, stars int, reviews int"
#: Totals of one business; ``rated`` counts its reviews with stars.
RATING_ROW = "business_id string, reviews bigint, rated bigint, stars bigint, last_msg_id bigint"


def version_changes(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """What ``messages`` change after the earlier ``changes``: the versions that enter the counts and those they replace.

    Of the earlier changes only those of the same reviews are shuffled.
    """
    new = latest_by_key(messages.select("review_id", *VERSION), "review_id", "msg_id").select("review_id", F.struct(*VERSION).alias("new"))
    earlier = changes.where("reviews > 0").join(new.select("review_id"), "review_id", "left_semi").groupBy("review_id").agg(
        F.max_by(F.struct(*VERSION), "msg_id").alias("old"))
    newer = new.join(earlier, "review_id", "left").where("old is null or new.msg_id > old.msg_id")
    moves = F.array(*[F.struct(*[F.col(f"{v}.{c}").alias(c) for c in VERSION], F.lit(n).alias("reviews")) for v, n in (("new", 1), ("old", -1))])
    return newer.select("review_id", F.inline(moves)).where("msg_id is not null")


def add_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """New totals of the businesses that ``changes`` names, with the greatest message id that left them as ``last_left``.

    ``last_msg_id`` is right unless that message has left, which ``last_left`` shows.
    """
    sums = changes.where("business_id is not null").groupBy("business_id").agg(
        F.sum("reviews").alias("_reviews"), F.sum(F.when(F.col("stars").isNotNull(), F.col("reviews"))).alias("_rated"),
        F.sum(F.col("reviews") * F.col("stars")).alias("_stars"),
        F.max(F.when(F.col("reviews") > 0, F.col("msg_id"))).alias("_entered"),
        F.max(F.when(F.col("reviews") < 0, F.col("msg_id"))).alias("last_left"))
    totals = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("reviews", "rated", "stars")]
    return sums.join(ratings, "business_id", "left").select(
        "business_id", *totals, F.greatest("last_msg_id", "_entered").alias("last_msg_id"), "last_left")


def last_counted(changes: DataFrame, businesses: DataFrame) -> DataFrame:
    """``_last``: the greatest message id still counted for each of ``businesses``, from all changes so far."""
    counted = changes.join(businesses, "business_id", "left_semi").groupBy("business_id", "msg_id").agg(F.sum("reviews").alias("_n"))
    return counted.where("_n > 0").groupBy("business_id").agg(F.max("msg_id").alias("_last"))
