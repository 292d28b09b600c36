"""Summaries for the dashboard: each day's reviews at several levels, and how reviewers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.entities import REVIEW
from ratelake.functions import clean_text, map_state, parse_timestamp_ntz
from ratelake.plans.curate import BUSINESS_STORE_SCHEMA, REVIEW_STORE_SCHEMA, current_lines
from ratelake.plans.daily import stored_items
from ratelake.plans.sqltext import CURRENT, sql_ts
from ratelake.session import run_folder
from ratelake.sources.files import read_table

#: What each level of the summary groups reviews by.
LEVELS = {"all": [], "state": ["state"], "city": ["state", "city"], "category": ["category"]}
_PLACES = ["state", "city", "category"]


def summarize_days(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of every snapshot at each level, with the change since the snapshot before.

    Both inputs have one row per snapshot and key. Reviews of unknown businesses count without a place.
    """
    places = businesses.select("snapshot_id", "business_id", map_state(clean_text("state")).alias("state"),
                               clean_text("city").alias("city"), clean_text("category").alias("category"))
    placed = reviews.select("snapshot_id", "business_id", "user_id", "stars").join(places, ["snapshot_id", "business_id"], "left")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[(F.col(p) if p in by else F.lit(None).cast("string")).alias(p) for p in _PLACES])
                       for level, by in LEVELS.items()])
    group = ["snapshot_id", "level", *_PLACES]
    summary = placed.select("snapshot_id", "business_id", "user_id", "stars", F.inline(levels)).groupBy(*group).agg(
        F.count("*").alias("reviews"), F.count_distinct("business_id").alias("businesses"), F.count_distinct("user_id").alias("reviewers"),
        F.avg("stars").alias("avg_stars"), F.count_if(F.col("stars").between(4, 5)).alias("positive"), F.count_if(F.col("stars").between(1, 2)).alias("negative"))
    days = reviews.select("snapshot_id").distinct()
    days = days.select("snapshot_id", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")).alias("_before"))
    same = Window.partitionBy("level", *_PLACES).orderBy("snapshot_id")
    last = F.when(F.lag("snapshot_id").over(same) == F.col("_before"), F.lag(F.struct("reviews", "avg_stars")).over(same))
    return summary.join(F.broadcast(days), "snapshot_id").withColumn("_last", last).select(
        *summary.columns, (F.col("reviews") - F.col("_last.reviews")).alias("reviews_change"),
        (F.col("avg_stars") - F.col("_last.avg_stars")).alias("stars_change"))


def refresh_dashboard(summary: DataFrame, path: str) -> None:
    """Write the days of ``summary`` to the dashboard's table; other days stay as they are."""
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path)


def dashboard_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's summary table after a refresh from every stored snapshot."""
    reviews = stored_items(read_table(spark, root, "review_snapshots"), REVIEW_STORE_SCHEMA, "review_id")
    businesses = stored_items(read_table(spark, root, "business_snapshots"), BUSINESS_STORE_SCHEMA, "business_id")
    summary, path = summarize_days(reviews, businesses), f"{run_folder(spark, 'dashboard')}/summary"
    refresh_dashboard(summary, path)
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)


def reviewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the reviewers who began in a month, how many wrote again in each later one."""
    reviews = current_lines(spark, root, REVIEW, "user_id", "date")
    month = F.trunc(F.to_date(parse_timestamp_ntz("date")), "month")
    active = reviews.select("user_id", month.alias("month")).where("month is not null").distinct()
    began = active.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    per_month = began.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    sizes = per_month.where("month = cohort").select("cohort", F.col("active").alias("cohort_size"))
    return per_month.join(sizes, "cohort").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


REVIEWER_RETENTION_SQL = f"""
WITH {CURRENT}, r AS (SELECT user_id, date FROM cur_review),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {sql_ts('date')}) AS DATE) AS month FROM r WHERE {sql_ts('date')} IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INT) AS months_since, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
