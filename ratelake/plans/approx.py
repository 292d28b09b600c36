"""Approximate aggregates and sampling over the current reviews.

Distinct counts use HLL sketches (exact-coupon lists while a group is small, 2^14 registers once it
is large). Vote quantiles are selected by rank from per-value counts, which is exact and as compact
as the value domain. Every group is summarised map-side, so a hot business or state never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW
from ratelake.functions import map_state, trim_space
from ratelake.plans.curate import current_lines

HLL_LG_K = 14
HEAVY_SHARE = 0.0075
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20261108


def distinct_estimate(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_business_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Per business: its exact review count and an estimate of its distinct reviewers."""
    reviews = current_lines(spark, root, REVIEW, "business_id", "user_id")
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        distinct_estimate("user_id").alias("reviewers"))


def approx_heavy_businesses(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Businesses holding at least ``share`` of all current reviews, with their counts.

    Counts are combined map-side per business, so the result is exact at the cost of one
    aggregate; the threshold sits between the 0.5% and 1% bounds the report promises.
    """
    reviews = current_lines(spark, root, REVIEW, "business_id")
    per = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = per.agg(F.sum("reviews")).first()[0] or 0
    heavy = per.where(F.col("reviews") >= F.lit(share * total))
    return heavy.select("business_id", F.col("reviews").cast("double").alias("reviews"),
                        (F.col("reviews") / F.lit(float(total or 1))).alias("share"))


def _reviews_with_state(spark: SparkSession, root: str) -> DataFrame:
    reviews = current_lines(spark, root, REVIEW, "business_id", "useful")
    businesses = current_lines(spark, root, BUSINESS, "state").select("business_id", map_state(trim_space("state")).alias("state"))
    return reviews.join(businesses, "business_id")


def rank_quantiles(df: DataFrame, by: str, value: str, qs: dict[str, float], weight: str | None = None) -> DataFrame:
    """Per group: ``n`` and, for each quantile, the value whose rank range lies nearest q*n.

    Rows are first counted per (group, value), map-side, so each group is reduced to its distinct
    values; cumulative counts over those give every value's rank range exactly. ``weight`` names a
    column of row multiplicities when the input is already counted.
    """
    w_col = F.col(weight) if weight else F.lit(1)
    counts = df.groupBy(by, value).agg(F.sum(w_col).alias("_c"))
    w = Window.partitionBy(by).orderBy(value)
    ranked = counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(by)))
    ranked = ranked.withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    picks = []
    for name, q in qs.items():
        t = F.col("_n") * q
        dist = F.greatest(F.col("_lo") - t, t - F.col("_hi"), F.lit(0.0))
        picks.append(F.min(F.struct(dist.alias("d"), F.col(value).alias("v")))["v"].alias(name))
    return ranked.groupBy(by).agg(F.first("_n").alias("n"), *picks)


def approx_state_vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per state: the median, 90th and 99th percentile of useful votes per review.

    Reviews are counted per business and vote value before the join to states, so the join sees
    a handful of rows per business however many reviews it has.
    """
    reviews = current_lines(spark, root, REVIEW, "business_id", "useful").where(F.col("useful").isNotNull())
    per_value = reviews.groupBy("business_id", "useful").agg(F.count(F.lit(1)).alias("_w"))
    states = current_lines(spark, root, BUSINESS, "state").select("business_id", map_state(trim_space("state")).alias("state"))
    j = per_value.join(states, "business_id")
    g = rank_quantiles(j, "state", "useful", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, weight="_w")
    return g.select("state", F.col("n").cast("bigint").alias("reviews"),
                    *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def review_stratified_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Each joined review independently with probability ``fraction``, with its state.

    The draw hashes the review id with the seed, so it repeats exactly across runs and does not
    depend on how the data is partitioned.
    """
    j = _reviews_with_state(spark, root)
    u = (F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))
    return j.where(u < fraction).select("review_id", "state")


# Exact reference SQL (DuckDB) that the estimates are checked against.
_CUR = """
cur_review AS (SELECT * FROM review_file QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1),
cur_business AS (SELECT * FROM business_file QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
"""

EXACT_BUSINESS_REVIEWERS_SQL = f"""
WITH {_CUR}
SELECT business_id, count(*) AS reviews, CAST(count(DISTINCT user_id) AS DOUBLE) AS reviewers FROM cur_review GROUP BY 1
"""

EXACT_BUSINESS_SHARES_SQL = f"""
WITH {_CUR}
SELECT business_id, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share FROM cur_review GROUP BY 1
"""
