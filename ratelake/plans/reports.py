"""Reports over the current source records: performance, sentiment, trends and reconciliation.

"Current" means the latest source line per key. Every report that joins reviews to businesses
first aggregates reviews per business (or per business and period), so the join and any hot
business see one row per key and period instead of every review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW, USER
from ratelake.functions import (clean_text, fold_text, map_state, nan_to_null, parse_timestamp_ntz,
                                trim_space)
from ratelake.operators.near_names import near_names
from ratelake.operators.nearest import nearest_in_groups
from ratelake.operators.transforms import explode_delimited
from ratelake.plans.curate import current_lines, source_lines
from ratelake.plans.ranking import dense_rank_desc, row_index
from ratelake.plans.sqltext import CURRENT, sql_clean, sql_map_state, sql_nan, sql_trim, sql_ts
from ratelake.session import run_folder


def _review_stats(reviews: DataFrame, *by: str) -> DataFrame:
    """Per group: reviews, the stars sum and the count of non-null stars (additive partials)."""
    return reviews.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_ssum"),
                                    F.count("stars").alias("_scnt"))


def _avg(ssum: str = "_ssum", scnt: str = "_scnt") -> F.Column:
    return (F.col(ssum) / F.col(scnt)).cast("double")


def report_state(c: str = "state") -> F.Column:
    """State as reports group it: trimmed, blank as null, then mapped to its full name."""
    return map_state(clean_text(c))


def _business_facts(spark: SparkSession, root: str, review_cols: tuple[str, ...],
                    business_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    reviews = current_lines(spark, root, REVIEW, *review_cols)
    businesses = current_lines(spark, root, BUSINESS, *business_cols)
    return reviews, businesses


def _reviewed_businesses(spark: SparkSession, root: str, *business_cols: str) -> DataFrame:
    reviews, businesses = _business_facts(spark, root, ("business_id", "stars"), business_cols)
    per_business = _review_stats(reviews, "business_id")
    return businesses.join(per_business, "business_id", "inner")


def performance_by(spark: SparkSession, root: str, by: list[str]) -> DataFrame:
    """Per group of businesses: reviewed businesses, reviews, mean review stars and dense rank."""
    joined = _reviewed_businesses(spark, root, *by)
    cols = {"state": report_state("state"), "city": clean_text("city")}
    grouped = joined.select(*[cols[b].alias(b) for b in by], "_n", "_ssum", "_scnt").groupBy(*by).agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("_n").alias("reviews"),
        F.sum("_ssum").alias("_ssum"), F.sum("_scnt").alias("_scnt"))
    out = grouped.select(*by, "businesses", "reviews", _avg().alias("avg_stars"))
    return dense_rank_desc(out, "avg_stars")


def state_performance(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by the mean stars of their reviews, with business and review counts."""
    return performance_by(spark, root, ["state"])


def city_performance(spark: SparkSession, root: str) -> DataFrame:
    """Cities (within states) ranked by the mean stars of their reviews."""
    return performance_by(spark, root, ["state", "city"])


def business_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewed business ranked by the mean stars of its reviews."""
    joined = _reviewed_businesses(spark, root, "name", "state")
    out = joined.select("business_id", "name", report_state("state").alias("state"),
                        F.col("_n").alias("reviews"), _avg().alias("avg_stars"))
    return dense_rank_desc(out, "avg_stars")


def customer_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per business: positive (4-5), neutral (3) and negative (1-2) reviews, with shares."""
    reviews = current_lines(spark, root, REVIEW, "business_id", "stars")
    s = F.col("stars")
    agg = reviews.groupBy("business_id").agg(
        F.count_if(s.isin(4, 5)).alias("positive"), F.count_if(s == 3).alias("neutral"),
        F.count_if(s.isin(1, 2)).alias("negative"))
    rated = F.col("positive") + F.col("neutral") + F.col("negative")
    out = agg.withColumn("rated", rated).where(F.col("rated") > 0)
    return out.select("business_id", *[F.col(c).cast("bigint").alias(c) for c in ("positive", "neutral", "negative", "rated")],
                      *[(F.col(c) / F.col("rated")).alias(f"{c}_share") for c in ("positive", "neutral", "negative")])


def business_daily_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per business and day: reviews, mean stars and vote totals."""
    reviews = current_lines(spark, root, REVIEW, "business_id", "stars", "date", "useful", "funny", "cool")
    dated = reviews.withColumn("day", F.to_date(parse_timestamp_ntz("date"))).where(F.col("day").isNotNull())
    return dated.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("useful", "funny", "cool")])


def category_pairs(businesses: DataFrame) -> DataFrame:
    """One row per business and piece of ``categories`` split on ', ' (empty pieces kept)."""
    pairs = explode_delimited(businesses.select("business_id", "categories"), "categories", ", ", "category", pos="pos")
    return pairs.select("business_id", "pos", "category")


def business_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every current business with each of its categories and their positions."""
    return category_pairs(current_lines(spark, root, BUSINESS, "categories"))


def _distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    pairs = category_pairs(current_lines(spark, root, BUSINESS, "categories"))
    return pairs.where(F.col("category") != "").select("business_id", "category").distinct()


def business_nearest_competitors(spark: SparkSession, root: str) -> DataFrame:
    """For every open business, the five nearest open ones that share a category with it."""
    current = current_lines(spark, root, BUSINESS, "is_open", "latitude", "longitude")
    placed = current.where((F.col("is_open") == 1) & nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull())
    points = placed.join(_distinct_categories(spark, root), "business_id").select(
        F.col("business_id").alias("id"), F.col("category").alias("grp"), "latitude", "longitude")
    return nearest_in_groups(spark, points, 5).select(
        F.col("id").alias("business_id"), "position", F.col("neighbour").alias("competitor_id"), "distance_m")


def business_duplicate_listings(spark: SparkSession, root: str, metres: int = 200) -> DataFrame:
    """Pairs of businesses that are probably the same one: nearly equal names within ``metres``, or in one city."""
    current = current_lines(spark, root, BUSINESS, "name", "city", "state", "latitude", "longitude")
    records = current.select(F.col("business_id").alias("id"), *[fold_text(c).alias(c) for c in ("name", "city", "state")],
                             nan_to_null("latitude").alias("latitude"), nan_to_null("longitude").alias("longitude"))
    return near_names(records.where("name != ''"), metres).select(
        F.col("id").alias("business_id"), F.col("other").alias("duplicate_id"), "same_name", "distance_m")


#: Businesses of one reviewer that a task pairs with the others at a time.
PAIRED_AT_ONCE = 1000


def reviewer_pairs(held: DataFrame) -> DataFrame:
    """``(a, b, same)`` with ``a < b``, one row for each reviewer that both businesses share, save for one case.

    ``held`` has ``(user_id, business, busiest)``: who reviewed what, and the reviewer of each business with the most
    businesses. A reviewer who is the busiest of both gives no row; ``same`` says that there is such a one. Any pair
    with two common reviewers has a row nevertheless, as only one of them can be the busiest. So a reviewer of very
    many businesses costs no pair of businesses that have nobody else in common.
    """
    others = F.col("user_id") != F.col("busiest")
    lots = held.where(others).groupBy("user_id").agg((1 + F.floor(F.count(F.lit(1)) / PAIRED_AT_ONCE)).alias("lots"))
    busy = held.join(lots, "user_id")
    one = busy.where(others).select("user_id", F.col("business").alias("x"), F.col("busiest").alias("x_busiest"),
                                    F.pmod(F.xxhash64("business"), "lots").alias("lot"))
    other = busy.select("user_id", F.col("business").alias("y"), F.col("busiest").alias("y_busiest"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lots") - 1)).alias("lot"))
    once = (F.col("x") < F.col("y")) | ((F.col("x") > F.col("y")) & (F.col("y_busiest") == F.col("user_id")))
    return one.join(other, ["user_id", "lot"]).where(once).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("x_busiest") == F.col("y_busiest")).alias("same"))


def business_shared_reviewers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every business, the ``k`` others whose reviewers overlap most with its own, for 'people also reviewed'.

    Only pairs with two or more common reviewers count. The businesses of a busy reviewer are split into lots,
    which are paired with the others in separate tasks. Pairs name businesses by their places in id order.
    """
    base = run_folder(spark, "shared_reviewers")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    reviews = current_lines(spark, root, REVIEW, "user_id", "business_id").where("user_id is not null and business_id is not null")
    reviewed = kept(reviews.select("user_id", "business_id").distinct(), "reviewed")
    names = kept(row_index(reviewed.select("business_id").distinct(), "business_id", "business"), "names")
    activity = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    numbered = reviewed.join(names, "business_id").join(activity, "user_id")
    sizes = kept(numbered.groupBy("business").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("activity", "user_id"))["user_id"].alias("busiest")), "sizes")
    held = kept(reviewed.join(names.join(sizes.where("n > 1"), "business"), "business_id").select("user_id", "business", "busiest"), "held")
    shared = reviewer_pairs(held).groupBy("a", "b", "same").agg(F.count(F.lit(1)).alias("_n")) \
        .select("a", "b", (F.col("_n") + F.col("same").cast("bigint")).alias("shared")).where("shared > 1")
    counts = sizes.select("business", "n")
    sized = shared.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    similar = sized.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    sides = F.array(*[F.struct(F.col(x).alias("business"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    both = similar.select(F.explode(sides).alias("p"), "shared", "similarity").select("p.*", "shared", "similarity")
    rank = F.row_number().over(Window.partitionBy("business").orderBy(F.col("similarity").desc(), "other"))
    best = both.withColumn("position", rank).where(F.col("position") <= k)
    return best.join(names, "business").join(names.toDF("other_id", "other"), "other") \
        .select("business_id", "position", "other_id", "shared", "similarity")


def category_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per category and month: reviews and mean stars, with the change since the previous month."""
    reviews = current_lines(spark, root, REVIEW, "business_id", "stars", "date")
    dated = reviews.withColumn("month", F.trunc(F.to_date(parse_timestamp_ntz("date")), "month")) \
        .where(F.col("month").isNotNull())
    per_bm = _review_stats(dated, "business_id", "month")
    cats = _distinct_categories(spark, root)
    grouped = per_bm.join(cats, "business_id").groupBy("category", "month").agg(
        F.sum("_n").alias("reviews"), F.sum("_ssum").alias("_ssum"), F.sum("_scnt").alias("_scnt"))
    w = Window.partitionBy("category").orderBy("month")
    out = grouped.select("category", "month", "reviews", _avg().alias("avg_stars"))
    return out.select("category", "month", "reviews", "avg_stars",
                      (F.col("reviews") - F.lag("reviews").over(w)).alias("reviews_change"),
                      (F.col("avg_stars") - F.lag("avg_stars").over(w)).alias("stars_change"))


def top_businesses_per_state(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed businesses of each state (ties by business id)."""
    joined = _reviewed_businesses(spark, root, "state", "name").select(
        report_state("state").alias("state"), "business_id", "name", F.col("_n").alias("reviews"))
    w = Window.partitionBy("state").orderBy(F.col("reviews").desc(), F.col("business_id"))
    ranked = joined.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("state", F.col("position").cast("int"), "business_id", "name", "reviews")


def user_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, mean stars given, first and last review time, useful votes."""
    reviews = current_lines(spark, root, REVIEW, "user_id", "stars", "date", "useful") \
        .withColumn("_t", parse_timestamp_ntz("date"))
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"),
        F.min("_t").alias("first_review"), F.max("_t").alias("last_review"),
        F.sum("useful").cast("bigint").alias("useful"))


def open_closed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Open against closed businesses: counts, reviews and ratings."""
    reviews, businesses = _business_facts(spark, root, ("business_id", "stars"), ("is_open", "stars"))
    per_business = _review_stats(reviews, "business_id")
    joined = businesses.join(per_business, "business_id", "left")
    return joined.groupBy("is_open").agg(
        F.count(F.lit(1)).alias("businesses"), F.count("_n").alias("reviewed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("_ssum") / F.sum("_scnt")).cast("double").alias("avg_stars"),
        F.avg(nan_to_null("stars")).alias("avg_business_stars"))


def business_review_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each business's claimed review count against its current reviews."""
    reviews, businesses = _business_facts(spark, root, ("business_id",), ("review_count",))
    actual = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("actual"))
    j = businesses.join(actual, "business_id", "left")
    a = F.coalesce("actual", F.lit(0)).cast("bigint")
    return j.select("business_id", F.col("review_count").alias("claimed"), a.alias("actual"),
                    (a - F.col("review_count")).cast("bigint").alias("difference"))


def user_review_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each user's claimed review count against the current reviews they wrote."""
    users = current_lines(spark, root, USER, "review_count")
    reviews = current_lines(spark, root, REVIEW, "user_id")
    actual = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("actual"))
    j = users.join(actual, "user_id", "left")
    a = F.coalesce("actual", F.lit(0)).cast("bigint")
    return j.select("user_id", F.col("review_count").alias("claimed"), a.alias("actual"),
                    (a - F.col("review_count")).cast("bigint").alias("difference"))


def state_yearly_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per state and year: reviews, reviewed businesses and mean stars."""
    reviews, businesses = _business_facts(spark, root, ("business_id", "stars", "date"), ("state",))
    dated = reviews.withColumn("year", F.year(parse_timestamp_ntz("date"))).where(F.col("year").isNotNull())
    per_by = _review_stats(dated, "business_id", "year")
    j = per_by.join(businesses.select("business_id", report_state("state").alias("state")), "business_id")
    g = j.groupBy("state", "year").agg(F.sum("_n").alias("reviews"), F.count(F.lit(1)).alias("businesses"),
                                       F.sum("_ssum").alias("_ssum"), F.sum("_scnt").alias("_scnt"))
    return g.select("state", F.col("year").cast("int"), "reviews", "businesses", _avg().alias("avg_stars"))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per unordered pair of categories: how many businesses list both.

    Pairs are formed within one business's own category list, which is bounded by its length.
    """
    cats = _distinct_categories(spark, root).groupBy("business_id").agg(
        F.array_sort(F.collect_list("category")).alias("cats"))
    pairs = cats.select(F.explode(F.flatten(F.transform(
        "cats", lambda a, i: F.transform(F.slice("cats", i + 2, F.greatest(F.size("cats") - i - 1, F.lit(0)) + 0),
                                          lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")) \
        .agg(F.count(F.lit(1)).alias("businesses"))


def business_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewed business's listed stars against the mean stars of its reviews."""
    j = _reviewed_businesses(spark, root, "stars")
    listed = nan_to_null("stars")
    avg = _avg()
    return j.select("business_id", listed.alias("listed_stars"), F.col("_n").alias("reviews"),
                    avg.alias("review_avg"), (avg - listed).alias("gap"))


def category_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category texts that fold to the same form (case, accents, spacing)."""
    per_text = _distinct_categories(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"))
    folded = per_text.withColumn("folded", fold_text("category"))
    w = Window.partitionBy("folded")
    return folded.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2) \
        .select("folded", "category", "businesses")


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """City texts within a state that fold to the same form."""
    b = current_lines(spark, root, BUSINESS, "state", "city").where(F.col("city").isNotNull())
    per_text = b.groupBy(map_state(trim_space("state")).alias("state"), F.col("city")).agg(
        F.count(F.lit(1)).alias("businesses"))
    folded = per_text.withColumn("folded", fold_text("city"))
    w = Window.partitionBy("state", "folded")
    return folded.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2) \
        .select("state", "folded", "city", "businesses")


def dangling_review_references(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews naming a business or a user that has no source line."""
    reviews = current_lines(spark, root, REVIEW, "business_id", "user_id")
    b_ids = source_lines(spark, root, BUSINESS).select("business_id").distinct().withColumn("_b", F.lit(True))
    u_ids = source_lines(spark, root, USER).select("user_id").distinct().withColumn("_u", F.lit(True))
    j = reviews.select("review_id", "business_id", "user_id").join(b_ids, "business_id", "left") \
        .join(u_ids, "user_id", "left")
    out = j.select("review_id", "business_id", "user_id", F.col("_b").isNull().alias("missing_business"),
                   F.col("_u").isNull().alias("missing_user"))
    return out.where(F.col("missing_business") | F.col("missing_user"))


def conflicting_review_versions(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose source lines disagree, with the fields that differ."""
    lines = source_lines(spark, root, REVIEW)
    fields = REVIEW.field_names
    versions = lines.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_lo"),
                                          F.max("line_no").alias("_hi"))
    differs = []
    for f in sorted(n for n in fields if n != "review_id"):
        nn = F.count(f)
        d = (F.min(f) != F.max(f)) | ((nn > 0) & (nn < F.count(F.lit(1))))
        differs.append(F.when(d, F.lit(f)))
    agg = versions.groupBy("review_id").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"),
        F.min("_lo").alias("first_line"), F.max("_hi").alias("last_line"),
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("changed"))
    return agg.where(F.col("versions") > 1)


def state_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct state value of the business file with its full name and line count."""
    lines = source_lines(spark, root, BUSINESS).where(F.col("state").isNotNull())
    return lines.groupBy("state").agg(F.count(F.lit(1)).alias("lines")) \
        .select("state", map_state("state").alias("state_name"), "lines")


def review_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each current review with its business and user attributes; unmatched reviews stay."""
    reviews, businesses = _business_facts(spark, root, tuple(REVIEW.field_names),
                                          ("name", "city", "state", "stars", "is_open"))
    users = current_lines(spark, root, USER, "name", "review_count", "fans", "average_stars")
    b = businesses.select("business_id", F.col("name").alias("business_name"),
                          clean_text("city").alias("business_city"),
                          map_state(trim_space("state")).alias("business_state"),
                          nan_to_null("stars").alias("business_stars"),
                          F.col("is_open").alias("business_is_open"))
    u = users.select("user_id", F.col("name").alias("user_name"), F.col("review_count").alias("user_review_count"),
                     F.col("fans").alias("user_fans"), nan_to_null("average_stars").alias("user_average_stars"))
    r = reviews.select("review_id", "user_id", "business_id", "stars",
                       parse_timestamp_ntz("date").alias("review_date"), "useful", "funny", "cool")
    return r.join(b, "business_id", "left").join(u, "user_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "review_date", "useful", "funny", "cool",
        "business_name", "business_city", "business_state", "business_stars", "business_is_open",
        "user_name", "user_review_count", "user_fans", "user_average_stars")


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by the mean stars of their businesses' reviews, with counts.

    Reviews are aggregated per business first; each business then counts once for each of its
    distinct non-empty categories.
    """
    reviews = current_lines(spark, root, REVIEW, "business_id", "stars")
    per_business = _review_stats(reviews, "business_id")
    j = per_business.join(_distinct_categories(spark, root), "business_id")
    g = j.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"), F.sum("_n").alias("reviews"),
                                  F.sum("_ssum").alias("_ssum"), F.sum("_scnt").alias("_scnt"))
    return dense_rank_desc(g.select("category", "businesses", "reviews", _avg().alias("avg_stars")), "avg_stars")


# Reference SQL (DuckDB) for the reports above, over the source tables registered as views.
_ST = sql_map_state(sql_clean("b.state"))

STATE_PERFORMANCE_SQL = f"""
WITH {CURRENT},
g AS (SELECT {_ST} AS state, count(DISTINCT r.business_id) AS businesses, count(*) AS reviews,
             avg(r.stars) AS avg_stars
      FROM cur_review r JOIN cur_business b USING (business_id) GROUP BY 1)
SELECT state, businesses, reviews, avg_stars,
       CAST(dense_rank() OVER (ORDER BY avg_stars DESC NULLS LAST) AS INT) AS rank FROM g
"""

CITY_PERFORMANCE_SQL = f"""
WITH {CURRENT},
g AS (SELECT {_ST} AS state, {sql_clean('b.city')} AS city, count(DISTINCT r.business_id) AS businesses,
             count(*) AS reviews, avg(r.stars) AS avg_stars
      FROM cur_review r JOIN cur_business b USING (business_id) GROUP BY 1, 2)
SELECT state, city, businesses, reviews, avg_stars,
       CAST(dense_rank() OVER (ORDER BY avg_stars DESC NULLS LAST) AS INT) AS rank FROM g
"""

BUSINESS_PERFORMANCE_SQL = f"""
WITH {CURRENT},
g AS (SELECT r.business_id, any_value(b.name) AS name, any_value({_ST}) AS state, count(*) AS reviews,
             avg(r.stars) AS avg_stars
      FROM cur_review r JOIN cur_business b USING (business_id) GROUP BY 1)
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_stars DESC NULLS LAST) AS INT) AS rank FROM g
"""

CUSTOMER_SENTIMENT_SQL = f"""
WITH {CURRENT},
g AS (SELECT business_id, count(*) FILTER (WHERE stars IN (4, 5)) AS positive,
             count(*) FILTER (WHERE stars = 3) AS neutral, count(*) FILTER (WHERE stars IN (1, 2)) AS negative
      FROM cur_review GROUP BY 1)
SELECT business_id, positive, neutral, negative, positive + neutral + negative AS rated,
       positive / (positive + neutral + negative) AS positive_share,
       neutral / (positive + neutral + negative) AS neutral_share,
       negative / (positive + neutral + negative) AS negative_share
FROM g WHERE positive + neutral + negative > 0
"""

BUSINESS_DAILY_REVIEWS_SQL = f"""
WITH {CURRENT}
SELECT business_id, CAST({sql_ts('date')} AS DATE) AS day, count(*) AS reviews, avg(stars) AS avg_stars,
       CAST(sum(useful) AS BIGINT) AS useful, CAST(sum(funny) AS BIGINT) AS funny, CAST(sum(cool) AS BIGINT) AS cool
FROM cur_review WHERE {sql_ts('date')} IS NOT NULL GROUP BY 1, 2
"""

_CATS = f"""
cats AS (SELECT DISTINCT business_id, category
         FROM (SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM cur_business)
         WHERE category <> '')
"""

CATEGORY_MONTHLY_TRENDS_SQL = f"""
WITH {CURRENT}, {_CATS},
g AS (SELECT c.category, CAST(date_trunc('month', {sql_ts('r.date')}) AS DATE) AS month, count(*) AS reviews,
             avg(r.stars) AS avg_stars
      FROM cur_review r JOIN cats c USING (business_id) WHERE {sql_ts('r.date')} IS NOT NULL GROUP BY 1, 2)
SELECT category, month, reviews, avg_stars,
       reviews - lag(reviews) OVER (PARTITION BY category ORDER BY month) AS reviews_change,
       avg_stars - lag(avg_stars) OVER (PARTITION BY category ORDER BY month) AS stars_change
FROM g
"""

TOP_BUSINESSES_PER_STATE_SQL = f"""
WITH {CURRENT},
g AS (SELECT {_ST} AS state, r.business_id, any_value(b.name) AS name, count(*) AS reviews
      FROM cur_review r JOIN cur_business b USING (business_id) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY reviews DESC, business_id) AS position FROM g)
SELECT state, CAST(position AS INT) AS position, business_id, name, reviews FROM k WHERE position <= 10
"""

USER_REVIEW_SUMMARY_SQL = f"""
WITH {CURRENT}
SELECT user_id, count(*) AS reviews, avg(stars) AS avg_stars, min({sql_ts('date')}) AS first_review,
       max({sql_ts('date')}) AS last_review, CAST(sum(useful) AS BIGINT) AS useful
FROM cur_review GROUP BY 1
"""

OPEN_CLOSED_RATINGS_SQL = f"""
WITH {CURRENT},
pr AS (SELECT business_id, count(*) AS n, sum(stars) AS ssum, count(stars) AS scnt FROM cur_review GROUP BY 1)
SELECT b.is_open, count(*) AS businesses, count(pr.n) AS reviewed, CAST(coalesce(sum(pr.n), 0) AS BIGINT) AS reviews,
       sum(pr.ssum) / sum(pr.scnt) AS avg_stars, avg({sql_nan('b.stars')}) AS avg_business_stars
FROM cur_business b LEFT JOIN pr USING (business_id) GROUP BY 1
"""

BUSINESS_REVIEW_RECONCILIATION_SQL = f"""
WITH {CURRENT},
a AS (SELECT business_id, count(*) AS actual FROM cur_review GROUP BY 1)
SELECT b.business_id, b.review_count AS claimed, coalesce(a.actual, 0) AS actual,
       coalesce(a.actual, 0) - b.review_count AS difference
FROM cur_business b LEFT JOIN a USING (business_id)
"""

USER_REVIEW_RECONCILIATION_SQL = f"""
WITH {CURRENT},
a AS (SELECT user_id, count(*) AS actual FROM cur_review GROUP BY 1)
SELECT u.user_id, u.review_count AS claimed, coalesce(a.actual, 0) AS actual,
       coalesce(a.actual, 0) - u.review_count AS difference
FROM cur_user u LEFT JOIN a USING (user_id)
"""

STATE_YEARLY_REVIEWS_SQL = f"""
WITH {CURRENT}
SELECT {_ST} AS state, CAST(year({sql_ts('r.date')}) AS INT) AS year, count(*) AS reviews,
       count(DISTINCT r.business_id) AS businesses, avg(r.stars) AS avg_stars
FROM cur_review r JOIN cur_business b USING (business_id) WHERE {sql_ts('r.date')} IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_COOCCURRENCE_SQL = f"""
WITH {CURRENT}, {_CATS}
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM cats a JOIN cats b ON a.business_id = b.business_id AND a.category < b.category GROUP BY 1, 2
"""

BUSINESS_RATING_GAP_SQL = f"""
WITH {CURRENT},
pr AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_avg FROM cur_review GROUP BY 1)
SELECT b.business_id, {sql_nan('b.stars')} AS listed_stars, pr.reviews, pr.review_avg,
       pr.review_avg - {sql_nan('b.stars')} AS gap
FROM cur_business b JOIN pr USING (business_id)
"""

BUSINESS_CATEGORY_PAIRS_SQL = f"""
WITH {CURRENT}
SELECT business_id, CAST(pos - 1 AS INT) AS pos, category
FROM (SELECT business_id, unnest(string_split(categories, ', ')) AS category,
             generate_subscripts(string_split(categories, ', '), 1) AS pos
      FROM cur_business WHERE categories IS NOT NULL)
"""

DANGLING_REVIEW_REFERENCES_SQL = f"""
WITH {CURRENT}
SELECT review_id, business_id, user_id,
       business_id NOT IN (SELECT business_id FROM business_file) AS missing_business,
       user_id NOT IN (SELECT user_id FROM user_file) AS missing_user
FROM cur_review
WHERE business_id NOT IN (SELECT business_id FROM business_file) OR user_id NOT IN (SELECT user_id FROM user_file)
"""

STATE_NAMES_SQL = f"""
SELECT state, {sql_map_state('state')} AS state_name, count(*) AS lines
FROM business_file WHERE state IS NOT NULL GROUP BY 1
"""

REVIEW_STAR_JOIN_SQL = f"""
WITH {CURRENT}
SELECT r.review_id, r.user_id, r.business_id, r.stars, {sql_ts('r.date')} AS review_date, r.useful, r.funny, r.cool,
       b.name AS business_name, {sql_clean('b.city')} AS business_city,
       {sql_map_state(sql_trim('b.state'))} AS business_state, {sql_nan('b.stars')} AS business_stars,
       b.is_open AS business_is_open, u.name AS user_name, u.review_count AS user_review_count,
       u.fans AS user_fans, {sql_nan('u.average_stars')} AS user_average_stars
FROM cur_review r LEFT JOIN cur_business b USING (business_id) LEFT JOIN cur_user u ON r.user_id = u.user_id
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {CURRENT}, {_CATS},
g AS (SELECT c.category, count(DISTINCT r.business_id) AS businesses, count(*) AS reviews, avg(r.stars) AS avg_stars
      FROM cur_review r JOIN cats c USING (business_id) GROUP BY 1)
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_stars DESC NULLS LAST) AS INT) AS rank FROM g
"""

BUSINESS_SHARED_REVIEWERS_SQL = """
WITH current AS (SELECT arg_max({'u': user_id, 'b': business_id}, line_no) AS r FROM review_file GROUP BY review_id),
held AS (SELECT DISTINCT r.u AS u, r.b AS b FROM current WHERE r.u IS NOT NULL AND r.b IS NOT NULL),
sizes AS (SELECT b, count(*) AS n FROM held GROUP BY b),
shared AS (SELECT x.b AS a, y.b AS b, count(*) AS shared FROM held x JOIN held y ON x.u = y.u AND x.b <> y.b GROUP BY 1, 2 HAVING count(*) > 1),
scored AS (SELECT a, s.b, shared, shared / (m.n + o.n - shared) AS similarity
            FROM shared s JOIN sizes m ON m.b = s.a JOIN sizes o ON o.b = s.b)
SELECT a AS business_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS position, b AS other_id, shared, similarity
FROM scored QUALIFY position <= 5
"""
