"""Curation of each entity: the transforms shared by batch backfills and stream ingestion,
and the daily cleaning applied before warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.entities import BUSINESS, REVIEW, USER, Entity
from ratelake.functions import (clean_text, count_delimited, first_piece, map_state, nan_to_null,
                                parse_timestamp_ntz, to_decimal)
from ratelake.operators.dedup import duplicate_gate, latest_by_key
from ratelake.operators.transforms import filter_not_null
from ratelake.plans.sqltext import sql_clean, sql_nan, sql_ts
from ratelake.sources.files import read_table

BUSINESS_STORE_COLUMNS = ("business_id", "name", "city", "state", "latitude", "longitude", "stars",
                          "review_count", "is_open", "category")
REVIEW_STORE_COLUMNS = tuple(REVIEW.field_names)
USER_STORE_COLUMNS = tuple([n for n in USER.field_names if n != "friends"] + ["friends_count"])

BUSINESS_STORE_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DecimalType(13, 10)), T.StructField("longitude", T.DecimalType(13, 10)),
    T.StructField("stars", T.DecimalType(2, 1)), T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()), T.StructField("category", T.StringType()),
])
REVIEW_STORE_SCHEMA = T.StructType([T.StructField(n, T.IntegerType() if t == "int" else T.StringType())
                                    for n, t in REVIEW.fields])
USER_STORE_SCHEMA = T.StructType(
    [T.StructField(n, T.DecimalType(3, 2) if n == "average_stars" else
                   (T.StringType() if n in ("user_id", "name") else T.IntegerType())) for n in USER_STORE_COLUMNS])


def accept_business(df: DataFrame) -> DataFrame:
    """Business records the store accepts: a real latitude and a category list."""
    return filter_not_null(df, ["latitude", "categories"])


def shape_business(df: DataFrame, categories: str = "first") -> DataFrame:
    """Stored form of a business: state names, decimal coordinates and stars, first category.

    ``categories="all"`` keeps the whole ``categories`` text instead of the first piece.
    """
    cat = first_piece("categories") if categories == "first" else F.col("categories")
    extra = [c for c in df.columns if c not in BUSINESS.field_names]
    return df.select(*extra, "business_id", "name", "city", map_state("state").alias("state"),
                     to_decimal("latitude", 13, 10).alias("latitude"),
                     to_decimal("longitude", 13, 10).alias("longitude"),
                     to_decimal("stars", 2, 1).alias("stars"), "review_count", "is_open",
                     cat.alias("category" if categories == "first" else "categories"))


def business_pipeline(df: DataFrame, order: str, categories: str = "first") -> DataFrame:
    """Accepted businesses, latest per id by ``order``, in stored form. Filters come first,
    so a rejected later record leaves the earlier row in place."""
    return shape_business(latest_by_key(accept_business(df), "business_id", order), categories)


def review_pipeline(df: DataFrame, order: str) -> DataFrame:
    """Reviews are stored unchanged, latest per review id."""
    return latest_by_key(df, "review_id", order)


def shape_user(df: DataFrame) -> DataFrame:
    """Stored form of a user: decimal average, ``friends`` replaced by ``friends_count`` (last)."""
    extra = [c for c in df.columns if c not in USER.field_names]
    cols = [to_decimal("average_stars", 3, 2).alias("average_stars") if n == "average_stars" else F.col(n)
            for n in USER.field_names if n != "friends"]
    return df.select(*extra, *cols, count_delimited("friends", ",").alias("friends_count"))


def user_pipeline(df: DataFrame, order: str, on_duplicate: str = "keep_latest",
                  batch_col: str | None = None) -> DataFrame:
    """Latest accepted user record per id, in stored form.

    ``on_duplicate`` is the duplicate gate's policy over the batches in ``batch_col``:
    ``keep_latest`` (no gate), ``skip_batch`` (drop every batch that repeats a user) or ``fail``.
    """
    if on_duplicate != "keep_latest":
        if batch_col is None:
            raise ValueError("the duplicate gate needs a batch column")
        df, _ = duplicate_gate(df, "user_id", batch_col, on_duplicate)
    return shape_user(latest_by_key(df, "user_id", order))


def source_lines(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return read_table(spark, root, entity.source_table)


def current_lines(spark: SparkSession, root: str, entity: Entity, *columns: str) -> DataFrame:
    """The latest source line per key (greatest ``line_no``).

    With ``columns``, only the key, ``line_no`` and those columns are read and carried, so the scan
    prunes every other column.
    """
    lines = source_lines(spark, root, entity)
    if columns:
        lines = lines.select(entity.key, "line_no", *[c for c in columns if c not in (entity.key, "line_no")])
    return latest_by_key(lines, entity.key, "line_no")


def daily_clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop keyless lines, trim text (blank becomes null), NaN to null, parse review dates."""
    out = df.where(clean_text(entity.key).isNotNull())
    cols = []
    for f in ["line_no", *entity.field_names]:
        kind = "bigint" if f == "line_no" else entity.field_type(f)
        if entity is REVIEW and f == "date":
            cols.append(parse_timestamp_ntz(F.col("date")).alias("review_date"))
        elif kind == "string":
            cols.append(clean_text(f).alias(f))
        elif kind == "double":
            cols.append(nan_to_null(f).alias(f))
        else:
            cols.append(F.col(f))
    return out.select(*cols)


def clean_store_rows(df: DataFrame) -> DataFrame:
    """Stored rows for the warehouse: every text column trimmed, blank as null."""
    return df.select(*[clean_text(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def business_daily_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every business source line, cleaned for the daily batch."""
    return daily_clean(source_lines(spark, root, BUSINESS), BUSINESS)


def review_daily_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every review source line, cleaned, with its date parsed."""
    return daily_clean(source_lines(spark, root, REVIEW), REVIEW)


def user_daily_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every user source line, cleaned for the daily batch."""
    return daily_clean(source_lines(spark, root, USER), USER)


# Reference SQL (DuckDB) for the daily cleaning jobs.
BUSINESS_DAILY_CLEAN_SQL = f"""
SELECT line_no, {sql_clean('business_id')} AS business_id, {sql_clean('name')} AS name, {sql_clean('city')} AS city,
       {sql_clean('state')} AS state, {sql_nan('latitude')} AS latitude, {sql_nan('longitude')} AS longitude,
       {sql_nan('stars')} AS stars, review_count, is_open, {sql_clean('categories')} AS categories
FROM business_file WHERE {sql_clean('business_id')} IS NOT NULL
"""

REVIEW_DAILY_CLEAN_SQL = f"""
SELECT line_no, {sql_clean('review_id')} AS review_id, {sql_clean('user_id')} AS user_id,
       {sql_clean('business_id')} AS business_id, stars, {sql_ts('date')} AS review_date, useful, funny, cool
FROM review_file WHERE {sql_clean('review_id')} IS NOT NULL
"""

USER_DAILY_CLEAN_SQL = f"""
SELECT line_no, {sql_clean('user_id')} AS user_id, {sql_clean('name')} AS name, review_count, useful, funny, cool,
       {sql_clean('friends')} AS friends, fans, {sql_nan('average_stars')} AS average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note,
       compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
FROM user_file WHERE {sql_clean('user_id')} IS NOT NULL
"""
