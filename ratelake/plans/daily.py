"""The daily batch: snapshots of the keyed stores, warehouse loads, change capture and history.

Snapshots are immutable folders named by snapshot id and hold tagged items. Change capture and
history run over all snapshots at once: every snapshot is numbered in id order (a table with one
row per snapshot), and each one is joined with its predecessor by number, so the work is one
distributed join however many days there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions import parse_timestamp_ntz, snapshot_id
from ratelake.operators.changes import change_capture, daily_changes, rows_differ
from ratelake.plans import messages
from ratelake.plans.curate import (BUSINESS_STORE_COLUMNS, BUSINESS_STORE_SCHEMA, REVIEW_STORE_COLUMNS,
                                   REVIEW_STORE_SCHEMA, USER_STORE_SCHEMA, clean_store_rows)
from ratelake.plans.ingest import (review_file_backfill, run_business_ingest, run_review_ingest,
                                   run_user_ingest)
from ratelake.operators.dedup import latest_by_key
from ratelake.plans.ranking import dense_rank_desc
from ratelake.session import run_folder
from ratelake.sources.files import read_table
from ratelake.sources.keyed_table import KeyedTable
from ratelake.sources.snapshots import read_tagged, snapshot_export, tagged_json_import
from ratelake.sources.warehouse import WarehouseTable, read_warehouse, warehouse_load

AS_OF = dt.datetime(2026, 11, 8, 0, 0, 0)
LATEST_BUSINESS_SNAPSHOT = "2026-11-04-01-00-00"

STORE_SCHEMAS = {"business": BUSINESS_STORE_SCHEMA, "review": REVIEW_STORE_SCHEMA, "user": USER_STORE_SCHEMA}
_BUSINESS_VALUES = [c for c in BUSINESS_STORE_COLUMNS if c != "business_id"]


def export_snapshot(spark: SparkSession, current: DataFrame, root: str, snap: str, schema: T.StructType) -> DataFrame:
    """Write a tagged snapshot of ``current`` (once per id) and return it as read back."""
    path = snapshot_export(spark, current.select(*schema.fieldNames()), root, snap)
    return read_tagged(spark, path, schema).select(F.lit(snap).alias("snapshot_id"), *schema.fieldNames())


def business_snapshot_export(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """A full tagged snapshot of the streamed business store."""
    base = run_folder(spark, "business_snapshot")
    store = run_business_ingest(spark, root, f"{base}/ingest")
    return export_snapshot(spark, store.current(spark), f"{base}/snapshots", snapshot_id(as_of), BUSINESS_STORE_SCHEMA)


def review_snapshot_export(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """A full tagged snapshot of the streamed review store."""
    base = run_folder(spark, "review_snapshot")
    store = run_review_ingest(spark, root, f"{base}/ingest")
    return export_snapshot(spark, store.current(spark), f"{base}/snapshots", snapshot_id(as_of), REVIEW_STORE_SCHEMA)


def user_snapshot_export(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """A full tagged snapshot of the streamed user store."""
    base = run_folder(spark, "user_snapshot")
    store = run_user_ingest(spark, root, f"{base}/ingest")
    return export_snapshot(spark, store.current(spark), f"{base}/snapshots", snapshot_id(as_of), USER_STORE_SCHEMA)


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every stored business snapshot."""
    items = read_table(spark, root, "business_snapshots")
    return tagged_json_import(items, BUSINESS_STORE_SCHEMA, keep=("snapshot_id",))


def stored_items(items: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Typed rows of every snapshot in ``items``: of those that repeat a key within one, the last.

    Items without a key are left out.
    """
    rows = tagged_json_import(items, schema, keep=("snapshot_id", "item_id"))
    return latest_by_key(rows.where(F.col(key).isNotNull()), ["snapshot_id", key], "item_id").drop("item_id")


def business_snapshot_import(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the tagged business snapshots, one per item."""
    return stored_snapshots(spark, root)


def fact_rows(reviews: DataFrame) -> DataFrame:
    """Review store rows for the fact table: cleaned text and the parsed review date."""
    cleaned = clean_store_rows(reviews.withColumn("review_date", parse_timestamp_ntz("date")).drop("date"))
    return cleaned.select("review_id", "user_id", "business_id", "stars", "review_date", "useful", "funny", "cool")


def _load(spark: SparkSession, rows: DataFrame, name: str, location: str) -> DataFrame:
    target = WarehouseTable(name=name, location=location)
    warehouse_load(rows, target, "overwrite")
    return read_warehouse(spark, target)


def business_warehouse_load(spark: SparkSession, root: str, snapshot: str = LATEST_BUSINESS_SNAPSHOT) -> DataFrame:
    """Replace ``dim_business`` with one stored snapshot, text cleaned."""
    items = read_table(spark, root, "business_snapshots").where(F.col("snapshot_id") == snapshot)
    rows = clean_store_rows(tagged_json_import(items, BUSINESS_STORE_SCHEMA))
    return _load(spark, rows, "dim_business", f"{run_folder(spark, 'warehouse')}")


def review_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``fact_review`` with the streamed review store."""
    base = run_folder(spark, "review_warehouse")
    store = run_review_ingest(spark, root, f"{base}/ingest")
    return _load(spark, fact_rows(store.current(spark)), "fact_review", f"{base}/warehouse")


def user_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dim_user`` with the streamed user store, text cleaned."""
    base = run_folder(spark, "user_warehouse")
    store = run_user_ingest(spark, root, f"{base}/ingest")
    return _load(spark, clean_store_rows(store.current(spark)), "dim_user", f"{base}/warehouse")


def daily_refresh(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Snapshot all three stores under one id and load the star schema; rows loaded per entity."""
    base = run_folder(spark, "daily_refresh")
    return refresh_into(spark, root, base, as_of)


def refresh_into(spark: SparkSession, root: str, base: str, as_of: dt.datetime) -> DataFrame:
    snap = snapshot_id(as_of)
    stores = {"business": run_business_ingest(spark, root, f"{base}/ingest/business"),
              "review": run_review_ingest(spark, root, f"{base}/ingest/review"),
              "user": run_user_ingest(spark, root, f"{base}/ingest/user")}
    counts = [(entity, snap, snapshot_and_load(spark, entity, store.current(spark), base, snap).count()) for entity, store in stores.items()]
    return spark.createDataFrame(counts, "entity string, snapshot_id string, rows bigint")


def snapshot_and_load(spark: SparkSession, entity: str, current: DataFrame, base: str, snap: str) -> DataFrame:
    """Write a snapshot of an entity's store and load it into its warehouse table, which is returned."""
    snapshot = export_snapshot(spark, current, f"{base}/snapshots/{entity}", snap, STORE_SCHEMAS[entity]).drop("snapshot_id")
    rows, table = (fact_rows(snapshot), "fact_review") if entity == "review" else (clean_store_rows(snapshot), f"dim_{entity}")
    return _load(spark, rows, table, f"{base}/warehouse")


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed snapshot rows with ``_k``, the snapshot's position in id order, and the id table."""
    ids = rows.select("snapshot_id").distinct()
    ids = ids.select("snapshot_id", (F.row_number().over(Window.orderBy("snapshot_id")) - 1).alias("_k"))
    return rows.join(F.broadcast(ids), "snapshot_id"), ids


def snapshot_changes(snapshots: DataFrame, key: str) -> DataFrame:
    """Change sets between each snapshot and the one before it."""
    rows, ids = _numbered(snapshots)
    values = [c for c in snapshots.columns if c not in ("snapshot_id", key)]
    new = rows.where(F.col("_k") > 0)
    old = rows.withColumn("_k", F.col("_k") + 1).drop("snapshot_id")
    names = ids.select("_k", "snapshot_id").join(
        ids.select((F.col("_k") + 1).alias("_k"), F.col("snapshot_id").alias("prev_snapshot_id")), "_k")
    old = old.join(F.broadcast(names.select("_k")), "_k", "left_semi")
    ch = change_capture(old, new.drop("snapshot_id"), key, values, by=["_k"])
    return ch.join(F.broadcast(names), "_k").select("snapshot_id", "prev_snapshot_id", key, "op", "changed", "before", "after")


def _write_changes(spark: SparkSession, snapshots: DataFrame, key: str, job: str) -> DataFrame:
    """The change sets as read back from a new table with one folder per snapshot."""
    path = f"{run_folder(spark, job)}/changes"
    changes = snapshot_changes(snapshots, key)
    changes.write.partitionBy("snapshot_id").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def business_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive business snapshots, written per snapshot."""
    return _write_changes(spark, stored_snapshots(spark, root), "business_id", "business_changes")


def review_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive review snapshots, written per snapshot."""
    reviews = stored_items(read_table(spark, root, "review_snapshots"), REVIEW_STORE_SCHEMA, "review_id")
    return _write_changes(spark, reviews, "review_id", "review_changes")


def user_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive user snapshots, written per snapshot."""
    users = stored_items(read_table(spark, root, "user_snapshots"), USER_STORE_SCHEMA, "user_id")
    return _write_changes(spark, users, "user_id", "user_changes")


def review_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Every stored review with its business and author as of the first snapshot that holds the review.

    Later snapshots add reviews and change none. Where that first snapshot lacks the business or the
    author, their columns are null.
    """
    reviews = stored_items(read_table(spark, root, "review_snapshots"), REVIEW_STORE_SCHEMA, "review_id")
    first = reviews.groupBy("review_id").agg(
        F.min_by(F.struct("snapshot_id", "user_id", "business_id", "stars"), "snapshot_id").alias("r")).select("review_id", "r.*")
    businesses = stored_items(read_table(spark, root, "business_snapshots"), BUSINESS_STORE_SCHEMA, "business_id").select(
        "snapshot_id", "business_id", *[F.col(c).alias(f"business_{c}") for c in ("name", "city", "state", "stars", "is_open")])
    users = stored_items(read_table(spark, root, "user_snapshots"), USER_STORE_SCHEMA, "user_id").select(
        "snapshot_id", "user_id", *[F.col(c).alias(f"user_{c}") for c in ("review_count", "fans", "average_stars")])
    joined = first.join(businesses, ["snapshot_id", "business_id"], "left").join(users, ["snapshot_id", "user_id"], "left")
    return joined.select(*first.columns, *businesses.columns[2:], *users.columns[2:])


def dim_business_merge(spark: SparkSession, root: str) -> DataFrame:
    """The business dimension kept current by merging each day's changes, oldest first."""
    rows = stored_snapshots(spark, root)
    first, *later = sorted(r.snapshot_id for r in rows.select("snapshot_id").distinct().collect())
    schema = T.StructType([*BUSINESS_STORE_SCHEMA.fields, T.StructField("last_snapshot", T.StringType())])
    table = KeyedTable(f"{run_folder(spark, 'dim_business_merge')}/dim_business", "business_id", schema)
    table.create(spark, rows.where(F.col("snapshot_id") == first).withColumnRenamed("snapshot_id", "last_snapshot"), first)
    changes = snapshot_changes(rows, "business_id").checkpoint()
    for snap in later:
        day = changes.where(F.col("snapshot_id") == snap).select(
            "business_id", *[F.col(f"after.{c}").alias(c) for c in _BUSINESS_VALUES], F.col("snapshot_id").alias("last_snapshot"),
            (F.col("op") == "delete").alias("deleted"))
        table.merge(spark, day, snap, deleted="deleted")
    return table.read(spark)


def business_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per business version over the snapshots, with its validity range."""
    rows, ids = _numbered(stored_snapshots(spark, root))
    w = Window.partitionBy("business_id").orderBy("_k")
    cur = F.struct(*_BUSINESS_VALUES)
    t = rows.withColumn("_v", cur).withColumn("_pv", F.lag("_v").over(w)).withColumn("_pk", F.lag("_k").over(w))
    starts = F.col("_pk").isNull() | (F.col("_pk") != F.col("_k") - 1) | rows_differ("_v", "_pv", _BUSINESS_VALUES)
    t = t.withColumn("_ver", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = t.groupBy("business_id", "_ver").agg(F.min_by("_v", "_k").alias("_v"), F.min("_k").alias("_from"),
                                                    F.max("_k").alias("_to"))
    names = ids.select(F.col("_k").alias("_nk"), F.col("snapshot_id").alias("_nid"))
    j = versions.join(F.broadcast(names.withColumnRenamed("_nk", "_from").withColumnRenamed("_nid", "valid_from")), "_from") \
        .join(F.broadcast(names), F.col("_nk") == F.col("_to") + 1, "left")
    out = j.select("business_id", *[F.col(f"_v.{c}").alias(c) for c in _BUSINESS_VALUES], "valid_from",
                   F.col("_nid").alias("valid_to"), F.col("_nid").isNull().alias("is_current"))
    path = f"{run_folder(spark, 'business_history')}/history"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the review stream changed the review store loaded from the file."""
    old = review_file_backfill(spark, root)
    latest = latest_by_key(messages.review_topic_decode(spark, root).drop("ts"), "review_id", "msg_id").drop("msg_id")
    new = old.join(latest.select("review_id"), "review_id", "left_anti").unionByName(latest.select(*REVIEW_STORE_COLUMNS))
    values = [c for c in REVIEW_STORE_COLUMNS if c != "review_id"]
    return change_capture(old, new, "review_id", values)


def live_state_performance(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by mean review stars over the streamed business and review stores."""
    base = run_folder(spark, "live_state")
    businesses = run_business_ingest(spark, root, f"{base}/business").current(spark)
    reviews = run_review_ingest(spark, root, f"{base}/review").current(spark)
    per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s"),
                                                      F.count("stars").alias("_c"))
    j = per_business.join(businesses.select("business_id", "state"), "business_id")
    g = j.groupBy("state").agg(F.count(F.lit(1)).alias("businesses"), F.sum("_n").alias("reviews"),
                               (F.sum("_s") / F.sum("_c")).cast("double").alias("avg_stars"))
    return dense_rank_desc(g, "avg_stars")


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def review_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of producer time: the reviews whose stored row changed during that day.

    The stored row as of a day's end is the usable message with the highest msg_id among those
    produced before it, as in the review store.
    """
    d = messages.review_topic_decode(spark, root)
    values = [c for c in REVIEW_STORE_COLUMNS if c != "review_id"]
    return daily_changes(d, "review_id", "msg_id", _utc_day("ts"), values)


def user_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of producer time: the users whose keep-latest row changed during that day."""
    from ratelake.entities import USER
    d = messages.user_topic_decode(spark, root)
    values = [c for c in USER.field_names if c != "user_id"]
    return daily_changes(d, "user_id", "msg_id", _utc_day("ts"), values)
