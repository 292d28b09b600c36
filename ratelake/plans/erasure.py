"""Erasure of deleted users from every table that still names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.entities import REVIEW, USER, Entity
from ratelake.operators.decode import classify, parse_body, typed_field
from ratelake.session import run_folder
from ratelake.sources.files import read_table
from ratelake.sources.snapshots import tagged_json_import

#: The tables that name users, each with the column that numbers its rows.
ROW_IDS = {"user_snapshots": "item_id", "review_snapshots": "item_id", "user_file": "line_no", "review_file": "line_no",
           "user_topic": "msg_id", "review_topic": "msg_id"}
ONLY_USER = T.StructType([T.StructField("user_id", T.StringType())])
#: Characters of a text that are searched for ids at a time.
BLOCK = 1000


def deleted_users(user_snapshots: DataFrame) -> DataFrame:
    """``user_id`` of the users that some snapshot holds, but not the latest."""
    held = tagged_json_import(user_snapshots, ONLY_USER, keep=("snapshot_id",)).where("user_id != ''")
    last = held.groupBy("user_id").agg(F.max("snapshot_id").alias("last"))
    latest = user_snapshots.agg(F.max("snapshot_id").alias("latest"))
    return last.join(F.broadcast(latest), F.col("last") < F.col("latest")).select("user_id")


def _pieces(friends: Column) -> Column:
    return F.transform(F.split(friends, ",", -1), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))


def naming_texts(texts: DataFrame, deleted: DataFrame) -> DataFrame:
    """``row_id`` of the texts (``row_id, value``) that hold a deleted id anywhere.

    Every stretch as long as some id is looked up among the ids, so no text is compared with all of them.
    """
    lengths = deleted.agg(F.array_sort(F.collect_set(F.length("user_id")))).first()[0]
    if not lengths:
        return texts.select("row_id").limit(0)
    starts = F.sequence(F.lit(1), F.greatest(F.length("value"), F.lit(1)), F.lit(BLOCK))
    blocks = texts.where("value is not null").select("row_id", F.explode(F.transform(
        starts, lambda s: F.col("value").substr(s, F.lit(BLOCK + lengths[-1] - 1)))).alias("block"))

    def stretches(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BLOCK)), lambda i: F.col("block").substr(i, F.lit(length)))

    found = blocks.select("row_id", F.explode(F.array_distinct(F.concat(*map(stretches, lengths)))).alias("user_id"))
    return found.join(deleted, "user_id", "left_semi").select("row_id").distinct()


def _named(table: DataFrame, name: str, entity: Entity) -> tuple[DataFrame, DataFrame | None]:
    """``(row_id, user_id, friends)`` of a table's readable rows, and ``(row_id, value)`` of unusable messages."""
    row_id = F.col(ROW_IDS[name]).alias("row_id")
    friends = F.lit(None).cast("string").alias("friends")
    if name.endswith("_snapshots"):
        return tagged_json_import(table, ONLY_USER, keep=("item_id",)).select(row_id, "user_id", friends), None
    if name.endswith("_file"):
        return table.select(row_id, "user_id", F.col("friends") if entity is USER else friends), None
    judged = classify(table, entity)
    if entity is USER:
        friends = typed_field(F.col("_v"), "friends", "string").alias("friends")
    usable = judged.where("_reason is null").select(row_id, typed_field(F.col("_v"), "user_id", "string").alias("user_id"), friends)
    return usable, judged.where("_reason is not null").select(row_id, "value")


def rows_to_erase(tables: dict[str, DataFrame], deleted: DataFrame) -> DataFrame:
    """``(table_name, row_id, action, friends)`` for every row that names a deleted user.

    Rows of the user, and unusable messages that hold the id anywhere, are to be deleted; friend lists are to be
    rewritten without it.
    """
    found = []
    for name, table in tables.items():
        rows, unusable = _named(table, name, USER if name.startswith("user") else REVIEW)
        gone = rows.join(deleted, "user_id", "left_semi").select("row_id")
        if unusable is not None:
            gone = gone.unionByName(naming_texts(unusable, deleted))
        found.append(gone.select(F.lit(name).alias("table_name"), "row_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("friends")))
        if name in ("user_file", "user_topic"):
            others = rows.where("friends is not null").join(deleted, "user_id", "left_anti")
            listed = others.select("row_id", F.explode(F.array_distinct(_pieces(F.col("friends")))).alias("user_id"))
            hits = listed.join(deleted, "user_id", "left_semi").groupBy("row_id").agg(F.collect_set("user_id").alias("_hits"))
            kept = F.filter(_pieces(F.col("friends")), lambda p: ~F.array_contains("_hits", p))
            found.append(others.join(hits, "row_id").select(F.lit(name).alias("table_name"), "row_id", F.lit("rewrite").alias("action"),
                                                            F.array_join(kept, ", ").alias("friends")))
    return reduce(DataFrame.unionByName, found)


def _with_friends(value: Column, friends: Column) -> Column:
    """A message body with another friend list; its other fields stay."""
    fields = F.map_filter(parse_body(value).try_cast("map<string,variant>"), lambda k, _: k != "friends")
    return F.to_json(F.map_concat(fields, F.create_map(F.lit("friends"), friends.cast("variant"))))


def erased_copy(table: DataFrame, name: str, changes: DataFrame) -> DataFrame:
    """``table`` with its part of ``changes`` applied."""
    mine = changes.where(F.col("table_name") == name).select(F.col("row_id").alias(ROW_IDS[name]), "action", F.col("friends").alias("_friends"))
    both = table.join(mine, ROW_IDS[name], "left").where("action is null or action != 'delete'")
    rewritten = F.col("action") == "rewrite"
    if name == "user_file":
        both = both.withColumn("friends", F.when(rewritten, F.col("_friends")).otherwise(F.col("friends")))
    if name == "user_topic":
        both = both.withColumn("value", F.when(rewritten, _with_friends(F.col("value"), F.col("_friends"))).otherwise(F.col("value")))
    return both.select(*table.columns)


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], deleted: DataFrame, target: str) -> DataFrame:
    """Write copies of ``tables`` without the ``deleted`` users under ``target``, and return the rows that changed.

    Fails if a copy still names one of them. The tables themselves stay as they are.
    """
    deleted.write.parquet(f"{target}/deleted")
    deleted = spark.read.schema(ONLY_USER).parquet(f"{target}/deleted")
    changes = rows_to_erase(tables, deleted)
    changes.write.parquet(f"{target}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{target}/changes")
    copies = {}
    for name, table in tables.items():
        erased_copy(table, name, changes).write.parquet(f"{target}/{name}.parquet")
        copies[name] = spark.read.schema(table.schema).parquet(f"{target}/{name}.parquet")
    left = rows_to_erase(copies, deleted).groupBy("table_name").count().collect()
    if left:
        raise RuntimeError(f"deleted users are still named in {sorted(r.table_name for r in left)}")
    return changes


def deleted_user_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase the users that the store has deleted from source files, topics, snapshots and friend lists."""
    tables = {name: read_table(spark, root, name) for name in ROW_IDS}
    return erase_users(spark, tables, deleted_users(tables["user_snapshots"]), run_folder(spark, "erasure"))
