"""Publishing source files to the topics, in one pass or paced by a per-trigger line limit."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW, USER, Entity
from ratelake.plans.ranking import row_index
from ratelake.session import list_dirs, move_folder, run_folder
from ratelake.sources.files import read_table, scan_csv, scan_jsonl
from ratelake.sources.topics import TopicSource, encode_messages, publish

REPLAY_LIMIT = 10_000


def read_source(spark: SparkSession, path: str, entity: Entity, fmt: str, null_value: str | None = None) -> DataFrame:
    """A source file as typed lines: headered CSV matched by name, or JSON Lines.

    ``null_value`` is the CSV token for a missing value, when the file tells it apart from an
    empty string.
    """
    if fmt == "csv":
        return scan_csv(spark, path, entity.file_schema, null_value=null_value)
    if fmt == "jsonl":
        return scan_jsonl(spark, path, entity.file_schema)
    raise ValueError(f"unknown source format {fmt!r}")


def publish_source(spark: SparkSession, path: str, entity: Entity, fmt: str, sink: TopicSource,
                   null_value: str | None = None) -> DataFrame:
    """Publish one message per source line to the entity's topic, keyed by the entity key.

    Messages are written in line order (range-partitioned and sorted by line), from the executors.
    Returns the published messages as read back from the topic.
    """
    lines = read_source(spark, path, entity, fmt, null_value)
    messages = encode_messages(lines, entity.key, entity.field_names, "line_no")
    publish(messages.repartitionByRange("seq").sortWithinPartitions("seq"), sink)
    if sink.kind == "kafka":
        return messages
    return spark.read.parquet(f"{sink.path}/{sink.topic}").select("seq", "key", "value")


def paced_replay(spark: SparkSession, lines: DataFrame, entity: Entity, sink_path: str, checkpoint: str,
                 limit: int = REPLAY_LIMIT) -> DataFrame:
    """Feed lines into a topic gradually: at most ``limit`` lines per trigger, in line order.

    Lines are staged in one folder per trigger, by their position in line order. A ``rate-micro-batch``
    stream then counts the triggers, and each moves its folder into the topic, which takes no Spark job
    however many triggers there are. Nothing is lost or reordered, and a restart resumes at the next trigger
    from the checkpoint. Staged folders lie in the topic's own folder under a name that readers skip.
    """
    messages = encode_messages(lines, entity.key, entity.field_names, "line_no").withColumnRenamed("seq", "line_no")
    placed = row_index(messages, "line_no", "_pos").select("line_no", "key", "value", F.expr(f"_pos div {limit}").alias("trigger"))
    staging = f"{sink_path}/_staged/{uuid.uuid4().hex}"
    placed.repartition("trigger").write.partitionBy("trigger").parquet(staging)
    triggers = 1 + max((int(name.split("=")[1]) for name in list_dirs(spark, staging)), default=-1)
    if not triggers:
        return spark.createDataFrame([], "line_no bigint, value string, trigger bigint")
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", limit).load()

    def send(batch: DataFrame, trigger: int) -> None:
        if trigger < triggers:
            move_folder(spark, f"{staging}/trigger={trigger}", f"{sink_path}/trigger={trigger}")

    query = ticks.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint).start()
    try:
        while True:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= triggers - 1:
                break
            if not query.isActive:
                query.awaitTermination()
            query.awaitTermination(0.5)
    finally:
        query.stop()
    out = spark.read.schema(placed.schema).parquet(sink_path)
    return out.select("line_no", "value", F.col("trigger").cast("bigint"))


def _replay(spark: SparkSession, root: str, entity: Entity, limit: int) -> DataFrame:
    base = run_folder(spark, f"{entity.name}_replay")
    lines = read_table(spark, root, entity.source_table)
    return paced_replay(spark, lines, entity, f"{base}/topic/{entity.topic}", f"{base}/_checkpoint", limit)


def review_paced_replay(spark: SparkSession, root: str, limit: int = REPLAY_LIMIT) -> DataFrame:
    """The review file fed into the reviews topic at most ``limit`` lines per trigger."""
    return _replay(spark, root, REVIEW, limit)


def business_user_paced_replay(spark: SparkSession, root: str, limit: int = REPLAY_LIMIT) -> DataFrame:
    """The business and user files fed into their topics at the same time, each at most ``limit`` lines per trigger."""
    def send(entity: Entity) -> DataFrame:
        return _replay(spark, root, entity, limit).select(F.lit(entity.topic).alias("topic"), "line_no", "value", "trigger")

    with ThreadPoolExecutor(2) as pool:
        businesses, users = [pool.submit(inheritable_thread_target(spark)(send), entity) for entity in (BUSINESS, USER)]
        return businesses.result().unionByName(users.result())
