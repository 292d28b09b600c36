"""Lasting stores, broker topics and the fate of messages, against brute force over the same tables."""

import datetime as dt
import os
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW, USER
from ratelake.operators.successors import with_next
from ratelake.plans import daily, ingest, messages
from ratelake.plans.curate import USER_STORE_SCHEMA
from ratelake.session import run_folder
from ratelake.sources.store import KeyedStore
from ratelake.sources.topics import TopicSource
from ratelake.streaming.ingest import IngestLayout, ingest_partitioned_review, partitioned_review_store, read_rejects
from tests.conftest import scale_dir
from tests.frames import rows_of_spark

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tiny():
    return scale_dir("sf0.001")


def state_of(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_plain_session_runs_jobs(tmp_path):
    code = ("from ratelake.session import local_session; from ratelake.plans import ingest; import sys; "
            "print(ingest.business_stream_ingest(local_session(cores=2), sys.argv[1]).count())")
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"} | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code, scale_dir("sf0.001")], env=env, capture_output=True, text=True)
    assert int(done.stdout.split()[-1]) > 0, done.stderr[-2000:]


def broker_topic(spark, parts):
    """A topic of invented reviews whose files arrive one per micro-batch; offsets repeat across partitions."""
    root = run_folder(spark, "test_broker")
    for rows in parts:
        spark.createDataFrame([(offset, part, T0 + dt.timedelta(minutes=minute), body) for offset, part, minute, body in rows],
                              "msg_id bigint, topic_part int, ts timestamp, value string").coalesce(1).write.mode("append").parquet(root)
    return TopicSource("parquet", root, "reviews", max_files_per_trigger=1)


def test_partitioned_reviews_in_any_order(spark):
    def body(stars):
        return f'{{"review_id":"r","user_id":"u","business_id":"b","stars":{stars}}}'

    zero = [(0, 0, 5, body(1)), (1, 0, 7, body(2)), (2, 0, 1, "null")]
    one = [(0, 1, 7, body(3)), (1, 1, 2, body(4)), (2, 1, 7, body(5)), (3, 1, 9, "{}")]
    for parts in ([zero, one], [one, zero], [one[:2], zero, one[2:], zero]):
        layout = IngestLayout(run_folder(spark, "test_broker_ingest"))
        rows = ingest_partitioned_review(spark, broker_topic(spark, parts), layout).current(spark).collect()
        assert [(r.review_id, r.stars, r.topic_part, r.msg_id) for r in rows] == [("r", 5, 1, 2)]
        assert {(r.topic_part, r.msg_id, r.reason) for r in read_rejects(spark, layout).collect()} == {(0, 2, "not_object"), (1, 3, "no_key")}
    empty = partitioned_review_store(IngestLayout(run_folder(spark, "test_none")))
    assert empty.current(spark).collect() == []


def test_compacted_user_store_keeps_skipping(spark):
    columns = tuple(USER_STORE_SCHEMA.fieldNames())
    store = KeyedStore(f"{run_folder(spark, 'test_users')}/s", "user_id", "msg_id", columns, "_accepted", USER_STORE_SCHEMA)
    assert store.current(spark).columns == list(columns)
    row = spark.createDataFrame([("u",)], "user_id string").select(
        "user_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in USER_STORE_SCHEMA.fields[1:]])
    accepted = row.withColumn("fans", F.lit(1)).withColumn("msg_id", F.lit(1)).withColumn("_accepted", F.lit(True))
    accepted.write.parquet(f"{store.path}/_batch_id=0")
    compacted = store.compact(spark, f"{store.path}_compact")
    skipped = row.withColumn("fans", F.lit(2)).withColumn("msg_id", F.lit(2)).withColumn("_accepted", F.lit(False))
    skipped.select("user_id", *columns[1:], "msg_id", "_accepted").write.parquet(f"{compacted.path}/_batch_id=1")
    assert [r.fans for r in compacted.current(spark).collect()] == [1]


def test_next_of_group(spark):
    rows = [(g, i * 7 % 101) for g in "ab" for i in range(60 if g == "a" else 3)]
    df = spark.createDataFrame(rows, "g string, i bigint")
    want = {(g, i): min((j for h, j in rows if h == g and j > i), default=None) for g, i in rows}
    for width in (1000, 10, 1):
        assert {(r.g, r.i): r.after for r in with_next(df, "i", ["g"], "after", width).collect()} == want


def test_message_outcomes(spark, sf001):
    got = {(r.topic, r.msg_id): (r.key, r.outcome, r.superseded_by) for r in messages.message_outcomes(spark, sf001).collect()}
    rejected = {(r.topic, r.msg_id) for r in messages.all_rejects(spark, sf001).collect()}
    skipped = {r.batch_id for r in messages.user_rejected_batches(spark, sf001).collect()}
    versions, want = defaultdict(list), {}
    for entity in (BUSINESS, REVIEW, USER):
        for r in messages.decode_messages(messages.topic_messages(spark, sf001, entity), entity).collect():
            if entity is BUSINESS and (r.latitude is None or r.categories is None):
                want[entity.topic, r.msg_id] = (r[entity.key], "dropped", None)
            elif entity is USER and r.msg_id // 2000 in skipped:
                want[entity.topic, r.msg_id] = (r[entity.key], "skipped", None)
            else:
                versions[entity.topic, r[entity.key]].append(r.msg_id)
    for (topic, key), ids in versions.items():
        ids.sort()
        want |= {(topic, i): (key, "superseded", j) for i, j in zip(ids, ids[1:])} | {(topic, ids[-1]): (key, "stored", None)}
    assert got == want | {r: (None, "rejected", None) for r in rejected}
    assert {o for _, o, _ in got.values()} == {"rejected", "dropped", "skipped", "superseded", "stored"}
    assert sum(t == "reviews" and o[1] == "stored" for (t, _), o in got.items()) == ingest.review_stream_ingest(spark, sf001).count()


def test_dimension_merge_ends_at_last_snapshot(spark, tiny):
    rows = rows_of_spark(daily.dim_business_merge(spark, tiny).drop("last_snapshot"))
    snapshots = daily.stored_snapshots(spark, tiny)
    latest = max(r.snapshot_id for r in snapshots.select("snapshot_id").distinct().collect())
    assert rows == rows_of_spark(snapshots.where(F.col("snapshot_id") == latest).drop("snapshot_id"))
