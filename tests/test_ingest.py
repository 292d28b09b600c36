import tempfile

import pytest
from pyspark.sql import functions as F

from ratelake.entities import BUSINESS, REVIEW, USER
from ratelake.operators.dedup import duplicate_gate, latest_by_key
from ratelake.plans import ingest, messages
from ratelake.plans.curate import (BUSINESS_STORE_COLUMNS, REVIEW_STORE_COLUMNS, USER_STORE_COLUMNS,
                                   business_pipeline, shape_user)
from ratelake.session import list_dirs
from ratelake.sources.topics import TopicSource
from ratelake.streaming.ingest import IngestLayout, ingest_business, ingest_review, ingest_user, read_rejects
from tests.frames import assert_same, rows_of_spark


def _batch_business(spark, root):
    d = messages.business_topic_decode(spark, root)
    return business_pipeline(d, "msg_id").select(*BUSINESS_STORE_COLUMNS)


def _batch_user(spark, root):
    d = messages.user_batches(messages.user_topic_decode(spark, root))
    ok, _ = duplicate_gate(d, "user_id", "batch_id")
    return shape_user(latest_by_key(ok, "user_id", "msg_id")).select(*USER_STORE_COLUMNS)


def _split_topic(spark, root, entity, parts=4):
    """Copy a topic into ``parts`` files by msg_id range, so a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    df = messages.topic_messages(spark, root, entity)
    lo, hi = df.agg(F.min("msg_id"), F.max("msg_id")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{out}/part{i}")
    return TopicSource(kind="parquet", path=f"{out}/part*", topic=entity.topic, max_files_per_trigger=1)


def test_business_stream_equals_batch(spark, sf001):
    got = rows_of_spark(ingest.business_stream_ingest(spark, sf001))
    assert_same(got, rows_of_spark(_batch_business(spark, sf001)))


def test_review_stream_equals_batch(spark, sf001):
    got = rows_of_spark(ingest.review_stream_ingest(spark, sf001))
    d = messages.review_topic_decode(spark, sf001)
    want = rows_of_spark(latest_by_key(d, "review_id", "msg_id").select(*REVIEW_STORE_COLUMNS))
    assert_same(got, want)


def test_user_stream_equals_batch(spark, sf001):
    got = rows_of_spark(ingest.user_stream_ingest(spark, sf001))
    assert_same(got, rows_of_spark(_batch_user(spark, sf001)))


@pytest.mark.parametrize("entity", [BUSINESS, REVIEW, USER], ids=lambda e: e.name)
def test_batch_boundaries_restart_and_replay(spark, sf001, entity):
    run = {BUSINESS: ingest_business, REVIEW: ingest_review, USER: ingest_user}[entity]
    layout = IngestLayout(tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    source = _split_topic(spark, sf001, entity)
    store = run(spark, source, layout)
    first = rows_of_spark(store.current(spark))
    whole = {BUSINESS: ingest.business_stream_ingest, REVIEW: ingest.review_stream_ingest,
             USER: ingest.user_stream_ingest}[entity](spark, sf001)
    assert_same(first, rows_of_spark(whole))
    assert len(list_dirs(spark, layout.rejects)) == 4
    # A restart with no new input adds nothing.
    run(spark, source, layout)
    assert_same(rows_of_spark(store.current(spark)), first)
    # Replaying one batch into the store leaves the state unchanged.
    if entity is not USER:
        hist = store.history(spark)
        one = hist.where(F.col("_batch_id") == 0).drop("_batch_id")
        store.upsert(one, 0)
        assert_same(rows_of_spark(store.current(spark)), first)
    rejects = read_rejects(spark, layout)
    assert rejects.count() == messages.message_rejects(spark, sf001).where(F.col("topic") == entity.topic).count()


def test_business_update_with_null_latitude_keeps_old_row(spark):
    from ratelake.sources.store import KeyedStore
    # Made-up business records: the later one has no latitude and must be dropped.
    rows = [(1, "b1", "A", "X", "PA", 40.0, -75.0, 4.0, 3, 1, "Food, Bars"),
            (2, "b1", "B", "X", "PA", None, -75.0, 4.0, 3, 1, "Food")]
    df = spark.createDataFrame(rows, "msg_id bigint, business_id string, name string, city string, state string, "
                               "latitude double, longitude double, stars double, review_count int, is_open int, "
                               "categories string")
    out = business_pipeline(df, "msg_id").collect()
    assert len(out) == 1 and out[0].name == "A" and out[0].state == "Pennsylvania" and out[0].category == "Food"
    store = KeyedStore(tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/s", "business_id", "msg_id",
                       BUSINESS_STORE_COLUMNS)
    store.upsert(business_pipeline(df.where("msg_id = 1"), "msg_id"), 0)
    store.upsert(business_pipeline(df.where("msg_id = 2"), "msg_id"), 1)
    assert store.current(spark).first().name == "A"


def test_later_null_replaces_whole_row(spark):
    from ratelake.sources.store import KeyedStore
    store = KeyedStore(tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/s", "k", "seq", ("k", "v"))
    store.upsert(spark.createDataFrame([("a", 1, "x")], "k string, seq int, v string"), 0)
    store.upsert(spark.createDataFrame([("a", 2, None)], "k string, seq int, v string"), 1)
    assert store.current(spark).first().v is None


def test_user_gate_rejects_table(spark, sf001):
    from ratelake.streaming.ingest import gated_out
    layout = IngestLayout(tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    ingest_user(spark, _split_topic(spark, sf001, USER), layout)
    got = sorted(r.msg_id for r in gated_out(spark, layout).collect())
    _, bad = messages.user_gate(spark, sf001)
    assert got == sorted(r.msg_id for r in bad.collect()) and len(got) > 0


def test_compaction_keeps_the_current_state(spark, sf001):
    layout = IngestLayout(tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    store = ingest_review(spark, _split_topic(spark, sf001, REVIEW), layout)
    before = rows_of_spark(store.current(spark))
    compacted = store.compact(spark, tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/store")
    assert compacted.history(spark).count() == len(before)
    assert_same(rows_of_spark(compacted.current(spark)), before)
    # A later batch lands on top of the compacted base as usual.
    later = spark.createDataFrame([(before[0][0], 10**12, None, None, None, None, None, None, None)],
                                  "review_id string, msg_id bigint, user_id string, business_id string, stars int, "
                                  "date string, useful int, funny int, cool int")
    compacted.upsert(later, 1)
    after = {r.review_id: r for r in compacted.current(spark).collect()}
    assert after[before[0][0]].user_id is None and len(after) == len(before)
