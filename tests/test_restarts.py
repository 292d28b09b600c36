"""Topics kept as folders, stops inside a batch, and numbering over many partitions."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ratelake.entities import REVIEW
from ratelake.operators.decode import decode_messages
from ratelake.plans import ingest, messages, publish
from ratelake.session import run_folder
from ratelake.sources.topics import TopicSource, parquet_topic
from ratelake.streaming.ingest import IngestLayout, ingest_user
from ratelake.streaming import views
from ratelake.streaming.views import ViewLayout, live_rating, review_sessions
from tests.frames import rows_of_spark

COLUMNS = "msg_id bigint, topic_part int, ts timestamp, value string"
T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder_root(spark, sf001):
    """The review topic again, as a folder of three files."""
    root = run_folder(spark, "test_topics")
    spark.read.parquet(f"{sf001}/review_topic.parquet").repartition(3).write.parquet(f"{root}/review_topic.parquet")
    return root


def test_topic_folder_reads_like_a_file(spark, sf001, folder_root):
    assert rows_of_spark(messages.topic_messages(spark, folder_root, REVIEW)) == \
        rows_of_spark(messages.topic_messages(spark, sf001, REVIEW))


def test_topic_folder_streams_like_a_file(spark, sf001, folder_root):
    assert rows_of_spark(ingest.review_stream_ingest(spark, folder_root)) == rows_of_spark(ingest.review_stream_ingest(spark, sf001))


def test_paced_replay_sends_every_line_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/review_file.parquet")
    sent = publish.review_paced_replay(spark, sf001, limit=997)
    assert sorted(r.line_no for r in sent.select("line_no").collect()) == sorted(r.line_no for r in lines.select("line_no").collect())
    order = sent.groupBy("trigger").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count("*").alias("n")).orderBy("trigger").collect()
    assert all(a.hi < b.lo for a, b in zip(order, order[1:])) and max(r.n for r in order) <= 997


@pytest.mark.parametrize("replay,streams", [(publish.review_paced_replay, 1), (publish.business_user_paced_replay, 2)])
def test_triggers_of_a_paced_replay_run_no_jobs(spark, sf001, replay, streams):
    class Started(StreamingQueryListener):
        def __init__(self):
            self.runs = []

        def onQueryStarted(self, event):
            self.runs.append(str(event.runId))

        def onQueryProgress(self, event):
            pass

        def onQueryIdle(self, event):
            pass

        def onQueryTerminated(self, event):
            pass

    listener = Started()
    spark.streams.addListener(listener)
    try:
        sent = replay(spark, sf001, limit=100)
    finally:
        spark.streams.removeListener(listener)
    assert sent.select("trigger").distinct().count() > 10
    assert len(listener.runs) == streams
    assert not any(spark.sparkContext.statusTracker().getJobIdsForGroup(run) for run in listener.runs)


def test_both_topics_are_fed_at_the_same_time(spark, sf001, monkeypatch):
    both, move = threading.Barrier(2, timeout=60), publish.move_folder

    def meet(session, source, target):
        if target.endswith("trigger=0"):
            both.wait()
        move(session, source, target)

    monkeypatch.setattr(publish, "move_folder", meet)
    sent = publish.business_user_paced_replay(spark, sf001, limit=400)
    assert {r.topic for r in sent.where("trigger = 1").select("topic").distinct().collect()} == {"business", "users"}


@pytest.mark.parametrize("body,usable", [
    ('{"review_id":"a"}', True), (' {"review_id":"a","stars":5} \n', True), ('{"review_id":"a","x":{"y":1}}', True),
    ('{"review_id":"a}"}', True), ('{"review_id":"a"} trailing', False), ('{"review_id":"a"}{"review_id":"b"}', False),
    ('{"review_id":"a"}]', False), ('{"review_id":"a"}},{"b":{}', False)])
def test_body_is_one_whole_object(spark, body, usable):
    df = spark.createDataFrame([(1, 0, T0, body)], COLUMNS)
    assert decode_messages(df, REVIEW).count() == int(usable)


def _topic(spark, batches):
    """A topic whose files arrive one per micro-batch, with invented messages."""
    root = run_folder(spark, "test_topic")
    for rows in batches:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(root)
    return TopicSource("parquet", root, "reviews", max_files_per_trigger=1)


def _review(i, part, user, stars):
    return (i, part, T0 + dt.timedelta(minutes=i), f'{{"review_id":"r{part}_{i}","user_id":"{user}","business_id":"b","stars":{stars}}}')


def test_batches_without_usable_messages(spark):
    bad = [(1, 0, T0, "null"), (2, 0, T0, "")]
    good = [(i, p, T0, f'{{"user_id":"u{p}_{i}"}}') for i in (3, 4) for p in (0, 1)]
    layout = IngestLayout(run_folder(spark, "test_users"))
    store = ingest_user(spark, _topic(spark, [bad, good, bad]), layout)
    assert sorted(r.user_id for r in store.current(spark).collect()) == ["u0_3", "u0_4", "u1_3", "u1_4"]


def test_sessions_keep_messages_of_all_partitions(spark):
    source = _topic(spark, [[(1, 0, T0, "[]")], [_review(1, 0, "u", 5), _review(1, 1, "u", 4)], [(9, 0, T0, "x")]])
    rows = review_sessions(spark, source, ViewLayout(run_folder(spark, "test_sessions"))).collect()
    assert [(r.user_id, r.messages) for r in rows] == [("u", 2)]


def test_late_messages_join_sessions_without_python_per_user(spark, monkeypatch):
    """Times and reviews are invented. The third batch joins two sessions, and repeats a review."""
    seen, run = [], views.run_aggregation
    monkeypatch.setattr(views, "run_aggregation", lambda stream, *more: (seen.append(stream), run(stream, *more)))
    source = _topic(spark, [[_review(0, 0, "u", 5), _review(60, 0, "u", 4), _review(0, 1, "v", 1)], [_review(91, 0, "u", 3)],
                            [_review(30, 0, "u", 2), (31, 0, T0 + dt.timedelta(minutes=31), _review(30, 0, "u", 2)[3])]])
    rows = review_sessions(spark, source, ViewLayout(run_folder(spark, "test_sessions"))).collect()
    spans = sorted((r.user_id, r.session_end - r.session_start, r.messages, r.reviews) for r in rows)
    assert spans == [("u", dt.timedelta(minutes=30), 1, 1), ("u", dt.timedelta(minutes=90), 4, 3), ("v", dt.timedelta(minutes=30), 1, 1)]
    assert "Pandas" not in seen[0]._jdf.queryExecution().logical().toString()
