import pytest
from pyspark.sql import functions as F

from ratelake.entities import ENTITIES
from ratelake.operators.decode import decode_messages, message_rejects, nan_fields
from ratelake.plans import messages
from tests import pyref
from tests.frames import assert_same, rows_of_spark


def _topic_rows(spark, root, entity):
    df = messages.topic_messages(spark, root, entity)
    return df, [(r.msg_id, r.ts, r.value) for r in df.collect()]


@pytest.mark.parametrize("entity", list(ENTITIES.values()), ids=lambda e: e.name)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, entity, scale):
    from tests.conftest import scale_dir
    root = scale_dir(scale)
    df, rows = _topic_rows(spark, root, entity)
    got = rows_of_spark(decode_messages(df, entity))
    want = sorted((tuple(r) for r in pyref.decode(rows, entity)), key=lambda r: r[0])
    got = sorted(got, key=lambda r: r[0])
    assert_same([r[:1] + r[2:] for r in got], [r[:1] + r[2:] for r in want])


@pytest.mark.parametrize("entity", list(ENTITIES.values()), ids=lambda e: e.name)
def test_rejects_match_python(spark, sf001, entity):
    df, rows = _topic_rows(spark, sf001, entity)
    got = sorted((r.msg_id, r.reason) for r in message_rejects(df, entity).collect())
    want = sorted((m, pyref.reason(v, entity.key)) for m, _, v in rows if pyref.reason(v, entity.key))
    assert got == want


def test_decode_edge_cases(spark):
    from ratelake.entities import REVIEW
    # Made-up message bodies covering each decode rule.
    bodies = [
        '{"review_id": "r1", "stars": 5.0, "useful": 4.5, "funny": "3", "cool": 3000000000, "extra": {"a": 1}}',
        '{"review_id": "r2", "stars": NaN, "date": NaN, "user_id": "caf\\u00e9"}',
        '{"review_id": "r3", "user_id": "x: NaN, y", "stars": 2}',
        '{"review_id": "", "stars": 1}', '{}', '[1, 2]', '5', 'null', '', '   ', '{"review_id": "r4"',
        '<html></html>', None, '{"review_id": 7}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id bigint, value string") \
        .withColumn("ts", F.current_timestamp())
    dec = {r.review_id: r for r in decode_messages(df, REVIEW).collect()}
    assert set(dec) == {"r1", "r2", "r3"}
    assert dec["r1"].stars == 5 and dec["r1"].useful is None and dec["r1"].funny is None and dec["r1"].cool is None
    assert dec["r2"].stars is None and dec["r2"].date is None and dec["r2"].user_id == "café"
    assert dec["r3"].user_id == "x: NaN, y" and dec["r3"].stars == 2
    reasons = {r.msg_id: r.reason for r in message_rejects(df, REVIEW).collect()}
    assert reasons == {3: "no_key", 4: "no_key", 5: "not_object", 6: "not_object", 7: "not_object",
                       8: "empty", 9: "empty", 10: "malformed", 11: "malformed", 12: "null", 13: "no_key"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_quality_matches_python(spark, scale):
    from ratelake.operators.decode import field_quality
    from tests.conftest import scale_dir
    root = scale_dir(scale)
    for entity in ENTITIES.values():
        df, rows = _topic_rows(spark, root, entity)
        got = sorted(tuple(r) for r in field_quality(df, entity).collect())
        assert got == pyref.field_quality([v for _, _, v in rows], entity)


def test_late_messages_match_sql(spark, sf001):
    from tests.frames import duck, rows_of_duck
    got = rows_of_spark(messages.late_messages(spark, sf001))
    want = rows_of_duck(duck(sf001), messages.LATE_MESSAGES_SQL)
    assert len(got) > 0
    assert_same(got, want)


def test_partition_summary_counts(spark, sf001):
    s = messages.topic_partition_summary(spark, sf001).collect()
    total = sum(r.messages for r in s)
    assert total == messages.all_topics(spark, sf001).count()
    assert sum(r.late for r in s) == messages.late_messages(spark, sf001).count()
    assert sum(r.rejected for r in s) == messages.message_rejects(spark, sf001).count()


def test_rejected_batches_match_python(spark, sf001):
    from collections import Counter
    from ratelake.entities import USER
    df, rows = _topic_rows(spark, sf001, USER)
    dec = pyref.decode(rows, USER)
    batches = {}
    for r in dec:
        batches.setdefault(r[0] // 2000, []).append(r[2])
    want = sorted((b, len(u), len(set(u)), sum(1 for n in Counter(u).values() if n > 1))
                  for b, u in batches.items() if len(set(u)) < len(u))
    got = sorted(tuple(r) for r in messages.user_rejected_batches(spark, sf001).collect())
    assert got == want and len(want) > 0


def test_reject_reason_summary(spark, sf001):
    from collections import Counter
    rows = messages.message_rejects(spark, sf001).collect()
    want = Counter((r.topic, r.reason) for r in rows)
    got = {(r.topic, r.reason): r.messages for r in messages.reject_reason_summary(spark, sf001).collect()}
    assert got == dict(want) and len(want) > 0


def test_late_review_arrivals_brute_force(spark, sf001):
    import datetime as dt

    from ratelake.entities import REVIEW
    df, rows = _topic_rows(spark, sf001, REVIEW)
    want = []
    for r in pyref.decode(rows, REVIEW):
        msg_id, ts, date = r[0], r[1].astimezone(dt.timezone.utc), r[6]
        try:
            d = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc) if date else None
        except ValueError:
            d = None
        if d is not None and len(date) == 19 and d < ts - dt.timedelta(days=7):
            want.append((msg_id, r[2], r[4], d, ts, (ts - d) // dt.timedelta(days=1)))
    got = [(r.msg_id, r.review_id, r.business_id, r.review_date.astimezone(dt.timezone.utc),
            r.ts.astimezone(dt.timezone.utc), r.lag_days) for r in messages.late_review_arrivals(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and len(want) > 0


def test_nan_beside_a_long_string(spark):
    """The text is made up for the test."""
    body = '{"friends": "' + "a, \\\\ " * 200_000 + '", "average_stars": NaN, "user_id": "u"}'
    names = spark.createDataFrame([(body,)], "value string").select(nan_fields(F.col("value")).alias("names")).first().names
    assert names == ["average_stars"]
