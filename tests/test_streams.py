import datetime as dt
from collections import defaultdict

import pytest

from ratelake.entities import REVIEW
from ratelake.plans import messages, streams
from tests import pyref
from tests.frames import assert_same, duck, rows_of_duck, rows_of_spark

UTC = dt.timezone.utc


def _utc(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module")
def review_rows(spark, sf001):
    df = messages.topic_messages(spark, sf001, REVIEW)
    return [(r.msg_id, _utc(r.ts), r.value) for r in df.collect()]


@pytest.fixture(scope="module")
def decoded(review_rows):
    return pyref.decode(review_rows, REVIEW)


def _late_ids(rows):
    out, best = set(), None
    for msg_id, ts, _ in sorted(rows):
        if best is not None and ts < best - dt.timedelta(hours=1):
            out.add(msg_id)
        best = ts if best is None else max(best, ts)
    return out


def test_hourly_arrivals(spark, sf001, review_rows):
    late = _late_ids(review_rows)
    want = defaultdict(lambda: [0, 0, 0])
    for msg_id, ts, v in review_rows:
        h = ts.replace(minute=0, second=0, microsecond=0)
        want[h][0] += 1
        want[h][1] += pyref.reason(v, REVIEW.key) is None
        want[h][2] += msg_id in late
    got = {_utc(r.window_start): [r.messages, r.usable, r.late] for r in streams.review_hourly_arrivals(spark, sf001).collect()}
    assert got == dict(want)


def test_resend_dedup(spark, sf001, review_rows):
    first = {}
    for msg_id, ts, v in sorted(review_rows):
        if v is None:
            continue
        if v not in first:
            first[v] = [msg_id, ts, 0]
        first[v][2] += 1
    got = {r.value: [r.msg_id, _utc(r.ts), r.copies] for r in streams.review_resend_dedup(spark, sf001).collect()}
    assert got == first


def test_sessions(spark, sf001, decoded):
    per_user = defaultdict(list)
    for r in decoded:
        if r[3] is not None:
            per_user[r[3]].append((r[1], r[0], r[2]))
    want = []
    gap = dt.timedelta(minutes=30)
    for u, ms in per_user.items():
        ms.sort()
        cur = None
        for ts, _, rid in ms:
            if cur is None or ts > cur["last"] + gap:
                if cur:
                    want.append((u, cur["start"], cur["last"] + gap, cur["n"], len(cur["r"])))
                cur = {"start": ts, "last": ts, "n": 0, "r": set()}
            cur["last"] = ts
            cur["n"] += 1
            cur["r"].add(rid)
        want.append((u, cur["start"], cur["last"] + gap, cur["n"], len(cur["r"])))
    got = sorted((r.user_id, _utc(r.session_start), _utc(r.session_end), r.messages, r.reviews)
                 for r in streams.user_review_sessions(spark, sf001).collect())
    assert got == sorted(want)


def test_velocity(spark, sf001, decoded):
    want = defaultdict(int)
    for r in decoded:
        if r[4] is None:
            continue
        h = r[1].replace(minute=0, second=0, microsecond=0)
        for k in range(24):
            want[(r[4], h - dt.timedelta(hours=k))] += 1
    got = {(r.business_id, _utc(r.window_start)): r.messages for r in streams.business_review_velocity(spark, sf001).collect()}
    assert got == dict(want)


def test_daily_active_reviewers(spark, sf001, decoded):
    users, msgs = defaultdict(set), defaultdict(int)
    for r in decoded:
        if r[3] is not None:
            users[r[1].date()].add(r[3])
            msgs[r[1].date()] += 1
    got = {r.day: (r.messages, r.reviewers) for r in streams.approx_daily_active_reviewers(spark, sf001).collect()}
    assert set(got) == set(users)
    for day, (m, est) in got.items():
        assert m == msgs[day]
        assert abs(est - len(users[day])) <= 0.05 * len(users[day])


def test_live_rating(spark, sf001, decoded):
    latest = {}
    for r in sorted(decoded):
        latest[r[2]] = r
    per = defaultdict(list)
    for r in latest.values():
        per[r[4]].append(r)
    want = {}
    for b, rs in per.items():
        stars = [r[5] for r in rs if r[5] is not None]
        want[b] = (len(rs), sum(stars) / len(stars) if stars else None, max(r[0] for r in rs))
    got = {r.business_id: (r.reviews, r.avg_stars, r.last_msg_id) for r in streams.business_live_rating(spark, sf001).collect()}
    assert set(got) == set(want)
    for b in want:
        assert got[b][0] == want[b][0] and got[b][2] == want[b][2]
        assert (got[b][1] is None and want[b][1] is None) or abs(got[b][1] - want[b][1]) < 1e-9


def test_late_messages_stream_matches_sql(spark, sf001):
    got = rows_of_spark(streams.late_messages(spark, sf001))
    assert_same(got, rows_of_duck(duck(sf001), messages.LATE_MESSAGES_SQL))


def test_enrichment(spark, sf001, decoded):
    from ratelake.functions.scalars import STATE_NAMES
    from ratelake.sources.files import read_table
    b = {}
    for r in sorted(read_table(spark, sf001, "business_file").collect(), key=lambda r: r.line_no):
        b[r.business_id] = r
    def clean(x):
        if x is None:
            return None
        x = x.strip(" \t\n\r\x0b\x0c")
        return x or None
    def state(x):
        if x is None:
            return None
        x = x.strip(" \t\n\r\x0b\x0c")
        return STATE_NAMES.get(x, x)
    want = sorted((r[0], r[2], r[4], r[5], clean(b[r[4]].city) if r[4] in b else None,
                   state(b[r[4]].state) if r[4] in b else None) for r in decoded)
    got = sorted(tuple(r) for r in streams.review_stream_enrichment(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("view,whole", [
    ("live_rating", "business_live_rating"), ("review_sessions", "user_review_sessions"),
    ("hourly_arrivals", "review_hourly_arrivals"), ("resend_dedup", "review_resend_dedup"),
    ("review_velocity", "business_review_velocity"), ("daily_active_reviewers", "approx_daily_active_reviewers"),
])
def test_views_do_not_depend_on_batches(spark, sf001, view, whole):
    import tempfile

    from ratelake.streaming import views
    from ratelake.streaming.views import ViewLayout
    from tests.test_ingest import _split_topic
    source = _split_topic(spark, sf001, REVIEW)
    layout = ViewLayout(tempfile.mkdtemp(prefix="view-", dir="/tmp"))
    got = rows_of_spark(getattr(views, view)(spark, source, layout))
    want = rows_of_spark(getattr(streams, whole)(spark, sf001))
    assert_same(got, want)
    # Running again over the same checkpoint adds nothing.
    assert_same(rows_of_spark(getattr(views, view)(spark, source, layout)), want)


def test_late_stream_across_batches(spark, sf001):
    import tempfile

    from ratelake.streaming import views
    from ratelake.streaming.views import ViewLayout
    from tests.test_ingest import _split_topic
    source = _split_topic(spark, sf001, REVIEW)
    got = sorted(r.msg_id for r in views.late_stream(spark, source, ViewLayout(tempfile.mkdtemp(dir="/tmp"))).collect())
    want = sorted(r.msg_id for r in streams.late_messages(spark, sf001).where("topic = 'reviews'").collect())
    assert got == want and len(want) > 0
