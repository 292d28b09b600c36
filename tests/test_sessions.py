"""Sessions of messages that arrive at the same time."""

import datetime as dt

from ratelake.operators.sessions import sessionize

START = dt.datetime(2026, 11, 1)


def test_equal_times_share_a_session(spark):
    minutes = [0, 0, 0, 20, 20, 51, 51, 51, 80, 111, 111]
    rows = [(key, START + dt.timedelta(minutes=m), n) for key in ("a", "b") for n, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "user string, ts timestamp, msg_id long").repartition(5, "msg_id")
    starts, last = {}, None
    for m in sorted(set(minutes)):
        starts[m] = m if last is None or m - last > 30 else starts[last]
        last = m
    got = sessionize(df, "user", "ts", "30 minutes").collect()
    assert sorted((r.user, r.msg_id, r.session_start) for r in got) == [
        (key, n, START + dt.timedelta(minutes=starts[m])) for key in ("a", "b") for n, m in enumerate(minutes)]
