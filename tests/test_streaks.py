"""Streaks of negative reviews, and ratings whose reviews move between businesses."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np

from ratelake.entities import REVIEW
from ratelake.operators.streaks import extend_runs
from ratelake.plans import messages, streams
from ratelake.session import run_folder
from ratelake.streaming.views import ViewLayout, live_rating, negative_streaks
from tests import pyref
from tests.test_ingest import _split_topic
from tests.test_restarts import T0, _topic


def brute_streaks(decoded, known):
    """From rows (msg_id, ts, review_id, user_id, business_id, stars, ...)."""
    first, per = {}, defaultdict(list)
    for r in sorted(decoded, key=lambda r: r[0]):
        if r[2] not in known:
            first.setdefault(r[2], r)
    for r in first.values():
        if r[4] is not None and r[5] is not None and 1 <= r[5] <= 5:
            per[r[4]].append((r[0], r[5] <= 2))
    out = set()
    for business, reviews in per.items():
        for bad, run in groupby(sorted(reviews), key=lambda r: r[1]):
            ids = [i for i, _ in run]
            if bad and len(ids) >= 3:
                out.add((business, ids[0], ids[2], ids[-1], len(ids), ids[-1] != max(reviews)[0]))
    return out


def test_streaks_of_the_topic(spark, sf001):
    rows = [(r.msg_id, r.ts, r.value) for r in messages.topic_messages(spark, sf001, REVIEW).collect()]
    known = {r.review_id for r in spark.read.parquet(f"{sf001}/review_file.parquet").select("review_id").collect()}
    want = brute_streaks(pyref.decode(rows, REVIEW), known)
    assert {tuple(r) for r in streams.negative_review_streaks(spark, sf001).collect()} == want and want
    ids = spark.createDataFrame([(i,) for i in known], "review_id string")
    layout, source = ViewLayout(run_folder(spark, "test_streaks")), _split_topic(spark, sf001, REVIEW)
    for _ in range(2):
        assert {tuple(r) for r in negative_streaks(spark, source, ids, layout).collect()} == want
    alerts = [tuple(r) for r in spark.read.parquet(layout.alerts).drop("_batch_id").collect()]
    assert sorted(alerts) == sorted(w[:3] for w in want)


def test_runs_do_not_depend_on_where_batches_end():
    rng = random.Random(2)
    for _ in range(200):
        bad = np.array([rng.random() < .7 for _ in range(rng.randint(1, 30))])
        ids, cut = np.arange(len(bad)) * 3, rng.randint(1, len(bad))
        ended, run = extend_runs(None, ids[:cut], bad[:cut])
        if cut < len(bad):
            more, run = extend_runs(run, ids[cut:], bad[cut:])
            ended += more
        assert (ended, run) == extend_runs(None, ids, bad)


def test_reviews_that_move_between_businesses(spark):
    """Invented messages: reviews change business and stars at random, some have none."""
    rng, rows = random.Random(3), []
    for i in range(120):
        business, stars = rng.choice(['"a"', '"b"', '"c"', "null"]), rng.choice([1, 2, 5, "null"])
        rows.append((i, 0, T0, f'{{"review_id":"r{rng.randint(0, 12)}","business_id":{business},"stars":{stars}}}'))
    current = {r[2]: r for r in pyref.decode([(i, t, v) for i, _, t, v in rows], REVIEW)}
    want = {}
    for b in {r[4] for r in current.values()} - {None}:
        mine = [r for r in current.values() if r[4] == b]
        stars = [r[5] for r in mine if r[5] is not None]
        want[b] = (len(mine), sum(stars) / len(stars) if stars else None, max(r[0] for r in mine))
    source = _topic(spark, [rows[i:i + 30] for i in range(0, 120, 30)])
    got = live_rating(spark, source, ViewLayout(run_folder(spark, "test_moves"))).collect()
    assert {r.business_id: tuple(r)[1:] for r in got} == want
