import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ratelake.plans import approx
from ratelake.plans.curate import current_lines
from tests.frames import duck


def test_business_reviewers_within_tolerance(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(approx.EXACT_BUSINESS_REVIEWERS_SQL).fetchall()}
    got = {r.business_id: (r.reviews, r.reviewers) for r in approx.approx_business_reviewers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for b, (n, est) in got.items():
        assert n == exact[b][0]
        assert abs(est - exact[b][1]) <= 0.05 * exact[b][1]


def test_heavy_businesses_bounds(spark, sf001):
    rows = duck(sf001).execute(approx.EXACT_BUSINESS_SHARES_SQL).fetchall()
    n = sum(r[1] for r in rows)
    got = {r.business_id: r for r in approx.approx_heavy_businesses(spark, sf001).collect()}
    exact = {r[0]: r for r in rows}
    for b, _, share in rows:
        if share >= 0.01:
            assert b in got
        if share < 0.005:
            assert b not in got
    for b, r in got.items():
        assert abs(r.reviews - exact[b][1]) <= 0.001 * n
        assert abs(r.share - r.reviews / n) < 1e-12


def test_vote_quantiles_positions(spark, sf001):
    from ratelake.plans.approx import _reviews_with_state
    vals = defaultdict(list)
    for r in _reviews_with_state(spark, sf001).where(F.col("useful").isNotNull()).select("state", "useful").collect():
        vals[r.state].append(r.useful)
    got = {r.state: r for r in approx.approx_state_vote_quantiles(spark, sf001).collect()}
    assert set(got) == set(vals)
    for s, v in vals.items():
        v.sort()
        n = len(v)
        assert got[s].reviews == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = getattr(got[s], name)
            positions = [i + 1 for i, y in enumerate(v) if y == x]
            assert positions, (s, name, x)
            best = min(abs(p - q * n) for p in range(1, n + 1))
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, best) + 1e-9


def test_sample_bounds(spark, sf001):
    from ratelake.plans.approx import _reviews_with_state
    per_state = defaultdict(int)
    for r in _reviews_with_state(spark, sf001).groupBy("state").count().collect():
        per_state[r.state] = r["count"]
    sample = approx.review_stratified_sample(spark, sf001)
    drawn = defaultdict(int)
    for r in sample.groupBy("state").count().collect():
        drawn[r.state] = r["count"]
    for s, n in per_state.items():
        assert abs(drawn[s] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.count() == sample.select("review_id").distinct().count()
    assert sorted(sample.collect()) == sorted(approx.review_stratified_sample(spark, sf001).collect())
