"""Duplicate listings against a comparison of all pairs."""

import math
import random
from itertools import combinations

import pytest

from ratelake.functions.text import fold_one
from ratelake.operators.near_names import near_names
from ratelake.plans import reports
from tests.test_nearest import metres


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[n + (len(a) >= len(b)):] == b[n + (len(b) >= len(a)):]


def brute(records, reach):
    out = set()
    for a, b in combinations(sorted(records), 2):
        if not a[1] or not b[1] or not within_one_edit(a[1], b[1]):
            continue
        if None in (*a[2:4], *b[2:4]):
            if a[4] and a[4:] == b[4:]:
                out.add((a[0], b[0], a[1] == b[1], None))
        elif metres(a[2:4], b[2:4]) <= reach:
            out.add((a[0], b[0], a[1] == b[1], metres(a[2:4], b[2:4])))
    return out


def test_near_names(spark):
    rng, records = random.Random(5), []
    for i in range(500):
        name = "".join(rng.choice("ab😀") for _ in range(rng.randint(1, 5)))
        lat, lon = rng.choice([(40, -75), (0, 180), (90, 0), (-33, 151)])
        lat, lon = min(lat + rng.uniform(0, .004), 90.0), lon + rng.uniform(-.004, .004)
        placed = rng.random() < .8
        records.append((f"r{i:03d}", name, lat if placed else None, lon if placed or i % 2 else None,
                        rng.choice(["x", "y", "", None]), rng.choice(["s", None])))
    df = spark.createDataFrame(records, "id string, name string, latitude double, longitude double, city string, state string")
    want = brute(records, 200)
    assert sorted(map(str, map(tuple, near_names(df, 200).collect()))) == sorted(map(str, want)) and len(want) > 500


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_duplicate_listings(spark, request, table):
    root, current = request.getfixturevalue(table), {}
    for r in sorted(spark.read.parquet(f"{root}/business_file.parquet").collect(), key=lambda r: r.line_no):
        current[r.business_id] = r
    real = [[None if v is None or math.isnan(v) else v for v in (r.latitude, r.longitude)] for r in current.values()]
    records = [(b, fold_one(r.name), *place, fold_one(r.city), fold_one(r.state)) for (b, r), place in zip(current.items(), real) if b is not None]
    assert {tuple(r) for r in reports.business_duplicate_listings(spark, root).collect()} == brute(records, 200)


def test_forms_are_not_broadcast(spark):
    records = spark.createDataFrame([("a", "cafe", 1.0, 1.0, "x", "s")], "id string, name string, latitude double, longitude double, city string, state string")
    assert "BroadcastExchange" not in near_names(records, 200)._jdf.queryExecution().executedPlan().toString()
