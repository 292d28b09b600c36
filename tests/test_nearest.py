"""Nearest neighbours on the globe against brute force."""

import math
import random
from collections import defaultdict

from ratelake.operators import nearest
from ratelake.operators.nearest import EARTH_METRES, nearest_in_groups
from ratelake.plans import reports


def metres(a, b):
    (p, x), (q, y) = [(math.radians(u), math.radians(v)) for u, v in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(2 * EARTH_METRES * math.asin(math.sqrt(min(h, 1))))


def brute(points, k):
    places, groups = {i: (lat, lon) for i, _, lat, lon in points}, defaultdict(set)
    for i, g, *_ in points:
        groups[g].add(i)
    shared = defaultdict(set)
    for members in groups.values():
        for i in members:
            shared[i] |= members - {i}
    return {(i, n + 1, j, d) for i, others in shared.items()
            for n, (d, j) in enumerate(sorted((metres(places[i], places[j]), j) for j in others)[:k])}


def test_nearest_in_groups(spark):
    rng = random.Random(4)
    places = [(rng.gauss(40, .01), rng.gauss(-75, .01)) for _ in range(150)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(0.0, 0.0)] * 40 + [(10.0, 179.9999), (10.0, -179.9999), (90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (40.0, -75.0), (40.000001, -75.0)]
    points = [(f"p{i:03d}", g, *place) for i, place in enumerate(places) for g in rng.sample("abcdefg", rng.randint(1, 3))]
    points += [("alone", "z", 1.0, 1.0)]
    got = nearest_in_groups(spark, spark.createDataFrame(points, "id string, grp string, latitude double, longitude double"), 5)
    assert {(r.id, r.position, r.neighbour, r.distance_m) for r in got.collect()} == brute(points, 5)


def test_business_competitors(spark, sf001):
    current = {}
    for r in sorted(spark.read.parquet(f"{sf001}/business_file.parquet").collect(), key=lambda r: r.line_no):
        current[r.business_id] = r
    pairs = defaultdict(set)
    for r in reports.business_category_pairs(spark, sf001).collect():
        pairs[r.business_id].add(r.category)
    points = [(b, c, r.latitude, r.longitude) for b, r in current.items() for c in pairs[b] - {""} if r.is_open == 1
              and None not in (r.latitude, r.longitude) and not math.isnan(r.latitude) and not math.isnan(r.longitude)]
    got = reports.business_nearest_competitors(spark, sf001).collect()
    assert {tuple(r) for r in got} == brute(points, 5)


def test_neighbours_in_other_blocks(spark, tmp_path, monkeypatch):
    """Blocks, areas and batches far smaller than groups and crowds; the points are written once only."""
    monkeypatch.setattr(nearest, "run_folder", lambda *_: f"{tmp_path}/run")
    monkeypatch.setattr(nearest, "BLOCK", 7, raising=False)
    monkeypatch.setattr(nearest, "AREA", 3, raising=False)
    rng = random.Random(8)
    places = [(rng.gauss(40, .01), rng.gauss(-75, .01)) for _ in range(150)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(50.0, 8.0)] * 60 + [(50.0, 8.00001), (50.00001, 8.0)]
    points = [(f"p{i * 37 % 1000:03d}", g, *place) for i, place in enumerate(places) for g in rng.sample("abc", rng.randint(1, 2))]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 20)
    try:
        got = nearest_in_groups(spark, spark.createDataFrame(points, "id string, grp string, latitude double, longitude double"), 5).collect()
    finally:
        spark.conf.set(batch, before)
    assert {(r.id, r.position, r.neighbour, r.distance_m) for r in got} == brute(points, 5)
    assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path)).count() == len(points)


def test_no_points_have_no_neighbours(spark):
    none = spark.createDataFrame([], "id string, grp string, latitude double, longitude double")
    assert nearest_in_groups(spark, none, 5).collect() == []
