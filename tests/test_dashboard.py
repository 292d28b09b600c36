"""Dashboard summaries against brute force and reference SQL."""

from collections import defaultdict

from ratelake.functions.scalars import STATE_NAMES
from ratelake.plans import dashboard, daily
from ratelake.plans.curate import BUSINESS_STORE_SCHEMA, REVIEW_STORE_SCHEMA
from ratelake.session import run_folder
from ratelake.sources.files import read_table
from tests.frames import assert_same, duck, rows_of_duck, rows_of_spark


def clean(text):
    return (text or "").strip() or None


def test_dashboard_summary(spark, sf001):
    items = {name: daily.stored_items(read_table(spark, sf001, f"{name}_snapshots"), schema, f"{name}_id").collect()
             for name, schema in (("business", BUSINESS_STORE_SCHEMA), ("review", REVIEW_STORE_SCHEMA))}
    places, groups = {}, defaultdict(list)
    for b in items["business"]:
        state = clean(b.state)
        places[b.snapshot_id, b.business_id] = (STATE_NAMES.get(state, state), clean(b.city), clean(b.category))
    for r in items["review"]:
        state, city, category = places.get((r.snapshot_id, r.business_id), (None, None, None))
        for group in (("all", None, None, None), ("state", state, None, None), ("city", state, city, None), ("category", None, None, category)):
            groups[(r.snapshot_id, *group)].append(r)
    days = sorted({r.snapshot_id for r in items["review"]})

    def mean(rows):
        stars = [r.stars for r in rows if r.stars is not None]
        return sum(stars) / len(stars) if stars else None

    got = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard.dashboard_daily_refresh(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        k = days.index(key[0])
        before = groups.get((days[k - 1], *key[1:])) if k else None
        a, b = mean(rows), mean(before or [])
        want = (len(rows), len({r.business_id for r in rows} - {None}), len({r.user_id for r in rows} - {None}), a,
                sum(r.stars in (4, 5) for r in rows), sum(r.stars in (1, 2) for r in rows),
                len(rows) - len(before) if before else None, None if a is None or b is None else a - b)
        assert all(x == y or abs(x - y) < 1e-9 for x, y in zip(got[key], want)), (key, got[key], want)


def test_refresh_replaces_one_day(spark):
    path, schema = f"{run_folder(spark, 'test_dashboard')}/summary", "reviews bigint, snapshot_id string"
    dashboard.refresh_dashboard(spark.createDataFrame([(1, "a"), (2, "b")], schema), path)
    dashboard.refresh_dashboard(spark.createDataFrame([(3, "b")], schema), path)
    assert sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect()) == [(1, "a"), (3, "b")]


def test_reviewer_retention(spark, sf001):
    rows = rows_of_spark(dashboard.reviewer_retention(spark, sf001))
    assert_same(rows, rows_of_duck(duck(sf001), dashboard.REVIEWER_RETENTION_SQL))
    assert all(r[-1] == 1 for r in rows if r[2] == 0)
