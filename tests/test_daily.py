import json
import math
import re
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ratelake.functions.scalars import STATE_NAMES
from ratelake.functions.text import fold_one
from ratelake.plans import daily, ingest, reports
from ratelake.plans.curate import BUSINESS_STORE_COLUMNS
from ratelake.sources.files import read_table

VALUES = [c for c in BUSINESS_STORE_COLUMNS if c != "business_id"]
DEC = {"latitude": (13, 10), "longitude": (13, 10), "stars": (2, 1)}


def to_dec(text, p, s):
    if text is None:
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    return q if len(q.as_tuple().digits) - (-q.as_tuple().exponent) <= p - s else None


def untag(item):
    obj = json.loads(item)
    out = {}
    for c in BUSINESS_STORE_COLUMNS:
        t = obj.get(c) or {}
        raw = t.get("N", t.get("S"))
        if c in DEC:
            out[c] = to_dec(raw, *DEC[c])
        elif c in ("review_count", "is_open"):
            out[c] = int(re.match(r"^[+-]?\d+", raw).group()) if raw is not None and re.fullmatch(r"[+-]?\d+(\.0*)?", raw) else None
        else:
            out[c] = raw
    return out


@pytest.fixture(scope="module")
def snaps(spark, sf001):
    rows = read_table(spark, sf001, "business_snapshots").collect()
    by = defaultdict(dict)
    for r in rows:
        u = untag(r.item)
        by[r.snapshot_id][u["business_id"]] = u
    return dict(sorted(by.items()))


def _as_dict(r):
    return {c: getattr(r, c) for c in BUSINESS_STORE_COLUMNS}


def test_snapshot_import(spark, sf001, snaps):
    got = defaultdict(dict)
    for r in daily.business_snapshot_import(spark, sf001).collect():
        got[r.snapshot_id][r.business_id] = _as_dict(r)
    assert dict(got) == snaps


def test_snapshot_changes_law(spark, sf001, snaps):
    ch = daily.business_snapshot_changes(spark, sf001).collect()
    ids = list(snaps)
    assert {r.snapshot_id for r in ch} <= set(ids[1:])
    for prev, cur in zip(ids, ids[1:]):
        state = {k: dict(v) for k, v in snaps[prev].items()}
        rows = [r for r in ch if r.snapshot_id == cur]
        assert all(r.prev_snapshot_id == prev for r in rows)
        for r in rows:
            if r.op == "delete":
                assert r.after is None and r.changed == []
                del state[r.business_id]
            else:
                state[r.business_id] = {"business_id": r.business_id, **r.after.asDict()}
            if r.op == "update":
                old, new = snaps[prev][r.business_id], snaps[cur][r.business_id]
                assert r.changed == sorted(c for c in VALUES if old[c] != new[c]) and r.changed
        assert state == snaps[cur]
        unchanged = [k for k in snaps[cur] if k in snaps[prev] and snaps[cur][k] == snaps[prev][k]]
        assert not {r.business_id for r in rows} & set(unchanged)


def test_dim_merge_equals_last_snapshot(spark, sf001, snaps):
    ids = list(snaps)
    last_touch = {}
    for i, sid in enumerate(ids):
        for k, v in snaps[sid].items():
            if i == 0 or k not in snaps[ids[i - 1]] or snaps[ids[i - 1]][k] != v:
                last_touch[k] = sid
    got = {r.business_id: r for r in daily.dim_business_merge(spark, sf001).collect()}
    assert {k: _as_dict(r) for k, r in got.items()} == snaps[ids[-1]]
    assert {k: r.last_snapshot for k, r in got.items()} == {k: last_touch[k] for k in snaps[ids[-1]]}


def test_history(spark, sf001, snaps):
    ids = list(snaps)
    want = []
    keys = {k for s in snaps.values() for k in s}
    for k in keys:
        run = None
        for i, sid in enumerate(ids):
            v = snaps[sid].get(k)
            if run and (v is None or v != run[0]):
                want.append((k, run[1], sid))
                run = None
            if v is not None and run is None:
                run = (v, sid)
        if run:
            want.append((k, run[1], None))
    got = daily.business_history(spark, sf001).collect()
    assert sorted((r.business_id, r.valid_from, r.valid_to) for r in got) == sorted(want)
    assert all(r.is_current == (r.valid_to is None) for r in got)
    for r in got:
        assert _as_dict(r) == snaps[r.valid_from][r.business_id]


def test_warehouse_load_twice(spark, sf001, snaps):
    a = sorted(tuple(r) for r in daily.business_warehouse_load(spark, sf001).collect())
    b = sorted(tuple(r) for r in daily.business_warehouse_load(spark, sf001).collect())
    assert a == b and len(a) == len(snaps[daily.LATEST_BUSINESS_SNAPSHOT])
    names = {r[0]: r for r in a}
    for k, v in snaps[daily.LATEST_BUSINESS_SNAPSHOT].items():
        want = v["name"].strip(" \t\n\r\x0b\x0c") or None if v["name"] is not None else None
        assert names[k][1] == want


def test_daily_refresh_idempotent(spark, sf001):
    base = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    first = sorted(tuple(r) for r in daily.refresh_into(spark, sf001, base, daily.AS_OF).collect())
    tables = {t: sorted(tuple(r) for r in spark.read.parquet(f"{base}/warehouse/{t}").collect())
              for t in ("dim_business", "fact_review", "dim_user")}
    second = sorted(tuple(r) for r in daily.refresh_into(spark, sf001, base, daily.AS_OF).collect())
    assert first == second and [r[0] for r in first] == ["business", "review", "user"]
    for t, rows in tables.items():
        assert sorted(tuple(r) for r in spark.read.parquet(f"{base}/warehouse/{t}").collect()) == rows
    assert all(r[1] == "2026-11-08-00-00-00" for r in first)


def test_snapshot_export_round_trip(spark, sf001):
    exported = daily.business_snapshot_export(spark, sf001)
    store = ingest.business_stream_ingest(spark, sf001)
    assert sorted(tuple(r)[1:] for r in exported.collect()) == sorted(tuple(r) for r in store.collect())
    assert {r.snapshot_id for r in exported.select("snapshot_id").distinct().collect()} == {"2026-11-08-00-00-00"}


def test_review_state_changes_law(spark, sf001):
    from ratelake.entities import REVIEW
    from ratelake.plans import messages
    old = {r.review_id: r.asDict() for r in ingest.review_file_backfill(spark, sf001).collect()}
    ch = daily.review_state_changes(spark, sf001).collect()
    state = {k: dict(v) for k, v in old.items()}
    for r in ch:
        assert r.op in ("insert", "update")
        state[r.review_id] = {"review_id": r.review_id, **r.after.asDict()}
    latest = {}
    for r in sorted(messages.review_topic_decode(spark, sf001).collect(), key=lambda r: r.msg_id):
        latest[r.review_id] = {n: getattr(r, n) for n in REVIEW.field_names}
    new = {**old, **latest}
    assert state == new


def test_business_backfill_decimals(spark, sf001):
    lines = sorted(read_table(spark, sf001, "business_file").collect(), key=lambda r: r.line_no)
    want = {}
    for r in lines:
        if r.latitude is None or math.isnan(r.latitude) or r.categories is None:
            continue
        st = STATE_NAMES.get(r.state, r.state) if r.state is not None else None

        def d(x, p, s):
            return None if x is None or math.isnan(x) else to_dec(repr(x), p, s)
        want[r.business_id] = (r.business_id, r.name, r.city, st, d(r.latitude, 13, 10), d(r.longitude, 13, 10),
                               d(r.stars, 2, 1), r.review_count, r.is_open, r.categories.split(", ")[0])
    got = {r.business_id: tuple(r) for r in ingest.business_file_backfill(spark, sf001).collect()}
    assert got == want


def test_spelling_variants(spark, sf001):
    lines = sorted(read_table(spark, sf001, "business_file").collect(), key=lambda r: r.line_no)
    cur = {}
    for r in lines:
        cur[r.business_id] = r
    per_text = defaultdict(set)
    for r in cur.values():
        if r.categories is None:
            continue
        for c in r.categories.split(", "):
            if c:
                per_text[c].add(r.business_id)
    groups = defaultdict(set)
    for c in per_text:
        groups[fold_one(c)].add(c)
    want = sorted((f, c, len(per_text[c])) for f, cs in groups.items() if len(cs) >= 2 for c in cs)
    got = sorted(tuple(r) for r in reports.category_spelling_variants(spark, sf001).collect())
    assert got == want and len(want) > 0
    assert fold_one("Cafés") == fold_one(" cafés ") == "cafes"


@pytest.mark.parametrize("entity_name,job", [("review", "review_daily_changes"), ("user", "user_daily_changes")])
def test_daily_changes_brute_force(spark, sf001, entity_name, job):
    import datetime as dt

    from ratelake.entities import ENTITIES
    from ratelake.plans import messages
    from tests import pyref
    entity = ENTITIES[entity_name]
    rows = [(r.msg_id, r.ts, r.value) for r in messages.topic_messages(spark, sf001, entity).collect()]
    dec = pyref.decode(rows, entity)
    names = entity.field_names[1:]

    def utc_day(ts):
        return ts.astimezone(dt.timezone.utc).date()
    days = sorted({utc_day(r[1]) for r in dec})
    want, prev = [], {}
    for day in days:
        state = {}
        for r in sorted((r for r in dec if utc_day(r[1]) <= day), key=lambda r: r[0]):
            state[r[2]] = tuple(r[3:])
        for key, v in state.items():
            old = prev.get(key)
            if old is None:
                want.append((day, key, "insert", (), None, v))
            elif old != v:
                changed = tuple(sorted(f for f, a, b in zip(names, old, v) if a != b))
                want.append((day, key, "update", changed, old, v))
        prev = state
    out = getattr(daily, job)(spark, sf001)
    got = [(r.day, r[1], r.op, tuple(r.changed), tuple(r.before) if r.before else None, tuple(r.after))
           for r in out.collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 0
    assert list(out.schema["after"].dataType.names) == names


def test_snapshots_are_immutable(spark):
    from ratelake.sources.snapshots import read_tagged, snapshot_export
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])
    root = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    first = spark.createDataFrame([("a", 1), ("b", None)], schema)
    later = spark.createDataFrame([("a", 2)], schema)
    p1 = snapshot_export(spark, first, root, "2026-11-08-00-00-00")
    assert snapshot_export(spark, later, root, "2026-11-08-00-00-00") == p1
    snapshot_export(spark, later, root, "2026-11-09-00-00-00")
    assert sorted(tuple(r) for r in read_tagged(spark, p1, schema).collect()) == [("a", 1), ("b", None)]
    items = sorted(r.value for r in spark.read.text(p1).collect())
    assert items == ['{"k":{"S":"a"},"n":{"N":"1"}}', '{"k":{"S":"b"},"n":{"NULL":true}}']
