"""Changes between stored snapshots, reviews as of their first snapshot, and paced replays."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratelake.entities import BUSINESS, USER
from ratelake.plans import daily, publish
from ratelake.sources.files import read_table

TEXT = {"review_id", "user_id", "business_id", "date", "name", "city", "state"}
DECIMALS = {"average_stars": "0.01", "business_stars": "0.1"}


def value(item, name, kind=None):
    tag = item.get(name) or {}
    raw = tag.get("N", tag.get("S"))
    if raw is None or name in TEXT:
        return raw
    if (kind or name) in DECIMALS:
        number = Decimal(raw)
        return number.quantize(Decimal(DECIMALS[kind or name]), ROUND_HALF_UP) if number.is_finite() else None
    return int(raw.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0*)?", raw) else None


def states(spark, root, table, key):
    out = defaultdict(dict)
    for row in sorted(read_table(spark, root, table).collect(), key=lambda r: r.item_id):
        item = json.loads(row.item)
        if value(item, key) is not None:
            out[row.snapshot_id][value(item, key)] = item
    return dict(sorted(out.items()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job, table, key, schema", [
    (daily.review_snapshot_changes, "review_snapshots", "review_id", daily.REVIEW_STORE_SCHEMA),
    (daily.user_snapshot_changes, "user_snapshots", "user_id", daily.USER_STORE_SCHEMA)])
def test_changes_between_snapshots(spark, root, job, table, key, schema):
    names = [c for c in schema.fieldNames() if c != key]
    typed = {s: {k: {c: value(i, c) for c in names} for k, i in rows.items()} for s, rows in states(spark, root, table, key).items()}
    want = {}
    for before, after in zip(typed, list(typed)[1:]):
        for k in typed[before].keys() | typed[after].keys():
            old, new = typed[before].get(k), typed[after].get(k)
            if old != new:
                op = "insert" if old is None else "delete" if new is None else "update"
                want[after, k] = (before, op, sorted(c for c in names if op == "update" and old[c] != new[c]), old, new)
    rows = job(spark, root).collect()
    got = {(r.snapshot_id, r[key]): (r.prev_snapshot_id, r.op, r.changed, r.before and r.before.asDict(), r.after and r.after.asDict())
           for r in rows}
    assert len(got) == len(rows) and got == want


def test_reviews_as_of_their_first_snapshot(spark, root):
    reviews, businesses, users = (states(spark, root, f"{e}_snapshots", f"{e}_id") for e in ("review", "business", "user"))
    want = {}
    for snap, rows in reviews.items():
        for k, r in rows.items():
            b = businesses.get(snap, {}).get(value(r, "business_id"), {})
            u = users.get(snap, {}).get(value(r, "user_id"), {})
            want.setdefault(k, (k, snap, value(r, "user_id"), value(r, "business_id"), value(r, "stars"), value(b, "name"), value(b, "city"),
                                value(b, "state"), value(b, "stars", "business_stars"), value(b, "is_open"), value(u, "review_count"),
                                value(u, "fans"), value(u, "average_stars")))
    assert sorted(map(tuple, daily.review_point_in_time(spark, root).collect()), key=lambda r: r[0]) == [want[k] for k in sorted(want)]


def test_business_and_user_lines_replayed_in_order(spark, root):
    rows = publish.business_user_paced_replay(spark, root, limit=100).collect()
    for entity in (BUSINESS, USER):
        sent = sorted((r for r in rows if r.topic == entity.topic), key=lambda r: r.line_no)
        lines = sorted(read_table(spark, root, entity.source_table).collect(), key=lambda r: r.line_no)
        assert [r.line_no for r in sent] == [r.line_no for r in lines]
        assert max(Counter(r.trigger for r in sent).values()) <= 100
        assert [r.trigger for r in sent] == sorted(r.trigger for r in sent)
        for line, message in zip(lines, sent):
            fields = {n: getattr(line, n) for n in entity.field_names}
            assert json.loads(message.value) == {n: None if isinstance(v, float) and math.isnan(v) else v for n, v in fields.items()}
