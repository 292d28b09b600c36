"""Erasing deleted users, against a brute-force search."""

import json
import re

from ratelake.entities import REVIEW, USER
from ratelake.operators.decode import decode_messages
from ratelake.plans.erasure import ROW_IDS, deleted_users, erase_users, naming_texts
from ratelake.session import run_folder
from ratelake.sources.files import read_table
from tests import pyref


def _brute(tables, deleted):
    out = set()
    for name, rows in tables.items():
        for r in rows:
            row_id, friends = r[ROW_IDS[name]], None
            if name.endswith("_snapshots"):
                tag = json.loads(r.item).get("user_id", {})
                user = tag.get("N", tag.get("S"))
            elif name.endswith("_file"):
                user, friends = r.user_id, r.friends if name == "user_file" else None
            elif pyref.reason(r.value, (USER if name == "user_topic" else REVIEW).key) is None:
                body = json.loads(r.value)
                user = pyref.typed(body.get("user_id"), "string")
                friends = pyref.typed(body.get("friends"), "string") if name == "user_topic" else None
            else:
                user = next((u for u in deleted if u in (r.value or "")), None)
            pieces = [re.sub(r"^\s+|\s+$", "", p) for p in friends.split(",")] if friends is not None else []
            if user in deleted:
                out.add((name, row_id, "delete", None))
            elif deleted & set(pieces):
                out.add((name, row_id, "rewrite", ", ".join(p for p in pieces if p not in deleted)))
    return out


def test_erasure_of_all_tables(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in ROW_IDS}
    rows = {name: t.collect() for name, t in tables.items()}
    held = {}
    for r in rows["user_snapshots"]:
        held.setdefault(r.snapshot_id, set()).add(json.loads(r.item)["user_id"].get("S"))
    deleted = set().union(*held.values()) - held[max(held)] - {None, ""}
    target = run_folder(spark, "test_erasure")
    got = erase_users(spark, tables, deleted_users(tables["user_snapshots"]), target)
    want = _brute(rows, deleted)
    assert {tuple(r) for r in got.collect()} == want and {w[2] for w in want} == {"delete", "rewrite"}
    # The copies differ from the tables in the named rows alone, and there only in the friends.
    new = {w[1]: w[3] for w in want if w[0] == "user_topic" and w[2] == "rewrite"}
    gone = {w[1] for w in want if w[0] == "user_topic" and w[2] == "delete"}
    before = {r.msg_id: r.asDict() for r in decode_messages(tables["user_topic"], USER).collect()}
    after = {r.msg_id: r.asDict() for r in decode_messages(spark.read.parquet(f"{target}/user_topic.parquet"), USER).collect()}
    assert after == {i: r | ({"friends": new[i]} if i in new else {}) for i, r in before.items() if i not in gone}
    for name in ROW_IDS:
        left = {r[ROW_IDS[name]] for r in spark.read.parquet(f"{target}/{name}.parquet").collect()}
        assert left == {r[ROW_IDS[name]] for r in rows[name]} - {w[1] for w in want if w[0] == name and w[2] == "delete"}


def test_ids_anywhere_in_long_texts(spark):
    """Invented ids and broken bodies: ids cross the borders of the blocks that are searched."""
    ids = ["abc", "defgh", "h"]
    texts = [(i, "x" * n + word + "y" * 1500) for i, (n, word) in enumerate((n, w) for n in (0, 997, 998, 999, 1000, 2500) for w in (*ids, "ab", "defg"))]
    texts += [(100, None), (101, ""), (102, "h"), (103, "ab")]
    found = naming_texts(spark.createDataFrame(texts, "row_id bigint, value string"), spark.createDataFrame([(i,) for i in ids], "user_id string"))
    assert sorted(r.row_id for r in found.collect()) == [i for i, t in texts if t and any(x in t for x in ids)]
    assert naming_texts(spark.createDataFrame(texts, "row_id bigint, value string"), spark.createDataFrame([], "user_id string")).count() == 0
