"""Edge cases of the row and column operators, on small rows built here."""

import os
import tempfile
from decimal import Decimal


from ratelake.functions import count_delimited, map_state, to_decimal
from ratelake.operators.dedup import dedup_by_key, duplicate_gate
from ratelake.operators.transforms import explode_delimited, filter_not_null, project_columns


def test_filter_not_null_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), 1.0), (3, 1.0, None), (4, 1.0, 2.0)],
                               "id int, lat double, lon double")
    assert sorted(r.id for r in filter_not_null(df, ["lat"]).collect()) == [3, 4]


def test_explode_delimited_pieces(spark):
    df = spark.createDataFrame([(1, "A, B"), (2, "A,B"), (3, ""), (4, None), (5, "A, B, ")], "id int, c string")
    got = sorted((r.id, r.pos, r.x) for r in explode_delimited(df, "c", ", ", "x", pos="pos").collect())
    assert got == [(1, 0, "A"), (1, 1, "B"), (2, 0, "A,B"), (3, 0, ""), (5, 0, "A"), (5, 1, "B"), (5, 2, "")]


def test_project_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = project_columns(df, keep=["a", "b", "c"], drop=["c"], rename={"a": "x"})
    assert out.columns == ["x", "b"]


def test_to_decimal(spark):
    df = spark.createDataFrame([(4.5,), (float("nan"),), (1e9,), (1.005,), (None,)], "x double")
    got = [r.d for r in df.select(to_decimal("x", 3, 2).alias("d")).collect()]
    assert got == [Decimal("4.50"), None, None, Decimal("1.01"), None]


def test_map_state(spark):
    df = spark.createDataFrame([("PA",), ("AB",), ("XMS",), ("ZZ",), ("pa",), (None,)], "s string")
    got = [r.m for r in df.select(map_state("s").alias("m")).collect()]
    assert got == ["Pennsylvania", "Alberta", "XMS", "ZZ", "pa", None]
    assert [r.m for r in df.select(map_state("s", {}).alias("m")).collect()] == ["PA", "AB", "XMS", "ZZ", "pa", None]


def test_count_delimited(spark):
    df = spark.createDataFrame([("a, b",), ("a,b,",), ("None",), ("",), (None,)], "f string")
    assert [r.n for r in df.select(count_delimited("f", ",").alias("n")).collect()] == [2, 3, 1, 1, None]


def test_dedup_keeps_latest(spark):
    df = spark.createDataFrame([("u1", 1, "old"), ("u1", 2, "new"), ("u2", 1, "x")], "k string, seq int, v string")
    assert sorted((r.k, r.v) for r in dedup_by_key(df, "k", "seq").collect()) == [("u1", "new"), ("u2", "x")]
    assert dedup_by_key(df, "k").count() == 2


def test_duplicate_gate(spark):
    df = spark.createDataFrame([(0, "u1", 1), (0, "u1", 2), (0, "u2", 3), (1, "u1", 4), (2, "u1", 5)],
                               "b int, k string, seq int")
    ok, bad = duplicate_gate(df, "k", "b", "skip_batch")
    assert sorted(r.seq for r in ok.collect()) == [4, 5] and sorted(r.seq for r in bad.collect()) == [1, 2, 3]
    assert dedup_by_key(ok, "k", "seq").first().seq == 5
    kept, _ = duplicate_gate(df, "k", "b", "keep_latest")
    assert kept.count() == 5


def test_csv_binds_by_header(spark):
    from ratelake.entities import BUSINESS
    from ratelake.sources.files import scan_csv
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(d, "b.csv")
    # Made-up business lines: header order differs from the schema and has an extra column.
    with open(path, "w", encoding="utf-8") as f:
        f.write('extra,stars,business_id,name,line_no\n')
        f.write('x,4.0,b1,"Joe\'s, ""Best""\nDiner",1\n')
        f.write('y,5,b2,Plain,2\n')
    rows = {r.business_id: r for r in scan_csv(spark, path, BUSINESS.file_schema).collect()}
    assert rows["b1"].name == 'Joe\'s, "Best"\nDiner' and rows["b1"].stars == 4.0 and rows["b1"].line_no == 1
    assert rows["b2"].city is None and rows["b2"].review_count is None and len(rows) == 2


def test_jsonl_narrows_whole_numbers(spark):
    from ratelake.entities import REVIEW
    from ratelake.sources.files import scan_jsonl
    d = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    with open(os.path.join(d, "r.json"), "w", encoding="utf-8") as f:
        f.write('{"line_no": 1, "review_id": "r1", "stars": 5.0}\n{"line_no": 2, "review_id": "r2", "stars": 4.5}\n')
    got = {r.review_id: r.stars for r in scan_jsonl(spark, d, REVIEW.file_schema).collect()}
    assert got == {"r1": 5, "r2": None}


def test_empty_micro_batch_writes_nothing(spark):
    from ratelake.sources.topics import TopicSource
    from ratelake.streaming.ingest import IngestLayout, ingest_review
    from ratelake.session import list_dirs
    d = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    spark.createDataFrame([], "msg_id bigint, topic_part int, ts timestamp, value string").write.parquet(f"{d}/t")
    layout = IngestLayout(tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    ingest_review(spark, TopicSource(kind="parquet", path=f"{d}/t", topic="reviews"), layout)
    assert list_dirs(spark, layout.store) == []


def test_user_pipeline_policies(spark):
    from ratelake.entities import USER
    from ratelake.plans.curate import user_pipeline
    cols = ", ".join(f"{n} {'string' if t == 'string' else t}" for n, t in USER.fields)
    base = {n: None for n in USER.field_names}
    rows = [dict(base, user_id="u1", friends="a, b"), dict(base, user_id="u1", friends="None"), dict(base, user_id="u2")]
    df = spark.createDataFrame([(i, 0, *[r[n] for n in USER.field_names]) for i, r in enumerate(rows)],
                               f"seq int, b int, {cols}")
    latest = {r.user_id: r.friends_count for r in user_pipeline(df, "seq").collect()}
    assert latest == {"u1": 1, "u2": None}
    assert user_pipeline(df, "seq", on_duplicate="skip_batch", batch_col="b").count() == 0
    assert "friends" not in user_pipeline(df, "seq").columns and user_pipeline(df, "seq").columns[-1] == "friends_count"


def test_command_line_jobs(spark, sf001, capsys):
    from ratelake.__main__ import jobs, main
    registry = jobs()
    assert {"state_performance", "business_stream_ingest", "friend_pagerank", "review_paced_replay"} <= set(registry)
    assert main(["--list"]) == 0 and "state_performance" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/states"
    assert main(["state_performance", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports_count(spark, sf001)


def reports_count(spark, root):
    from ratelake.plans import reports
    return reports.state_performance(spark, root).count()
