"""Physical-plan checks: no row-at-a-time Python, no Cartesian products, and pruned scans."""

import re

import pytest

from ratelake.plans import approx, curate, friends, messages, reports

LAZY = [
    (reports, "state_performance"), (reports, "business_performance"), (reports, "review_star_join"),
    (reports, "category_monthly_trends"), (reports, "category_cooccurrence"), (reports, "top_businesses_per_state"),
    (reports, "conflicting_review_versions"), (reports, "city_spelling_variants"), (reports, "category_performance"),
    (messages, "message_field_quality"), (messages, "topic_partition_summary"), (messages, "late_messages"),
    (messages, "user_rejected_batches"), (messages, "business_topic_decode"), (curate, "review_daily_clean"),
    (approx, "approx_state_vote_quantiles"), (approx, "approx_business_reviewers"), (friends, "mutual_friendships"),
    (friends, "user_friend_edges"),
]


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_slow_operators(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.state_performance(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 4 for s in schemas)
    assert not any("categories" in s or "name" in s for s in schemas)


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from ratelake.sources.files import read_table
    df = read_table(spark, sf001, "business_snapshots").where(F.col("snapshot_id") == "2026-11-04-01-00-00")
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id,2026-11-04-01-00-00)]" in _plan(df)


def test_latest_by_key_combines_map_side(spark, sf001):
    from ratelake.entities import REVIEW
    plan = _plan(curate.current_lines(spark, sf001, REVIEW, "business_id"))
    assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate).*partial", plan, re.I | re.S) or \
        plan.count("Aggregate") >= 2


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(reports.top_businesses_per_state(spark, sf001))
    assert "WindowGroupLimit" in plan
