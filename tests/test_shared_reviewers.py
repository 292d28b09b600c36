"""Businesses with common reviewers, against SQL, with and without lots."""

import pytest

from ratelake.plans import reports
from tests.frames import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("at_once", [1000, 2])
@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_shared_reviewers(spark, request, monkeypatch, table, at_once):
    root = request.getfixturevalue(table)
    monkeypatch.setattr(reports, "PAIRED_AT_ONCE", at_once)
    want = rows_of_duck(duck(root), reports.BUSINESS_SHARED_REVIEWERS_SQL)
    assert_same(rows_of_spark(reports.business_shared_reviewers(spark, root)), want)
    assert want


def test_a_busy_reviewer_costs_no_pairs_of_businesses_without_other_common_reviewers(spark):
    """One reviewer of 400 businesses, each of which has a second reviewer; two of them share both."""
    held = [("busy", b, "busy") for b in range(400)] + [(f"u{max(b, 1)}", b, "busy") for b in range(400)]
    pairs = reports.reviewer_pairs(spark.createDataFrame(held, "user_id string, business bigint, busiest string"))
    assert [tuple(r) for r in pairs.collect()] == [(0, 1, True)]
