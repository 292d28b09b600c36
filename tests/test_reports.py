import pytest

from ratelake.plans import curate, friends, reports
from tests.frames import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (reports, "state_performance"), (reports, "city_performance"), (reports, "business_performance"),
    (reports, "customer_sentiment"), (reports, "business_daily_reviews"), (reports, "category_monthly_trends"),
    (reports, "top_businesses_per_state"), (reports, "user_review_summary"), (reports, "open_closed_ratings"),
    (reports, "business_review_reconciliation"), (reports, "user_review_reconciliation"),
    (reports, "state_yearly_reviews"), (reports, "category_cooccurrence"), (reports, "business_rating_gap"),
    (reports, "business_category_pairs"), (reports, "dangling_review_references"), (reports, "state_names"),
    (reports, "review_star_join"), (curate, "business_daily_clean"), (curate, "review_daily_clean"),
    (curate, "user_daily_clean"), (friends, "user_friend_edges"), (friends, "mutual_friendships"),
    (reports, "category_performance"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, module, name, scale):
    from tests.conftest import scale_dir
    root = scale_dir(scale)
    got = rows_of_spark(getattr(module, name)(spark, root))
    want = rows_of_duck(duck(root), getattr(module, name.upper() + "_SQL"))
    assert len(want) > 0
    assert_same(got, want)


def test_conflicting_versions_brute_force(spark, sf001):
    from collections import defaultdict

    from ratelake.entities import REVIEW
    from ratelake.sources.files import read_table
    lines = defaultdict(list)
    for r in read_table(spark, sf001, "review_file").collect():
        lines[r.review_id].append(r)
    want = []
    for rid, rs in lines.items():
        contents = {tuple(getattr(r, f) for f in REVIEW.field_names) for r in rs}
        if len(contents) > 1:
            changed = sorted(f for f in REVIEW.field_names if len({getattr(r, f) for r in rs}) > 1)
            want.append((rid, len(rs), len(contents), min(r.line_no for r in rs), max(r.line_no for r in rs), tuple(changed)))
    got = sorted((r.review_id, r.lines, r.versions, r.first_line, r.last_line, tuple(r.changed))
                 for r in reports.conflicting_review_versions(spark, sf001).collect())
    assert got == sorted(want) and len(want) > 0


def test_city_variants_brute_force(spark, sf001):
    from collections import defaultdict

    from ratelake.functions.scalars import STATE_NAMES
    from ratelake.functions.text import fold_one
    from ratelake.sources.files import read_table
    cur = {}
    for r in sorted(read_table(spark, sf001, "business_file").collect(), key=lambda r: r.line_no):
        cur[r.business_id] = r
    count = defaultdict(int)
    for r in cur.values():
        if r.city is None:
            continue
        st = r.state.strip(" \t\n\r\x0b\x0c") if r.state is not None else None
        count[(STATE_NAMES.get(st, st) if st is not None else None, r.city)] += 1
    groups = defaultdict(set)
    for (st, city) in count:
        groups[(st, fold_one(city))].add(city)
    want = sorted((st, f, c, count[(st, c)]) for (st, f), cs in groups.items() if len(cs) >= 2 for c in cs)
    got = sorted(tuple(r) for r in reports.city_spelling_variants(spark, sf001).collect())
    assert got == want
