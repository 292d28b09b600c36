from collections import Counter, defaultdict

import pytest

from ratelake.plans import friends
from ratelake.sources.files import read_table
from tests.frames import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def graph_in(spark, sf001):
    lines = sorted(read_table(spark, sf001, "user_file").collect(), key=lambda r: r.line_no)
    cur = {}
    for r in lines:
        cur[r.user_id] = r.friends
    edges = set()
    for u, fr in cur.items():
        if fr is None:
            continue
        for piece in fr.split(","):
            f = piece.strip(" \t\n\r\x0b\x0c")
            if f and f != "None":
                edges.add((u, f))
    nodes = {r.user_id for r in lines} | {f for _, f in edges}
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    nbrs = defaultdict(set)
    for a, b in und:
        nbrs[a].add(b)
        nbrs[b].add(a)
    return nodes, edges, und, nbrs


@pytest.mark.parametrize("name", ["user_friend_edges", "mutual_friendships", "friend_triangles"])
def test_matches_sql(spark, sf001, name):
    got = rows_of_spark(getattr(friends, name)(spark, sf001))
    want = rows_of_duck(duck(sf001), getattr(friends, name.upper() + "_SQL"))
    assert len(got) > 0
    assert_same(got, want)


def test_components(spark, sf001, graph_in):
    nodes, _, und, _ = graph_in
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in und:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    label = {}
    for n, r in comp.items():
        label[r] = min(label.get(r, n), n)
    sizes = Counter(comp.values())
    want = sorted((n, label[comp[n]], sizes[comp[n]]) for n in nodes)
    got = sorted(tuple(r) for r in friends.friend_components(spark, sf001).collect())
    assert got == want


def test_label_propagation(spark, sf001, graph_in):
    nodes, _, _, nbrs = graph_in
    lab = {n: n for n in nodes}
    for _ in range(10):
        new = {}
        for n in nodes:
            if not nbrs[n]:
                new[n] = lab[n]
                continue
            c = Counter(lab[m] for m in nbrs[n])
            top = max(c.values())
            new[n] = min(k for k, v in c.items() if v == top)
        lab = new
    sizes = Counter(lab.values())
    want = sorted((n, lab[n], sizes[lab[n]]) for n in nodes)
    got = sorted(tuple(r) for r in friends.friend_label_communities(spark, sf001).collect())
    assert got == want


def test_pagerank(spark, sf001, graph_in):
    nodes, edges, _, _ = graph_in
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(20):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.0 for v in nodes}
        for a, bs in out.items():
            for b in bs:
                new[b] += rank[a] / len(bs)
        rank = {v: 0.15 / n + 0.85 * (new[v] + dangling / n) for v in nodes}
    got = {r.user_id: r.rank for r in friends.friend_pagerank(spark, sf001).collect()}
    assert set(got) == nodes
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-6 * rank[v]
