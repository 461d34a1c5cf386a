"""Graph jobs against brute-force versions computed in Python."""

from __future__ import annotations

from collections import defaultdict

from gavel.operators.graph import bid_edges, connected_components, page_rank
from gavel.plans import graph
from gavel.sources.tables import read_topic


def _edges(spark, tables):
    return [(r["bidder"], r["seller"], r["bids"])
            for r in bid_edges(read_topic(spark, tables)).collect()]


def test_components_match_union_find(spark, odd_dir):
    edges = _edges(spark, odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        for node in members:
            expected[node] = (min(members), len(members))
    got = {r["person"]: (r["component"], r["size"])
           for r in graph.trading_components(spark, odd_dir).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(200)] + [(1000, 1001)]
    df = spark.createDataFrame(rows, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert got[1000] == 1000 and got[1001] == 1000


def test_rank_matches_power_iteration(spark, odd_dir):
    edges = [(a, b, w) for a, b, w in _edges(spark, odd_dir) if a != b]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(20):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in edges:
            nxt[b] += 0.85 * rank[a] * w / out[a]
        rank = nxt
    got = {r["person"]: r["rank"] for r in graph.seller_rank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - rank[v]) < 1e-12 for v in nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_with_dangling_node(spark):
    df = spark.createDataFrame([(1, 2, 1), (2, 3, 3), (1, 3, 1)], "src long, dst long, w long")
    got = {r["node"]: r["rank"] for r in page_rank(df, rounds=20).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert got[3] > got[2] > got[1]
