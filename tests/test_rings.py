"""Rings of persons who bid on each other's auctions."""

from __future__ import annotations

import random
import re
from itertools import combinations

from gavel import schemas
from gavel.operators.graph import triangles
from gavel.plans import graph
from tests.helpers import assert_same_rows


def test_triangles_match_all_triples(spark):
    rng = random.Random(4)
    links = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(400)} | {(0, i) for i in range(1, 60)}
    want = {t for t in combinations(range(60), 3) if all(pair in links for pair in combinations(t, 2))}
    got = [tuple(r) for r in triangles(spark.createDataFrame(sorted(links), "a long, b long")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_links(spark):
    assert triangles(spark.createDataFrame([], "a long, b long")).collect() == []


def test_rings_match_sql(spark, odd_dir, sf_mid):
    for tables in (odd_dir, sf_mid):
        rings = graph.bidding_rings(spark, tables)
        assert_same_rows(rings, tables, graph.BIDDING_RINGS_SQL)
    assert rings.count() > 0


def test_rings_are_not_spread_over_their_auctions(spark, scratch):
    spark.createDataFrame([], schemas.TOPIC).write.parquet(f"{scratch}/auction_events.parquet")
    plan = graph.bidding_rings(spark, scratch)._jdf.queryExecution().toString()
    assert "Aggregate" in plan and not re.search(r"keys=\[[^\]]*\bauction#", plan)
