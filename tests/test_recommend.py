"""Recommendations are open, new to the bidder, and come true more often than chance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gavel.operators.entities import latest_auctions
from gavel.operators.events import bid_view
from gavel.operators.recommend import recommend_auctions
from gavel.schemas import TOPIC
from gavel.sources.tables import read_topic


def test_recommendations_beat_chance_on_later_bids(spark, sf_mid):
    at = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)
    topic = read_topic(spark, sf_mid)
    got = [(r["bidder"], r["auction"], r["rank"]) for r in recommend_auctions(topic, at=at).collect()]
    bids = bid_view(topic, fields=["auction", "bidder", "date_time"]).dropna()
    before = {(r["bidder"], r["auction"]) for r in bids.where(F.col("date_time") <= F.lit(at)).collect()}
    after = {(r["bidder"], r["auction"]) for r in bids.where(F.col("date_time") > F.lit(at)).collect()} - before
    still_open = {r["id"] for r in latest_auctions(topic).where(
        (F.col("date_time") <= F.lit(at)) & (F.col("expires") > F.lit(at))).collect()}
    offered = {(bidder, auction) for bidder, auction, _ in got}
    assert offered and len(offered) == len(got) and max(rank for *_, rank in got) <= 5
    assert not offered & before and {auction for _, auction in offered} <= still_open
    bidders = {bidder for bidder, _ in offered}
    chance = sum(b in bidders and a in still_open for b, a in after) / (len(bidders) * len(still_open))
    hits = len(offered & after) / len(offered)
    assert hits > 2 * chance


def test_busy_bidder_is_offered_what_is_left(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    auctions = [*range(1, 81), *range(10_001, 10_011)]
    rows = [{"event_type": 1, "auction": {"id": a, "category": 10, "date_time": start, "expires": end}}
            for a in auctions]
    pairs = [(a, b) for a in auctions[:80] for b in (1, 2)] + [(a, 3) for a in auctions[80:]]
    rows += [{"event_type": 2, "bid": {"auction": a, "bidder": b, "price": 5, "date_time": start}} for a, b in pairs]
    topic = spark.createDataFrame([{"record_id": i, "log_time": start, **r} for i, r in enumerate(rows)], TOPIC)
    offers = {b: [] for b in (1, 2, 3)}
    for r in recommend_auctions(topic).orderBy("bidder", "rank").collect():
        offers[r["bidder"]].append(r["auction"])
    assert offers == {1: auctions[80:85], 2: auctions[80:85], 3: auctions[:5]}
