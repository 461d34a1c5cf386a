"""Graphs of who bids on whose auctions: connected groups and a damped random walk.

Edges come from bids: a bidder is linked to the seller of the auction they
bid on (the auction's latest record names the seller).  Bids are first reduced
to one row per (auction, bidder) with a count, on the map side, so an auction
with a huge number of bids shrinks before it meets the auction table.

Both algorithms iterate DataFrame joins and aggregations.  Every round's
result is checkpointed to the session's checkpoint folder, which bounds the
plan's lineage and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.entities import latest_auctions
from gavel.operators.events import bid_view
from gavel.operators.skew import join_split


def seller_bids(topic: DataFrame) -> DataFrame:
    """(auction, seller, bidder, bids): how often each bidder bid on an auction whose latest record names seller."""
    bids = bid_view(topic, fields=["auction", "bidder"], keep=["record_id"]).where(
        F.col("bidder").isNotNull() & F.col("auction").isNotNull())
    per = bids.groupBy("auction", "bidder").agg(F.count(F.lit(1)).alias("bids"))
    sellers = latest_auctions(topic).where(F.col("seller").isNotNull()) \
        .select(F.col("id").alias("auction"), "seller")
    return join_split(per, sellers, "auction", counted=bid_view(topic, fields=["auction"], dedup=False)) \
        .select("auction", "seller", "bidder", "bids")


def bid_edges(topic: DataFrame) -> DataFrame:
    """(bidder, seller, bids): bids by bidder on auctions whose latest record names seller."""
    return seller_bids(topic).groupBy("bidder", "seller").agg(F.sum("bids").alias("bids"))


def triangles(edges: DataFrame) -> DataFrame:
    """(a, b, c), a < b < c: every three nodes that are all linked; ``edges`` holds each link once, as (a, b).

    Links point from the node with fewer links to the one with more.  However
    busy a node is, few links then leave it, at most the square root of twice
    their number, and only pairs of links that leave the same node are tried.
    """
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    rank = F.struct("links", "node")
    ranked = edges.join(ends.select(F.col("node").alias("a"), rank.alias("rank_a")), "a") \
        .join(ends.select(F.col("node").alias("b"), rank.alias("rank_b")), "b")
    directed = ranked.select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")) \
        .checkpoint()
    pairs = directed.alias("x").join(directed.alias("y"), "low").where(F.col("x.high") < F.col("y.high")) \
        .select(F.col("low").alias("first"), F.col("x.high").alias("low"), F.col("y.high").alias("high"))
    nodes = F.array_sort(F.array("first.node", "low.node", "high.node"))
    return pairs.join(directed, ["low", "high"], "left_semi").select(*[nodes[i].alias(c) for i, c in enumerate("abc")])


class _Rounds:
    """Keeps each round's result: persisted, and checkpointed every few rounds.

    A checkpoint writes to the shared checkpoint folder and cuts the lineage,
    so a lost executor recomputes at most ``every`` rounds.  Cached rounds are
    released only after a checkpoint: releasing a cache earlier would also
    drop the caches of later rounds built on it.
    """

    def __init__(self, every: int):
        self.every = every
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if self.every and round_no % self.every == 0:
            kept = df.checkpoint(eager=True)
            self.release()
            return kept
        return self.hold(df)

    def hold(self, df: DataFrame) -> DataFrame:
        kept = df.persist()
        self.held.append(kept)
        return kept

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held = []


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 1) -> DataFrame:
    """(node, component): component is the smallest node id reachable from node.

    Each round a node takes the smallest label among itself and its neighbours,
    then jumps to its label's label, which halves chains quickly.  Rounds stop
    when no label changes; labels only ever get smaller, so they do stop.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    labels = pairs.select(F.col("a").alias("node")).unionByName(
        pairs.select(F.col("b").alias("node"))).distinct() \
        .withColumn("label", F.col("node")).checkpoint(eager=True)
    kept = _Rounds(checkpoint_every)
    for round_no in count(1):
        offered = both.join(labels, both.a == labels.node).select(
            F.col("b").alias("node"), F.col("label").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        # Each node carries its label from the start of the round, so the
        # change count needs no join with the previous round.
        stepped = labels.join(best, on="node", how="left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("label").alias("old"))
        # Soon most nodes of a large component share one label.
        stepped = kept.hold(stepped)
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = join_split(stepped, parent, "label", "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label"), "old")
        jumped = kept.keep(jumped, round_no)
        # A full count also fills the cache of every partition of this round.
        changed = jumped.where(F.col("label") != F.col("old")).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    return kept.keep(labels, checkpoint_every).select("node", F.col("label").alias("component"))


def page_rank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
              rounds: int = 20, damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """(node, rank) after ``rounds`` rounds of a damped random walk along weighted edges.

    Rank held by nodes without outgoing edges is spread evenly over all nodes.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).alias("w")) \
        .where(F.col("s") != F.col("d"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("total"))
    norm = e.join(out_w, on="s").select("s", "d", (F.col("w") / F.col("total")).alias("p")) \
        .checkpoint(eager=True)
    nodes = e.select(F.col("s").alias("node")).unionByName(e.select(F.col("d").alias("node"))) \
        .distinct()
    sources = out_w.select(F.col("s").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(sources, on="node", how="left") \
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")) \
        .checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))

    def dangling_mass(r: DataFrame) -> float:
        return r.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0

    kept = _Rounds(checkpoint_every)
    ranks = kept.keep(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")), 1)
    dangling = dangling_mass(ranks)
    for round_no in range(1, rounds + 1):
        # Both joins take the whole rank table keyed on node, so one shuffle of
        # it serves the round.
        flow = norm.join(ranks, norm.s == ranks.node) \
            .groupBy("d").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        nxt = ranks.join(flow, ranks.node == flow.d, "left").select(
            "node", "has_out",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
             + F.lit(damping * dangling / n)).alias("rank"),
        )
        nxt = kept.keep(nxt, round_no)
        dangling = dangling_mass(nxt)
        ranks = nxt
    return kept.keep(ranks, checkpoint_every).select("node", "rank")
