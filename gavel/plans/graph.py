"""Graph jobs over the bidding relation between persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import workspace
from gavel.operators.graph import bid_edges, connected_components, page_rank, seller_bids, triangles
from gavel.operators.skew import join_split
from gavel.sources.tables import read_topic


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bid edge list, written once to the checkpoint folder.

    The graph operators read their edges several times (each of their own
    checkpoints starts from it), so without this every read would scan and
    aggregate the whole topic again.
    """
    return bid_edges(read_topic(spark, tables_dir)).checkpoint(eager=True)


def trading_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of persons connected by bidding on each other's auctions, with their size."""
    workspace.checkpoint_root(spark)
    edges = _edges(spark, tables_dir)
    labels = connected_components(edges, src="bidder", dst="seller")
    # Persons whose only edge is to themselves form a group of one.
    loners = edges.where(F.col("bidder") == F.col("seller")).select(F.col("bidder").alias("node")) \
        .join(labels, on="node", how="left_anti").select("node", F.col("node").alias("component"))
    members = labels.unionByName(loners.distinct())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_split(members, sizes, "component").select(
        F.col("node").alias("person"), "component", "size")


def seller_rank(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Persons ranked by a damped random walk from bidders to the sellers they bid with."""
    workspace.checkpoint_root(spark)
    edges = _edges(spark, tables_dir)
    ranks = page_rank(edges, src="bidder", dst="seller", weight="bids", rounds=rounds)
    return ranks.select(F.col("node").alias("person"), "rank")


def bidding_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every three persons who all bid on each other's auctions, with those bids and their auctions."""
    workspace.checkpoint_root(spark)
    bids = seller_bids(read_topic(spark, tables_dir)).where(F.col("bidder") != F.col("seller"))
    # An auction has one seller, so each pair's auctions can be kept together and none is met under two sellers.
    pairs = bids.groupBy("bidder", "seller").agg(F.sum("bids").alias("bids"), F.collect_list("auction").alias("auctions")) \
        .checkpoint()
    low, high = F.least("bidder", "seller"), F.greatest("bidder", "seller")
    mutual = pairs.groupBy(low.alias("a"), high.alias("b")).agg(F.count(F.lit(1)).alias("ways")) \
        .where("ways = 2").select("a", "b")
    rings = triangles(mutual)
    # Each of the three as the seller on whose auctions the two others bid.
    sellers = F.explode(F.array(*[F.struct(F.col(s).alias("seller"), F.col(x).alias("one"), F.col(y).alias("other"))
                                  for s, x, y in ("abc", "bac", "cab")])).alias("way")
    within = rings.select("a", "b", "c", sellers).select("a", "b", "c", "way.*")
    for who in ("one", "other"):
        theirs = pairs.select("seller", F.col("bidder").alias(who), F.col("bids").alias(f"bids_{who}"),
                              F.col("auctions").alias(f"auctions_{who}"))
        within = within.join(theirs, ["seller", who])
    return within.groupBy(*[F.col(x).alias(f"person_{x}") for x in "abc"]).agg(
        F.sum(F.col("bids_one") + F.col("bids_other")).alias("bids"),
        F.sum(F.size(F.array_union("auctions_one", "auctions_other"))).alias("auctions"))


BIDDING_RINGS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM auction_events),
s AS (SELECT auction.id AS auction, auction.seller AS seller FROM ev WHERE event_type = 1 AND auction.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY auction.id ORDER BY date_trunc('millisecond', auction.date_time)
                                 DESC NULLS LAST, log_time DESC, record_id DESC) = 1),
b AS (SELECT bid.bidder AS bidder, seller, s.auction AS auction FROM ev JOIN s ON bid.auction = s.auction
      WHERE event_type = 2 AND bid.bidder <> seller),
m AS (SELECT DISTINCT x.bidder AS p, x.seller AS q FROM b x JOIN b y ON x.bidder = y.seller AND x.seller = y.bidder),
r AS (SELECT x.p AS a, x.q AS b, y.q AS c FROM m x JOIN m y ON x.q = y.p JOIN m z ON z.p = x.p AND z.q = y.q
      WHERE x.p < x.q AND y.p < y.q)
SELECT r.a AS person_a, r.b AS person_b, r.c AS person_c, count(*) AS bids, count(DISTINCT auction) AS auctions
FROM r JOIN b ON b.bidder IN (r.a, r.b, r.c) AND b.seller IN (r.a, r.b, r.c) GROUP BY ALL
"""
