"""Scoring bidders that may be bidding up the auctions of a seller they are tied to.

Shill bidders push prices up on one seller's auctions and rarely win them.
For every (bidder, seller) pair the job computes:

* concentration: share of the bidder's bids that went to this seller's auctions;
* coverage: share of the seller's bid-on auctions that this bidder bid on;
* loss share: share of those auctions that the bidder did not win;
* reciprocal: whether the seller also bids on the bidder's auctions (a tie);
* raise share: share of the bidder's bids on the seller that led an auction until
  another bidder bid more, i.e. bids that pushed the price up.

The score is a weighted mean of these in [0, 1], scaled by how much evidence
the pair has (``auctions / (auctions + 2)``), so a pattern repeated over many
auctions outranks one seen once; each bidder is reported with the seller that
gives the highest score.  Every input is an aggregate over
bids, grouped on the map side first, and the bidders of the busiest auctions are
dealt to several tasks when they meet the sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.bids import winners
from gavel.operators.entities import latest_auctions
from gavel.operators.events import bid_view
from gavel.operators.settlement import lead_changes
from gavel.operators.skew import join_split

WEIGHTS = {"concentration": 0.3, "coverage": 0.2, "loss_share": 0.2, "raise_share": 0.2,
           "reciprocal": 0.1}


def shill_scores(topic: DataFrame) -> DataFrame:
    bids = bid_view(topic, fields=["auction", "bidder"]).where(
        F.col("auction").isNotNull() & F.col("bidder").isNotNull())
    sellers = latest_auctions(topic).where(F.col("seller").isNotNull()) \
        .select(F.col("id").alias("auction"), "seller")

    per_ab = bids.groupBy("auction", "bidder").agg(F.count(F.lit(1)).alias("n"))
    lost = lead_changes(topic).groupBy("auction", F.col("outbid_bidder").alias("bidder")).agg(
        F.count(F.lit(1)).alias("outbid"))
    raised = per_ab.join(lost, on=["auction", "bidder"], how="left")

    win = winners(topic).select("auction", F.col("bidder").alias("winner"))
    pairs = join_split(raised, sellers.join(win, on="auction", how="left"), "auction", counted=bids)
    per_pair = pairs.groupBy("bidder", "seller").agg(
        F.sum("n").alias("bids"),
        F.count(F.lit(1)).alias("auctions"),
        F.count_if(F.col("winner").eqNullSafe(F.col("bidder"))).alias("won"),
        F.coalesce(F.sum("outbid"), F.lit(0)).alias("outbid_bids"),
    )
    bidder_total = per_ab.groupBy("bidder").agg(F.sum("n").alias("bidder_bids"))
    seller_auctions = pairs.groupBy("seller").agg(
        F.count_distinct("auction").alias("seller_auctions"))
    reverse = per_pair.select(F.col("seller").alias("bidder"), F.col("bidder").alias("seller"),
                              F.lit(True).alias("reciprocal"))
    feats = (per_pair
             .join(bidder_total, on="bidder")
             .join(seller_auctions, on="seller")
             .join(reverse, on=["bidder", "seller"], how="left"))
    feats = feats.select(
        "bidder", "seller", "bids", "auctions",
        (F.col("bids") / F.col("bidder_bids")).alias("concentration"),
        (F.col("auctions") / F.col("seller_auctions")).alias("coverage"),
        (1.0 - F.col("won") / F.col("auctions")).alias("loss_share"),
        (F.col("outbid_bids") / F.col("bids")).alias("raise_share"),
        F.coalesce("reciprocal", F.lit(False)).alias("reciprocal"),
    ).where(F.col("bidder") != F.col("seller"))
    pattern = sum(F.lit(w) * (F.col(k).cast("double")) for k, w in WEIGHTS.items())
    score = pattern * F.col("auctions") / (F.col("auctions") + F.lit(2.0))
    scored = feats.withColumn("score", score)
    best = scored.groupBy("bidder").agg(F.max(F.struct(
        "score", (-F.col("seller")).alias("_s"), *[F.col(c) for c in scored.columns
                                                   if c not in ("bidder", "score")])).alias("b"))
    cols = ["seller", "bids", "auctions", "concentration", "coverage", "loss_share",
            "raise_share", "reciprocal", "score"]
    return best.select("bidder", *[F.col("b")[c].alias(c) for c in cols])
