"""Which open auctions a bidder is likely to bid on next.

A bidder's taste is the share of each category among the auctions they have bid
on, an auction's pull its share of the bidders of its category.  Their product
ranks the open auctions that the bidder has not bid on yet.  Within a category
the pull alone decides, so a bidder only has to meet as many of its strongest
auctions as they have tried there, and ``best`` more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.bids import split_by_auction
from gavel.operators.entities import latest_auctions
from gavel.operators.events import bid_view


SLICE_BITS = 12   # auctions whose ids differ in these bits alone are placed together


def place_auctions(auctions: DataFrame) -> DataFrame:
    """Adds ``place``, from 1 for the auction with most ``bidders`` of its category; ties to the smaller id.

    Auctions are placed within slices of as many bidders and nearby ids, so that
    only the sizes of the slices of a category meet in one task.
    """
    rows = auctions.withColumn("slice", F.shiftright("auction", SLICE_BITS))
    keys = ["category", "bidders", "slice"]
    ahead = Window.partitionBy("category").orderBy(F.col("bidders").desc(), "slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")) \
        .select(*keys, F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy("auction"))
    return rows.withColumn("inside", inside).join(slices, keys) \
        .select(*auctions.columns, (F.col("ahead") + F.col("inside")).alias("place"))


def recommend_auctions(topic: DataFrame, best: int = 5, at: dt.datetime | None = None) -> DataFrame:
    """Up to ``best`` auctions per bidder that are open at ``at``, by default when the topic ends."""
    now = F.lit(at) if at else topic.select(F.max("log_time")).scalar()
    bids = bid_view(topic, fields=["auction", "bidder", "date_time"]).where(
        F.col("auction").isNotNull() & F.col("bidder").isNotNull() & (F.col("date_time") <= now))
    is_open = F.coalesce((F.col("date_time") <= now) & (F.col("expires") > now), F.lit(False))
    auctions = latest_auctions(topic).where(F.col("category").isNotNull()) \
        .select(F.col("id").alias("auction"), "category", is_open.alias("open"))
    tried = bids.select("auction", "bidder").distinct()
    known = split_by_auction(topic, tried, auctions)

    per_category = known.groupBy("bidder", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("open").alias("tried_open"))
    taste = per_category.select("bidder", "category", "tried_open",
                                (F.col("n") / F.sum("n").over(Window.partitionBy("bidder"))).alias("taste"))
    bidders = known.groupBy("category", "auction").agg(
        F.count(F.lit(1)).alias("bidders"), F.max("open").alias("open"))
    totals = bidders.groupBy("category").agg(F.sum("bidders").alias("total"))
    pulls = place_auctions(bidders.where("open").drop("open")).join(totals, "category") \
        .select("category", "place", "auction", (F.col("bidders") / F.col("total")).alias("pull"))

    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("tried_open") + best))
    offers = taste.withColumn("place", places).join(pulls, ["category", "place"]) \
        .join(tried, ["bidder", "auction"], "left_anti") \
        .withColumn("score", F.col("taste") * F.col("pull"))
    first = Window.partitionBy("bidder").orderBy(F.col("score").desc(), "auction")
    return offers.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best) \
        .select("bidder", "rank", "auction", "category", "score")
