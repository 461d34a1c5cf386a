"""Bid analytics: per-auction summaries, winners, categories, top lists and sketches.

Bids are by far the largest part of the topic and one auction can draw a
large share of them.  Jobs therefore aggregate bids per auction first (Spark
combines on the map side, so a hot auction shrinks to one row per task) and
only then join the small per-auction result to auction records.  Where a join
has to see single bids (winners, expiry checks, quantiles), the heaviest
auctions are split over several tasks (see :mod:`gavel.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import TOTAL_TYPE, convert_price, exact_mean
from gavel.functions.timefns import floor_to, seconds_between
from gavel.operators.entities import auction_reference, latest_auctions
from gavel.operators.events import auction_view, bid_view, person_view
from gavel.operators.skew import join_split


def priced_bids(topic: DataFrame, keep=()) -> DataFrame:
    """Bids with a non-null auction and their converted price (``price``)."""
    bids = bid_view(topic, keep=keep, fields=["auction", "bidder", "price", "date_time"])
    return bids.where(F.col("auction").isNotNull()).withColumn("price", convert_price("price"))


def priced_bids_all(topic: DataFrame) -> DataFrame:
    """Every bid with its converted price (``price``), null auctions included."""
    bids = bid_view(topic, fields=["auction", "bidder", "price", "date_time"])
    return bids.withColumn("price", convert_price("price"))


def _bid_auctions(topic: DataFrame) -> DataFrame:
    """The auction of every landed bid, copies included: enough to find the busiest auctions."""
    return bid_view(topic, fields=["auction"], dedup=False)


def split_by_auction(topic: DataFrame, bids: DataFrame, auctions: DataFrame, how: str = "inner") -> DataFrame:
    """Single bids joined to a table with one row per auction; the busiest auctions are split."""
    return join_split(bids, auctions, "auction", how=how, counted=_bid_auctions(topic))


def per_auction(bids: DataFrame) -> DataFrame:
    return bids.groupBy("auction").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("bidder").alias("bidders"),
        F.sum("price").cast(TOTAL_TYPE).alias("total_price"),
        F.max("price").alias("max_price"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
    )


def bid_summary(topic: DataFrame) -> DataFrame:
    stats = per_auction(priced_bids(topic))
    ref = auction_reference(topic).select(F.col("id").alias("auction"), "seller", "category")
    return stats.join(ref, on="auction", how="left").select(
        "auction", "bids", "bidders", "total_price", "max_price", "seller", "category")


def category_prices(topic: DataFrame) -> DataFrame:
    stats = per_auction(priced_bids(topic))
    ref = auction_reference(topic).select(F.col("id").alias("auction"), "category")
    joined = stats.join(ref, on="auction", how="left")
    per = joined.groupBy("category").agg(
        F.sum("bids").alias("bids"),
        F.sum("total_price").alias("_total"),
        F.sum("priced").alias("_priced"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return per.select("category", "bids",
                      exact_mean(F.col("_total"), F.col("_priced")).alias("avg_price"),
                      "min_price", "max_price")


def category_quantiles(topic: DataFrame, accuracy: int = 10_000) -> DataFrame:
    bids = priced_bids(topic).where(F.col("price").isNotNull())
    ref = auction_reference(topic).select(F.col("id").alias("auction"), "category")
    joined = split_by_auction(topic, bids.select("auction", "price"), ref, how="left")
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return joined.groupBy("category").agg(q.alias("q")).select(
        "category", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def counting_bids(topic: DataFrame, keep=(), auction_fields=()) -> DataFrame:
    """Bids placed at or before their auction's expiry, with the auction's ``auction_fields``."""
    bids = bid_view(topic, keep=keep, fields=["auction", "bidder", "price", "date_time"]).where(
        F.col("auction").isNotNull() & F.col("price").isNotNull()
        & F.col("date_time").isNotNull())
    carried = [f for f in auction_fields if f != "expires"]
    ref = auction_reference(topic, require_expires=True).select(
        F.col("id").alias("auction"), "expires", *carried)
    return split_by_auction(topic, bids, ref).where(F.col("date_time") <= F.col("expires"))


def winners(topic: DataFrame, auction_fields=()) -> DataFrame:
    """Highest-priced bid at or before expiry; ties to the earliest, then smallest bidder.

    ``auction_fields`` (of seller, category, expires) are carried from the
    auction record used for the expiry check.
    """
    counting = counting_bids(topic, auction_fields=auction_fields)
    best = F.max(F.struct(
        F.col("price").alias("p"),
        (-F.unix_micros("date_time")).alias("t"),
        F.col("bidder").isNotNull().alias("b_present"),
        (-F.col("bidder")).alias("b"),
        F.col("bidder").alias("bidder"),
        F.col("date_time").alias("bid_time"),
    ))
    # The carried fields come from the one record per auction, so grouping by
    # them as well does not split an auction.
    top = counting.groupBy("auction", *auction_fields).agg(best.alias("w"))
    return top.select("auction", F.col("w.bidder").alias("bidder"),
                      convert_price(F.col("w.p")).alias("price"),
                      F.col("w.bid_time").alias("bid_time"), *auction_fields)


def seller_price_trends(topic: DataFrame) -> DataFrame:
    """Winning prices of each seller's auctions per closing hour, against the hour before.

    The per-seller window only sees one row per (seller, hour) with sales, so a
    seller with a large share of the auctions still gives a short partition.
    """
    won = winners(topic, auction_fields=("seller", "expires")).where(F.col("seller").isNotNull())
    hourly = won.groupBy("seller", floor_to("expires", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("auctions"),
        F.sum("price").cast(TOTAL_TYPE).alias("_total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).withColumn("avg_price", exact_mean(F.col("_total"), F.col("auctions")))
    previous = Window.partitionBy("seller").orderBy("hour")
    prev_avg = F.lag("avg_price").over(previous)
    return hourly.select(
        "seller", "hour", "auctions", "avg_price", "min_price", "max_price",
        prev_avg.alias("prev_avg_price"),
        (F.col("avg_price") - prev_avg).cast(TOTAL_TYPE).alias("price_change"),
    )


def late_bids(topic: DataFrame) -> DataFrame:
    bids = bid_view(topic, keep=["record_id"], fields=["auction", "bidder", "date_time"]).where(
        F.col("auction").isNotNull() & F.col("date_time").isNotNull())
    ref = auction_reference(topic, require_expires=True).select(
        F.col("id").alias("auction"), "expires")
    late = split_by_auction(topic, bids, ref).where(F.col("date_time") > F.col("expires"))
    return late.select("record_id", "auction", "bidder", F.col("date_time").alias("bid_time"),
                       "expires", seconds_between("date_time", "expires").alias("late_seconds"))


def top_auctions(topic: DataFrame, k: int = 20) -> DataFrame:
    counts = bid_view(topic, fields=["auction"]).where(F.col("auction").isNotNull()) \
        .groupBy("auction").agg(F.count(F.lit(1)).alias("bids"))
    top = counts.orderBy(F.col("bids").desc(), F.col("auction").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("bids").desc(), F.col("auction").asc()))
    return top.select(rank.cast("int").alias("rank"), "auction", "bids")


def distinct_bidders(topic: DataFrame, lg_size: int = 14) -> DataFrame:
    """Bids and estimated bidders per auction; a sketch stays small while it has seen few bidders."""
    bids = bid_view(topic, fields=["auction", "bidder"]).where(F.col("auction").isNotNull())
    return bids.groupBy("auction").agg(
        F.count(F.lit(1)).alias("bids"),
        F.hll_sketch_agg("bidder", lg_size).alias("_sketch"),
    ).select("auction", "bids",
             F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("bigint").alias("bidders_approx"))


def auction_bid_counts(topic: DataFrame) -> DataFrame:
    bids = bid_view(topic, fields=["auction"]).where(F.col("auction").isNotNull())
    return bids.groupBy("auction").agg(F.count(F.lit(1)).alias("bids"))


def seller_hours(topic: DataFrame) -> DataFrame:
    auctions = latest_auctions(topic).where(F.col("seller").isNotNull()) \
        .select(F.col("id").alias("auction"), "seller", "date_time")
    listed = auctions.where(F.col("date_time").isNotNull()).groupBy(
        "seller", floor_to("date_time", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("auctions"))
    bids = bid_view(topic, fields=["auction", "bidder", "date_time"]).where(
        F.col("date_time").isNotNull() & F.col("auction").isNotNull())
    # Collapse bids to distinct (auction, hour, bidder) before meeting the sellers.
    per = bids.groupBy("auction", floor_to("date_time", "hour").alias("hour"), "bidder") \
        .agg(F.count(F.lit(1)).alias("n"))
    received = join_split(per, auctions.select("auction", "seller"), "auction") \
        .groupBy("seller", "hour").agg(F.sum("n").alias("bids"),
                                       F.count_distinct("bidder").alias("bidders"))
    out = listed.join(received, on=["seller", "hour"], how="full_outer")
    return out.select("seller", "hour",
                      F.coalesce("auctions", F.lit(0)).cast("bigint").alias("auctions"),
                      F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids"),
                      F.coalesce("bidders", F.lit(0)).cast("bigint").alias("bidders"))


def key_skew(topic: DataFrame) -> DataFrame:
    """Concentration of the topic on its heaviest keys, per entity key column."""
    keys = F.when((F.col("event_type") == 2) & F.col("bid").isNotNull(), F.array(
        F.struct(F.lit("bid.auction").alias("k"), F.col("bid.auction").alias("v")),
        F.struct(F.lit("bid.bidder").alias("k"), F.col("bid.bidder").alias("v")),
    )).when(F.col("event_type") == 1, F.array(
        F.struct(F.lit("auction.seller").alias("k"), F.col("auction.seller").alias("v")),
    )).when(F.col("event_type") == 0, F.array(
        F.struct(F.lit("person.id").alias("k"), F.col("person.id").alias("v")),
    ))
    rows = topic.select("record_id", keys.alias("keys")).where(F.col("keys").isNotNull())
    rows = rows.distinct().select(F.inline("keys")).where(F.col("v").isNotNull())
    counts = rows.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("k").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max(F.struct(F.col("n"), (-F.col("v")).alias("neg"), F.col("v"))).alias("top"),
    )
    return per.select(F.col("k").alias("key_column"), "rows", "distinct_keys",
                      F.col("top.v").alias("top_key"),
                      (F.col("top.n") / F.col("rows")).alias("top_share"))


def spelling_variants(topic: DataFrame, states=("or", "id", "ca")) -> DataFrame:
    persons = person_view(topic, fields=["id", "state"])
    norm = F.lower(F.trim("state"))
    odd = persons.where(norm.isin(*states) & (F.col("state") != norm))
    return odd.groupBy("state").agg(
        F.first(norm).alias("normalised"),
        F.count(F.lit(1)).alias("persons"),
        F.count_distinct("id").alias("distinct_ids"),
    ).select("state", "normalised", "persons", "distinct_ids")


def dangling_references(topic: DataFrame) -> DataFrame:
    """References to persons and auctions that the topic never describes."""
    persons = person_view(topic, fields=["id"]).where(F.col("id").isNotNull()) \
        .select(F.col("id").alias("ref")).distinct()
    auctions = auction_view(topic, fields=["id"]).where(F.col("id").isNotNull()) \
        .select(F.col("id").alias("ref")).distinct()
    sellers = auction_view(topic, fields=["seller"]).groupBy(F.col("seller").alias("ref")) \
        .agg(F.count(F.lit(1)).alias("n"))
    bids = bid_view(topic, fields=["auction", "bidder"])
    bid_auctions = bids.groupBy(F.col("auction").alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    bidders = bids.groupBy(F.col("bidder").alias("ref")).agg(F.count(F.lit(1)).alias("n"))

    def null_check(name, counts):
        return counts.where(F.col("ref").isNull()).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")
        ).select(F.lit(name).alias("check_name"), "rows", F.lit(0).cast("bigint").alias("distinct_refs"))

    def unknown_check(name, counts, known):
        missing = counts.where(F.col("ref").isNotNull()).join(known, on="ref", how="left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_refs")) \
            .select(F.lit(name).alias("check_name"), "rows", "distinct_refs")

    parts = [
        null_check("auction_null_seller", sellers),
        unknown_check("auction_unknown_seller", sellers, persons),
        null_check("bid_null_auction", bid_auctions),
        unknown_check("bid_unknown_auction", bid_auctions, auctions),
        null_check("bid_null_bidder", bidders),
        unknown_check("bid_unknown_bidder", bidders, persons),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
