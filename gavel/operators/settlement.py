"""What becomes of an auction: who took the lead from whom, and how it was settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import convert_price
from gavel.functions.timefns import floor_to
from gavel.operators.asof import with_version
from gavel.operators.bids import counting_bids, split_by_auction, winners
from gavel.operators.entities import auction_reference, latest_auctions, latest_persons
from gavel.operators.events import bid_view, person_view
from gavel.operators.sequence import with_previous


def lead_changes(topic: DataFrame) -> DataFrame:
    """Bids that took an auction's lead from another bidder, with the bid that led until then.

    A bid leads if it is higher than all before it.  Bids are first compared
    within their minute, then with the highest bid of the minutes before, so a
    busy auction is spread over many tasks.  Prices are unconverted.
    """
    bids = counting_bids(topic, keep=["record_id"]).where(F.col("bidder").isNotNull()) \
        .select("record_id", "auction", "bidder", "price", "date_time", floor_to("date_time", "minute").alias("minute"))
    earlier = Window.partitionBy("auction", "minute").orderBy("date_time", "record_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("auction").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)

    def above(top: str) -> F.Column:
        return F.col(top).isNull() | (F.col("price") > F.col(top))

    # Read several times below, so it is kept in the checkpoint folder.
    raised = bids.withColumn("top", F.max("price").over(earlier)).where(above("top")).drop("top").checkpoint()
    tops = raised.groupBy("auction", "minute").agg(F.max("price").alias("top")) \
        .select("auction", "minute", F.max("top").over(before).alias("top"))
    leads = raised.join(tops, ["auction", "minute"]).where(above("top")).drop("top", "minute")
    steps = with_previous(leads, ["auction"], ["date_time", "record_id"], ["bidder", "price"], bucket="minute")
    return steps.where(F.col("bidder") != F.col("prev_bidder")).select(
        "record_id", "auction", "bidder", "price", F.col("date_time").alias("bid_time"),
        F.col("prev_bidder").alias("outbid_bidder"), F.col("prev_price").alias("outbid_price"))


def settlements(topic: DataFrame) -> DataFrame:
    """Every auction that had expired when the topic's last record came, with its outcome."""
    auctions = auction_reference(topic, require_expires=True, values=("seller", "reserve", "expires"))
    closed = auctions.where(F.col("expires") <= topic.select(F.max("log_time")).scalar()) \
        .select(F.col("id").alias("auction"), "seller", "reserve")
    settled = closed.join(winners(topic).drop("bid_time"), "auction", "left")
    # Conversion is exact and keeps the order, so converted prices can be compared.
    outcome = F.when(F.col("price").isNull(), "no_bids") \
        .when(F.col("price") < convert_price("reserve"), "reserve_not_met").otherwise("sold")
    persons = latest_persons(topic)

    def contact(role: str) -> DataFrame:
        return persons.select(F.col("id").alias(role), F.col("name").alias(f"{role}_name"),
                              F.col("emailAddress").alias(f"{role}_email"))

    return settled.withColumn("outcome", outcome).join(contact("seller"), "seller", "left") \
        .join(contact("bidder"), "bidder", "left") \
        .select("auction", "outcome", "seller", "seller_name", "seller_email", "bidder", "bidder_name",
                "bidder_email", "price")


def local_shares(topic: DataFrame) -> DataFrame:
    """Per state of the seller at the time of a bid: how many bids came from the same state."""
    bids = bid_view(topic, fields=["auction", "bidder", "date_time"]).where(
        F.col("auction").isNotNull() & F.col("date_time").isNotNull())
    sellers = latest_auctions(topic).where(F.col("seller").isNotNull()).select(F.col("id").alias("auction"), "seller")
    bids = split_by_auction(topic, bids, sellers).select("seller", "bidder", "date_time")
    persons = person_view(topic, keep=["record_id", "log_time"], fields=["id", "state", "date_time"])
    for role in ("seller", "bidder"):
        bids = with_version(bids, persons.withColumnRenamed("id", role), role, "date_time",
                            ["log_time", "record_id"], {"state": f"{role}_state"})
    counts = bids.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(F.col("bidder_state") == F.col("seller_state")).alias("local_bids"),
        F.count_if(F.col("bidder_state").isNull()).alias("unknown_bids"))
    known = F.col("bids") - F.col("unknown_bids")
    return counts.withColumn("local_share", F.when(known > 0, F.col("local_bids") / known))
