"""A sample of the topic in which references stay whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.events import AUCTION_TAG, BID_TAG, PERSON_TAG
from gavel.sources.tables import distinct_records

SHARE = 0.1
HEAVY = 100       # an auction with over one in this many records is too large to be sampled
_STEPS = 100_000  # sizes that can be told apart


def linked_sample(topic: DataFrame, share: float = SHARE) -> DataFrame:
    """About ``share`` of the records: some auctions with their bids, sellers and bidders.

    Every auction has a place between 0 and 1 that depends on its id alone, and
    those below a limit are chosen.  A person comes in with the first auction that
    names them, so the size of the sample is known for every limit from one pass
    over the topic, and the limit that comes closest is taken.
    """
    auction = F.when(F.col("event_type") == AUCTION_TAG, F.col("auction.id")) \
        .when((F.col("event_type") == BID_TAG) & F.col("bid").isNotNull(), F.col("bid.auction"))
    person = F.when(F.col("event_type") == AUCTION_TAG, F.col("auction.seller")) \
        .when(F.col("event_type") == BID_TAG, F.col("bid.bidder"))
    step = F.pmod(F.xxhash64("auction_id"), F.lit(_STEPS))
    links = distinct_records(topic.select(
        "record_id", auction.alias("auction_id"), person.alias("named"),
        F.when(F.col("event_type") == PERSON_TAG, F.col("person.id")).alias("person_id"),
        F.col("event_type").eqNullSafe(AUCTION_TAG).alias("listing"))) \
        .groupBy("auction_id", "named", "person_id", "listing").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    total = links.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    heavy = [r["auction_id"] for r in links.where(F.col("auction_id").isNotNull()).groupBy("auction_id")
             .agg(F.sum("records").alias("records")).where(F.col("records") * HEAVY > total).collect()]
    listed = links.where(F.col("listing") & F.col("auction_id").isNotNull() & ~F.col("auction_id").isin(heavy)) \
        .select("auction_id").distinct()
    light = links.where(~F.col("auction_id").isin(heavy)).join(listed, "auction_id", "left_semi")
    named = light.where(F.col("named").isNotNull()).groupBy(F.col("named").alias("person_id")) \
        .agg(F.min(step).alias("step")).checkpoint()
    persons = links.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.sum("records").alias("records"))
    sizes = light.select(step.alias("step"), "records") \
        .unionAll(persons.join(named, "person_id").select("step", "records")).groupBy("step").agg(F.sum("records").alias("n"))
    size, limit, nearest = 0, 0, total * share
    for row in sorted(sizes.collect()):   # at most one row per step
        size += row["n"]
        if abs(size - total * share) > nearest:
            break
        limit, nearest = row["step"] + 1, abs(size - total * share)

    chosen = topic.withColumn("auction_id", auction).where(~F.col("auction_id").isin(heavy) & (step < limit)) \
        .join(listed.where(step < limit), "auction_id", "left_semi").drop("auction_id")
    known = named.where(F.col("step") < limit).select("person_id")
    with_persons = topic.where(F.col("event_type") == PERSON_TAG) \
        .join(known, F.col("person.id") == F.col("person_id"), "left_semi")
    return distinct_records(chosen.unionByName(with_persons))
