"""How many auctions are open at once, and how long they wait for their first bid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.entities import latest_auctions
from gavel.operators.events import bid_view
from gavel.operators.sequence import with_running_sum
from gavel.operators.skew import join_split


def _timed_auctions(topic: DataFrame) -> DataFrame:
    return latest_auctions(topic).where(F.col("date_time").isNotNull() & F.col("expires").isNotNull()) \
        .select(F.col("id").alias("auction"), "category", "date_time", "expires")


def most_open(topic: DataFrame) -> DataFrame:
    """Per category its auctions, the most of them open at one moment, and the first such moment.

    An auction is open from its date_time to its expires, both included.  Every
    listing counts one up and every expiry one down, a millisecond later; the
    running sum of these steps is the number of open auctions.
    """
    auctions = _timed_auctions(topic).where(F.col("expires") >= F.col("date_time"))
    # Within a struct a null category is a key like any other.
    auctions = auctions.select(F.struct("category").alias("group"), "date_time", "expires")
    steps = auctions.select("group", F.col("date_time").alias("time"), F.lit(1).alias("step"), F.lit(1).alias("listed")) \
        .unionAll(auctions.select("group", F.col("expires") + F.expr("INTERVAL 1 MILLISECOND"), F.lit(-1), F.lit(0)))
    steps = steps.groupBy("group", "time").agg(F.sum("step").alias("step"), F.sum("listed").alias("listed"))
    counted = with_running_sum(steps, ["group"], "time", "step", "open")
    first = F.struct("open", -F.unix_micros("time"), "time")   # the largest is the earliest peak
    return counted.groupBy("group").agg(F.sum("listed").alias("auctions"), F.max(first).alias("peak")).select(
        "group.category", "auctions", F.col("peak.open").alias("peak_open"), F.col("peak.time").alias("peak_time"))


def first_bid_waits(topic: DataFrame) -> DataFrame:
    """Per category and minute of waiting, how many first bids came and which share still has none.

    Auctions without a bid count as waiting for as long as they could be watched:
    until they expired or the topic ended.  The share is the product, over the
    minutes so far, of the share of waiting auctions that got no bid.
    """
    last_log = topic.agg(F.max("log_time")).first()[0]
    auctions = _timed_auctions(topic)
    bids = bid_view(topic, fields=["auction", "date_time"], dedup=False).dropna().distinct() \
        .select("auction", F.col("date_time").alias("bid_time"))
    first = join_split(bids, auctions.select("auction", "date_time", "expires"), "auction") \
        .where(F.col("bid_time").between(F.col("date_time"), F.col("expires"))) \
        .groupBy("auction").agg(F.min("bid_time").alias("first_bid"))
    watched = auctions.join(first, "auction", "left") \
        .withColumn("until", F.coalesce("first_bid", F.least("expires", F.lit(last_log)))) \
        .where(F.col("until") >= F.col("date_time"))
    minute = F.expr("(unix_micros(until) - unix_micros(date_time)) div 60000000")
    waits = watched.groupBy("category", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("auctions"), F.count("first_bid").alias("first_bids"))
    by_minute = Window.partitionBy("category").orderBy("minute")
    later = by_minute.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    waiting = waits.withColumn("waiting", F.sum("auctions").over(later))
    return waiting.select(
        "category", "minute", "waiting", "first_bids",
        F.product(1 - F.col("first_bids") / F.col("waiting")).over(by_minute).alias("share_without_bid")
    ).where(F.col("first_bids") > 0)
