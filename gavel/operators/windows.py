"""Event-time windows over bids: per-minute counts, sliding volumes and sessions.

``window()`` buckets are aligned to the epoch, so results do not depend on the
session time zone.  The per-minute and sliding reports run on batch and
streaming input alike; on a stream without a watermark every window stays
updatable, so late bids are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import TOTAL_TYPE
from gavel.functions.timefns import floor_to
from gavel.operators.sequence import gap_starts


def per_minute(bids: DataFrame) -> DataFrame:
    """Bids, converted volume and distinct bidders per one-minute window (batch)."""
    timed = bids.where(F.col("date_time").isNotNull())
    return timed.groupBy(F.window("date_time", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.sum("price").cast(TOTAL_TYPE).alias("volume"),
        F.count_distinct("bidder").alias("bidders"),
    )


def sliding_volume(bids: DataFrame, length: str = "10 minutes", step: str = "1 minute"
                   ) -> DataFrame:
    """Bids, volume and top price per auction in every window of ``length`` sliding by ``step``."""
    timed = bids.where(F.col("date_time").isNotNull() & F.col("auction").isNotNull())
    return timed.groupBy("auction", F.window("date_time", length, step).start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("bids"),
             F.sum("price").cast(TOTAL_TYPE).alias("volume"),
             F.max("price").alias("max_price"))


def sessions(bids: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Activity sessions per bidder that end after ``gap_minutes`` (1 or more) without a bid.

    Bids of one minute always share a session, so bids are first reduced to one
    row per bidder, minute and auction.  The ordered steps then see at most one
    row per minute of a bidder, however many bids that bidder has placed.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    timed = bids.where(F.col("bidder").isNotNull() & F.col("date_time").isNotNull())
    per = timed.groupBy("bidder", floor_to("date_time", "minute").alias("minute"), "auction").agg(
        F.min("date_time").alias("first"), F.max("date_time").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("bidder").orderBy("minute")
    minutes = per.groupBy("bidder", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .withColumn("before", F.lag("last").over(in_order)) \
        .withColumn("opened", F.when(gap_starts(F.col("before"), F.col("first"), gap_minutes * 60.0),
                                     F.col("first"))) \
        .select("bidder", "minute", F.max("opened").over(in_order).alias("session_start"))
    return per.join(minutes, on=["bidder", "minute"]).groupBy("bidder", "session_start").agg(
        (F.max("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.sum("n").alias("bids"),
        F.count_distinct("auction").alias("auctions"),
    )
