"""Announcing auctions as they close, from the bids that had arrived by then.

An auction closes a minute after its expiry, by the topic's log times.  Each batch
of the topic is added up on what was known before: the open auctions with the
number of their bids that count and the best of them, and the bids on auctions that
are not known yet.  Auctions that have closed by the latest log time are given out
and forgotten, bids included; only their ids are looked up again, so that records
sent once more do not reopen them.

What is known lies next to the results, in one folder per batch.  A batch reads the
folder of the one before it, so a run that was stopped goes on with all of it.
Records of the latest log time wait for the next batch: those that share a time are
taken in together, wherever the topic is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas, workspace
from gavel.functions.money import convert_price
from gavel.functions.timefns import truncate_ms
from gavel.operators.events import AUCTION_TAG, BID_TAG
from gavel.operators.skew import join_split
from gavel.streaming import runs
from gavel.streaming.sources import stream_topic

GRACE = 60_000_000   # microseconds from expiry to closing, for bids that arrive late

_NOBODY = (1 << 63) - 1   # ranks bids without a bidder last
_RECORD = "record_id long, logged long, listed boolean, auction long, person long, time long, price long"
_OPEN = "auction long, seller long, expires long, bids long, best struct<price: long, sooner: long, lower: long>"
_STATE = {"latest": _RECORD, "waiting": _RECORD, "open": _OPEN}


def closing_records(topic: DataFrame) -> DataFrame:
    """Auctions and bids of the topic in one narrow form; other records only tell the time."""
    is_auction = F.col("event_type") == AUCTION_TAG
    listed = is_auction & F.col("auction.id").isNotNull() & F.col("auction.expires").isNotNull()
    bid = (F.col("event_type") == BID_TAG) & F.col("bid.auction").isNotNull() & F.col("bid.price").isNotNull() \
        & F.col("bid.date_time").isNotNull()

    def either(of_auction: Column, of_bid: Column) -> Column:
        return F.when(listed, of_auction).when(bid, of_bid)

    return topic.select(
        "record_id", F.unix_micros("log_time").alias("logged"), F.coalesce(listed, F.lit(False)).alias("listed"),
        either(F.col("auction.id"), F.col("bid.auction")).alias("auction"),
        either(F.col("auction.seller"), F.col("bid.bidder")).alias("person"),
        F.unix_micros(truncate_ms(either(F.col("auction.expires"), F.col("bid.date_time")))).alias("time"),
        F.when(bid, F.col("bid.price")).alias("price"))


def _first_listings(records: DataFrame, known: DataFrame) -> DataFrame:
    """(auction, seller, expires) of auctions not ``known`` so far, by their first record."""
    first = F.min(F.struct("logged", "record_id", "person", "time")).alias("first")
    return records.where("listed").groupBy("auction").agg(first).join(known, "auction", "left_anti") \
        .select("auction", F.col("first.person").alias("seller"), F.col("first.time").alias("expires"))


def _counting_bids(placed: DataFrame) -> DataFrame:
    """(auction, bids, best) of bids that name their auction's ``expires``."""
    # The highest price wins, then the earliest bid, then the smallest bidder.
    best = F.max(F.struct("price", (-F.col("time")).alias("sooner"),
                          (-F.coalesce("person", F.lit(_NOBODY))).alias("lower"))).alias("best")
    return placed.where((F.col("time") <= F.col("expires")) & (F.col("logged") < F.col("expires") + GRACE)) \
        .groupBy("auction").agg(F.count(F.lit(1)).alias("bids"), best)


def _results(closed: DataFrame) -> DataFrame:
    bidder = -F.col("best.lower")
    return closed.select(
        "auction", "seller", F.timestamp_micros(F.col("expires") + GRACE).alias("closed_at"), "bids",
        F.when(bidder != _NOBODY, bidder).alias("bidder"), convert_price(F.col("best.price")).alias("price"),
        F.timestamp_micros(-F.col("best.sooner")).alias("bid_time"))


def close_auctions(batch: DataFrame, number: int, folder: str) -> None:
    """Takes in batch ``number`` of :func:`closing_records` and writes the auctions that it closes.

    Results go to ``folder``/rows; a batch that is run again gives the same ones.
    """
    spark = batch.sparkSession

    def before(name: str) -> DataFrame:
        if number == 0:
            return spark.createDataFrame([], _STATE[name])
        return spark.read.schema(_STATE[name]).parquet(runs.batch_folder(f"{folder}/state/{name}", number - 1))

    records = batch.unionByName(before("latest"))
    now = records.agg(F.coalesce(F.max("logged"), F.lit(0))).first()[0]
    runs.write_batch(records.where(F.col("logged") == now), f"{folder}/state/latest", number)
    fresh = records.where((F.col("logged") < now) & F.col("auction").isNotNull()).distinct()

    earlier = before("open")
    known = earlier.select("auction", "expires")
    if number:
        closed = runs.read_batches(spark, f"{folder}/rows", schemas.CLOSED_AUCTION).where(F.col("batch_id") < number)
        known = known.unionAll(closed.select("auction", F.unix_micros("closed_at") - GRACE))
    listings = _first_listings(fresh, known).persist()
    bids = fresh.where("NOT listed").unionByName(before("waiting"))
    placed = join_split(bids, known.unionAll(listings.select("auction", "expires")), "auction", "left",
                        counted=records.where("NOT listed")).persist()
    runs.write_batch(placed.where("expires IS NULL").drop("expires"), f"{folder}/state/waiting", number)

    parts = earlier.unionByName(listings, allowMissingColumns=True) \
        .unionByName(_counting_bids(placed), allowMissingColumns=True)
    auctions = parts.groupBy("auction").agg(
        F.max("seller").alias("seller"), F.max("expires").alias("expires"),
        F.coalesce(F.sum("bids"), F.lit(0)).alias("bids"), F.max("best").alias("best")).persist()
    runs.write_batch(auctions.where(F.col("expires") + GRACE >= now), f"{folder}/state/open", number)
    runs.write_batch(_results(auctions.where(F.col("expires") + GRACE < now)), f"{folder}/rows", number)
    for kept in (auctions, placed, listings):
        kept.unpersist()


def live_auction_closing(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Winner, or lack of one, of every auction, written in the batch in which it closes."""
    out = folder or workspace.run_dir(spark, "live_auction_closing")
    done = []

    def close(batch: DataFrame, number: int) -> None:
        close_auctions(batch, number, out)
        done.append(number)
        if len(done) > 2:   # the batch before this one is needed if this one has to be run again
            old = done.pop(0)
            for name in _STATE:
                runs.remove_batch(spark, f"{out}/state/{name}", old)

    records = closing_records(stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    runs.run_available(records.writeStream.foreachBatch(close), f"{out}/checkpoint")
    return runs.read_batches(spark, f"{out}/rows", schemas.CLOSED_AUCTION).drop("batch_id")
