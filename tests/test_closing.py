"""Live auction results against the same results worked out from the whole table."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.streaming import closing
from tests.helpers import assert_same_rows

CLOSED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM auction_events),
a AS (SELECT auction.id AS auction, auction.seller AS seller, date_trunc('millisecond', auction.expires) AS expires
      FROM ev WHERE event_type = 1 AND auction.id IS NOT NULL AND auction.expires IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY auction.id ORDER BY log_time, record_id) = 1),
b AS (SELECT bid.auction AS auction, bid.bidder AS bidder, bid.price AS price, log_time,
             date_trunc('millisecond', bid.date_time) AS bid_time
      FROM ev WHERE event_type = 2 AND bid.price IS NOT NULL AND bid.date_time IS NOT NULL),
c AS (SELECT b.* FROM b JOIN a USING (auction) WHERE bid_time <= expires AND log_time < expires + INTERVAL 1 MINUTE),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY auction
                                                 ORDER BY price DESC, bid_time, bidder NULLS LAST) = 1),
n AS (SELECT auction, count(*) AS bids FROM c GROUP BY auction)
SELECT auction, seller, expires + INTERVAL 1 MINUTE AS closed_at, coalesce(bids, 0) AS bids, bidder,
       CAST(CAST(price AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3)) AS price, bid_time
FROM a LEFT JOIN n USING (auction) LEFT JOIN w USING (auction)
WHERE expires + INTERVAL 1 MINUTE < (SELECT max(log_time) FROM auction_events)
"""


@pytest.mark.parametrize("tables", ["odd_dir", "sf_mid"])
def test_one_batch(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(closing.live_auction_closing(spark, folder), folder, CLOSED_SQL)


def test_several_batches_and_a_restart(spark, odd_dir, scratch):
    events = spark.read.parquet(f"{odd_dir}/auction_events.parquet")
    events.repartitionByRange(7, "log_time").sortWithinPartitions("log_time", "record_id").write.parquet(f"{scratch}/parts")
    parts = sorted(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".parquet"))
    topic = f"{scratch}/tables/auction_events.parquet"
    os.makedirs(topic)
    seen = 0
    for some in (parts[:4], parts[4:]):
        for name in some:
            shutil.copy(f"{scratch}/parts/{name}", topic)
            arrived = 1_700_000_000 + parts.index(name)   # files are streamed by age, and copies can share a time
            os.utime(f"{topic}/{name}", (arrived, arrived))
        got = closing.live_auction_closing(spark, f"{scratch}/tables", folder=f"{scratch}/run", max_files_per_trigger=1)
        assert got.count() > seen   # results come out while the topic is still running
        seen = got.count()
    batches = spark.read.parquet(f"{scratch}/run/rows").select("batch_id").distinct().count()
    assert batches > 4, batches
    assert_same_rows(got, odd_dir, CLOSED_SQL)


def _topic(rows):
    """Topic records from ``rows`` with record_id, log second, and auction or bid fields."""
    def entity(fields, kind):
        return F.when(F.col("tag") == kind, F.struct(*[
            F.expr(fields.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in schemas.TOPIC[("auction", "bid")[kind - 1]].dataType]))

    return rows.select("record_id", F.lit(0).alias("topic_partition"), F.timestamp_seconds("log").alias("log_time"),
                       F.col("tag").alias("event_type"), F.lit(None).cast(schemas.PERSON).alias("person"),
                       entity({"id": "auction", "seller": "person", "expires": "timestamp_seconds(at)"}, 1).alias("auction"),
                       entity({"auction": "auction", "bidder": "person", "price": "price", "date_time": "timestamp_seconds(at)"}, 2)
                       .alias("bid"))


def test_records_of_one_time_split_over_batches(spark, scratch):
    columns = "record_id long, log long, tag int, auction long, person long, at long, price long"
    batches = [
        [(9, 100, 1, 7, 50, 300, None), (4, 100, 2, 7, 60, 99, 10)],
        [(3, 100, 1, 7, 51, 200, None), (4, 100, 2, 7, 60, 99, 10), (5, 110, 2, 7, 61, 250, 90)],   # 3 is the auction's first record
        [(6, 260, 2, 7, 62, 150, 80), (8, 261, 1, 7, 52, 400, None), (10, 262, 2, 7, 63, 150, 70)],
    ]
    for number, rows in enumerate(batches):
        closing.close_auctions(closing.closing_records(_topic(spark.createDataFrame(rows, columns))), number, scratch)
    got = spark.read.parquet(f"{scratch}/rows").select("auction", "seller", "bids", "bidder", "batch_id").collect()
    assert [tuple(r) for r in got] == [(7, 51, 1, 60, 2)]


def test_many_auctions_close_quickly(spark, scratch):
    n = 40_000
    rows = spark.range(3 * n + 1).selectExpr(
        "id AS record_id", f"CASE WHEN id = {3 * n} THEN 1000 ELSE id div {n} END AS log",
        f"CASE WHEN id < {n} THEN 1 ELSE 2 END AS tag", f"id % {n} AS auction", "id AS person",
        f"CASE WHEN id < {n} THEN 100 ELSE 1 END AS at", "id AS price")
    _topic(rows).write.parquet(f"{scratch}/auction_events.parquet")
    start = time.monotonic()
    got = closing.live_auction_closing(spark, scratch)
    assert got.where(F.col("bids") == 2).count() == n
    assert time.monotonic() - start < 60
