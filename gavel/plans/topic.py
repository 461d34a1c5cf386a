"""Jobs over the landed event topic: views, price conversion and the seller match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import workspace
from gavel.functions.money import convert_price
from gavel.operators.events import auction_view, bid_view, event_times, person_view
from gavel.operators.matching import MATCH_BOUND, local_item_suggestions
from gavel.operators.sample import linked_sample
from gavel.sources.tables import read_topic

# DuckDB: the topic with landed copies removed (copies are identical rows).
_DISTINCT_TOPIC = "(SELECT DISTINCT * FROM auction_events)"


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event time, chosen by its tag."""
    return event_times(read_topic(spark, tables_dir))


EVENT_TIME_SQL = f"""
SELECT record_id, event_type,
       date_trunc('millisecond', CASE WHEN event_type = 0 THEN person.date_time
                                      WHEN event_type = 1 THEN auction.date_time
                                      ELSE bid.date_time END) AS date_time
FROM {_DISTINCT_TOPIC}
"""


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person record of the topic, flattened."""
    return person_view(read_topic(spark, tables_dir))


PERSON_VIEW_SQL = f"""
SELECT person.id AS id, person.name AS name, person.emailAddress AS emailAddress,
       person.creditCard AS creditCard, person.city AS city, person.state AS state,
       date_trunc('millisecond', person.date_time) AS date_time, person.extra AS extra
FROM {_DISTINCT_TOPIC} WHERE event_type = 0
"""


def auction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every auction record of the topic, flattened."""
    return auction_view(read_topic(spark, tables_dir))


AUCTION_VIEW_SQL = f"""
SELECT auction.id AS id, auction.itemName AS itemName, auction.description AS description,
       auction.initial_bid AS initial_bid, auction.reserve AS reserve,
       date_trunc('millisecond', auction.date_time) AS date_time,
       date_trunc('millisecond', auction.expires) AS expires,
       auction.seller AS seller, auction.category AS category, auction.extra AS extra
FROM {_DISTINCT_TOPIC} WHERE event_type = 1
"""


def bid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid record of the topic with a bid struct, flattened."""
    return bid_view(read_topic(spark, tables_dir))


BID_VIEW_SQL = f"""
SELECT bid.auction AS auction, bid.bidder AS bidder, bid.price AS price,
       bid.channel AS channel, bid.url AS url,
       date_trunc('millisecond', bid.date_time) AS date_time, bid.extra AS extra
FROM {_DISTINCT_TOPIC} WHERE event_type = 2 AND bid IS NOT NULL
"""


def converted_bids(topic: DataFrame) -> DataFrame:
    """Bids with their price converted at the fixed rate (batch or streaming topic)."""
    bids = bid_view(topic, fields=["auction", "bidder", "price", "date_time", "extra"])
    return bids.select(
        "auction", "bidder",
        convert_price("price").alias("price"),
        F.col("date_time").alias("dateTime"),
        "extra",
    )


def currency_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid's price converted at the fixed rate, as an exact decimal."""
    return converted_bids(read_topic(spark, tables_dir))


CURRENCY_CONVERSION_SQL = f"""
SELECT bid.auction AS auction, bid.bidder AS bidder,
       CAST(CAST(bid.price AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3)) AS price,
       date_trunc('millisecond', bid.date_time) AS dateTime, bid.extra AS extra
FROM {_DISTINCT_TOPIC} WHERE event_type = 2 AND bid IS NOT NULL
"""


def local_item_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-10 auctions matched to sellers in or, id or ca; no time bound."""
    return local_item_suggestions(read_topic(spark, tables_dir))


LOCAL_ITEM_SUGGESTION_SQL = f"""
WITH ev AS {_DISTINCT_TOPIC},
p AS (SELECT person.id AS id, person.name AS name, person.city AS city, person.state AS state
      FROM ev WHERE event_type = 0 AND person.state IN ('or', 'id', 'ca')),
a AS (SELECT auction.id AS id, auction.seller AS seller,
             date_trunc('millisecond', auction.date_time) AS date_time
      FROM ev WHERE event_type = 1 AND auction.category = 10)
SELECT p.name, p.city, p.state, a.id, a.date_time AS auction_date_time,
       now() AS processing_time
FROM a JOIN p ON a.seller = p.id
"""


def local_item_suggestion_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller match keeping auctions within four minutes of the person record."""
    return local_item_suggestions(read_topic(spark, tables_dir), bound=MATCH_BOUND)


LOCAL_ITEM_SUGGESTION_BOUNDED_SQL = f"""
WITH ev AS {_DISTINCT_TOPIC},
p AS (SELECT person.id AS id, person.name AS name, person.city AS city, person.state AS state,
             date_trunc('millisecond', person.date_time) AS date_time
      FROM ev WHERE event_type = 0 AND person.state IN ('or', 'id', 'ca')),
a AS (SELECT auction.id AS id, auction.seller AS seller,
             date_trunc('millisecond', auction.date_time) AS date_time
      FROM ev WHERE event_type = 1 AND auction.category = 10)
SELECT p.name, p.city, p.state, a.id, a.date_time AS auction_date_time,
       now() AS processing_time
FROM a JOIN p ON a.seller = p.id
 AND a.date_time BETWEEN p.date_time - INTERVAL 4 MINUTE AND p.date_time + INTERVAL 4 MINUTE
"""


def linked_topic_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the topic as a test copy: chosen auctions with their sellers, bids and bidders."""
    workspace.checkpoint_root(spark)
    return linked_sample(read_topic(spark, tables_dir))
