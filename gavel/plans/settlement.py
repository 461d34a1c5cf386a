"""Jobs about the end of auctions and who buys from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import workspace
from gavel.functions.money import convert_price
from gavel.operators import settlement as s
from gavel.sources.tables import read_topic


def auction_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed auctions: sold, reserve not met or no bids, with seller and buyer to contact."""
    return s.settlements(read_topic(spark, tables_dir))


def outbid_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice for each bid that took an auction's lead from another bidder."""
    workspace.checkpoint_root(spark)
    leads = s.lead_changes(read_topic(spark, tables_dir))
    return leads.withColumns({c: convert_price(c) for c in ("price", "outbid_price")})


def local_bid_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bids that come from the seller's own state, by where both lived at the time."""
    return s.local_shares(read_topic(spark, tables_dir))


_COUNTING = """
ev AS (SELECT DISTINCT * FROM auction_events),
listed AS (SELECT record_id, log_time, auction.id AS auction, auction.seller AS seller, auction.reserve AS reserve,
                  date_trunc('millisecond', auction.date_time) AS listed_at,
                  date_trunc('millisecond', auction.expires) AS expires
           FROM ev WHERE event_type = 1 AND auction.id IS NOT NULL),
a AS (SELECT * FROM listed WHERE expires IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY auction ORDER BY listed_at DESC NULLS LAST, record_id DESC) = 1),
b AS (SELECT record_id, bid.auction AS auction, bid.bidder AS bidder, bid.price AS price,
             date_trunc('millisecond', bid.date_time) AS bid_time
      FROM ev WHERE event_type = 2 AND bid IS NOT NULL),
counting AS (SELECT b.* FROM b JOIN a USING (auction) WHERE bid_time <= expires AND price IS NOT NULL)"""


def _converted(price: str) -> str:
    return f"CAST(CAST({price} AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3))"


AUCTION_SETTLEMENT_SQL = f"""
WITH {_COUNTING},
won AS (SELECT auction, bidder, price FROM counting
        QUALIFY row_number() OVER (PARTITION BY auction ORDER BY price DESC, bid_time, bidder NULLS LAST) = 1),
p AS (SELECT person.id AS id, person.name AS name, person.emailAddress AS email
      FROM ev WHERE event_type = 0 AND person.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY person.id ORDER BY
          date_trunc('millisecond', person.date_time) DESC NULLS LAST, log_time DESC, record_id DESC) = 1)
SELECT a.auction, CASE WHEN won.price IS NULL THEN 'no_bids' WHEN won.price < a.reserve THEN 'reserve_not_met'
                       ELSE 'sold' END AS outcome,
       a.seller, s.name AS seller_name, s.email AS seller_email,
       won.bidder, w.name AS bidder_name, w.email AS bidder_email, {_converted("won.price")} AS price
FROM a LEFT JOIN won USING (auction) LEFT JOIN p s ON s.id = a.seller LEFT JOIN p w ON w.id = won.bidder
WHERE a.expires <= (SELECT max(log_time) FROM auction_events)
"""

OUTBID_NOTICES_SQL = f"""
WITH {_COUNTING},
best AS (SELECT *, max(price) OVER (PARTITION BY auction ORDER BY bid_time, record_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
         FROM counting WHERE bidder IS NOT NULL),
steps AS (SELECT *, lag(bidder) OVER w AS outbid_bidder, lag(price) OVER w AS outbid
          FROM best WHERE top IS NULL OR price > top WINDOW w AS (PARTITION BY auction ORDER BY bid_time, record_id))
SELECT record_id, auction, bidder, {_converted("price")} AS price, bid_time, outbid_bidder,
       {_converted("outbid")} AS outbid_price
FROM steps WHERE bidder <> outbid_bidder
"""

LOCAL_BID_SHARE_SQL = f"""
WITH {_COUNTING},
latest AS (SELECT auction, seller FROM listed
           QUALIFY row_number() OVER (PARTITION BY auction
                                      ORDER BY listed_at DESC NULLS LAST, log_time DESC, record_id DESC) = 1),
p AS (SELECT person.id AS id, person.state AS state, date_trunc('millisecond', person.date_time) AS since
      FROM ev WHERE event_type = 0 AND person.id IS NOT NULL AND person.date_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY person.id, date_trunc('millisecond', person.date_time)
                                 ORDER BY log_time DESC, record_id DESC) = 1),
x AS (SELECT b.bidder, latest.seller, bid_time FROM b JOIN latest USING (auction)
      WHERE bid_time IS NOT NULL AND latest.seller IS NOT NULL),
y AS (SELECT x.*, p.state AS seller_state FROM x ASOF LEFT JOIN p ON x.seller = p.id AND x.bid_time >= p.since),
z AS (SELECT y.*, p.state AS bidder_state FROM y ASOF LEFT JOIN p ON y.bidder = p.id AND y.bid_time >= p.since),
c AS (SELECT seller_state, count(*) AS bids, count(*) FILTER (WHERE bidder_state = seller_state) AS local_bids,
             count(*) FILTER (WHERE bidder_state IS NULL) AS unknown_bids FROM z GROUP BY seller_state)
SELECT *, CASE WHEN bids > unknown_bids THEN local_bids / (bids - unknown_bids) END AS local_share FROM c
"""
