"""Jobs about open auctions and their first bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import waiting
from gavel.sources.tables import read_topic


def peak_open_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of each category, to size jobs that must remember open auctions."""
    return waiting.most_open(read_topic(spark, tables_dir))


def time_to_first_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long auctions of each category wait for their first bid."""
    return waiting.first_bid_waits(read_topic(spark, tables_dir))


_LATEST = """
ev AS (SELECT DISTINCT * FROM auction_events),
a AS (SELECT auction.id AS auction, auction.category AS category, date_trunc('millisecond', auction.date_time) AS listed,
             date_trunc('millisecond', auction.expires) AS expires
      FROM ev WHERE event_type = 1 AND auction.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY auction.id ORDER BY date_trunc('millisecond', auction.date_time)
                                 DESC NULLS LAST, log_time DESC, record_id DESC) = 1)"""

# The most auctions are open at a moment when one is listed, so only those moments are tried.
PEAK_OPEN_AUCTIONS_SQL = f"""
WITH {_LATEST},
o AS (SELECT * FROM a WHERE listed <= expires),
m AS (SELECT x.category, x.listed AS moment, count(DISTINCT y.auction) AS n
      FROM o x JOIN o y ON x.category IS NOT DISTINCT FROM y.category AND x.listed BETWEEN y.listed AND y.expires
      GROUP BY ALL)
SELECT category, (SELECT count(*) FROM o WHERE o.category IS NOT DISTINCT FROM m.category) AS auctions,
       max(n) AS peak_open, arg_min(moment, (-n, moment)) AS peak_time
FROM m GROUP BY category
"""

TIME_TO_FIRST_BID_SQL = f"""
WITH {_LATEST},
f AS (SELECT a.auction, min(date_trunc('millisecond', bid.date_time)) AS first_bid
      FROM a JOIN ev ON ev.event_type = 2 AND ev.bid.auction = a.auction
                    AND date_trunc('millisecond', ev.bid.date_time) BETWEEN listed AND expires GROUP BY 1),
u AS (SELECT category, listed, first_bid,
             coalesce(first_bid, least(expires, (SELECT max(log_time) FROM auction_events))) AS until
      FROM a LEFT JOIN f USING (auction) WHERE listed IS NOT NULL AND expires IS NOT NULL),
w AS (SELECT category, (epoch_us(until) - epoch_us(listed)) // 60000000 AS minute, first_bid FROM u WHERE until >= listed),
g AS (SELECT category, minute, count(first_bid) AS first_bids FROM w GROUP BY ALL HAVING count(first_bid) > 0),
h AS (SELECT g.category, g.minute, first_bids, count(*) AS waiting
      FROM g JOIN w ON w.category IS NOT DISTINCT FROM g.category AND w.minute >= g.minute GROUP BY ALL)
SELECT category, minute, waiting, first_bids,
       product(1 - first_bids / waiting) OVER (PARTITION BY category ORDER BY minute) AS share_without_bid
FROM h
"""
