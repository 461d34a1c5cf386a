"""Analytic jobs over the event topic: bids, sellers, entities and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to, seconds_between
from gavel.operators import bids as b
from gavel.operators.entities import latest_auctions, latest_persons, person_versions
from gavel.operators.events import event_time_column, payload_missing_column
from gavel.operators.matching import local_auctions, local_sellers, match_sellers
from gavel.sources.tables import distinct_records, read_topic

_T = "(SELECT DISTINCT * FROM auction_events)"
_BIDS = f"""(SELECT record_id, bid.auction AS auction, bid.bidder AS bidder, bid.price AS price,
                    date_trunc('millisecond', bid.date_time) AS date_time,
                    CAST(CAST(bid.price AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3)) AS cprice
             FROM {_T} WHERE event_type = 2 AND bid IS NOT NULL)"""
_AUCTIONS = f"""(SELECT record_id, log_time, auction.id AS id, auction.seller AS seller,
                        auction.category AS category,
                        date_trunc('millisecond', auction.date_time) AS date_time,
                        date_trunc('millisecond', auction.expires) AS expires
                 FROM {_T} WHERE event_type = 1)"""
_REF = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                ORDER BY date_time DESC NULLS LAST, record_id DESC) AS rn
            FROM {_AUCTIONS} WHERE id IS NOT NULL) WHERE rn = 1)"""
_REF_EXPIRING = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                ORDER BY date_time DESC NULLS LAST, record_id DESC) AS rn
            FROM {_AUCTIONS} WHERE id IS NOT NULL AND expires IS NOT NULL) WHERE rn = 1)"""


def auction_bid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids per auction with converted price totals, with the auction's seller and category."""
    return b.bid_summary(read_topic(spark, tables_dir))


AUCTION_BID_SUMMARY_SQL = f"""
SELECT x.auction, count(*) AS bids, count(DISTINCT x.bidder) AS bidders,
       CAST(sum(x.cprice) AS DECIMAL(38,3)) AS total_price, max(x.cprice) AS max_price,
       any_value(r.seller) AS seller, any_value(r.category) AS category
FROM {_BIDS} x LEFT JOIN {_REF} r ON x.auction = r.id
WHERE x.auction IS NOT NULL GROUP BY x.auction
"""


def auction_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each auction's highest bid placed at or before it expired."""
    return b.winners(read_topic(spark, tables_dir))


AUCTION_WINNER_SQL = f"""
SELECT auction, bidder, cprice AS price, bid_time FROM (
  SELECT x.auction, x.bidder, x.cprice, x.date_time AS bid_time,
         row_number() OVER (PARTITION BY x.auction ORDER BY x.price DESC, x.date_time ASC,
                            x.bidder ASC NULLS LAST) AS rn
  FROM {_BIDS} x JOIN {_REF_EXPIRING} r ON x.auction = r.id
  WHERE x.price IS NOT NULL AND x.date_time IS NOT NULL AND x.date_time <= r.expires)
WHERE rn = 1
"""


def seller_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and closing hour, the converted winning prices of their auctions.

    ``price_change`` compares the hour's mean winning price with the seller's
    previous hour that had sales; a seller whose prices keep climbing across
    hours is a lead for the shill-bidding check.
    """
    return b.seller_price_trends(read_topic(spark, tables_dir))


SELLER_PRICE_TREND_SQL = f"""
WITH w AS (
  SELECT auction, seller, expires, price AS p FROM (
    SELECT x.auction, r.seller, r.expires, x.price,
           row_number() OVER (PARTITION BY x.auction ORDER BY x.price DESC, x.date_time ASC,
                              x.bidder ASC NULLS LAST) AS rn
    FROM {_BIDS} x JOIN {_REF_EXPIRING} r ON x.auction = r.id
    WHERE x.price IS NOT NULL AND x.date_time IS NOT NULL AND x.date_time <= r.expires)
  WHERE rn = 1 AND seller IS NOT NULL),
h AS (
  SELECT seller, date_trunc('hour', expires) AS hour, count(*) AS auctions,
         sum(p::HUGEINT * 908) AS t, min(p) AS lo, max(p) AS hi
  FROM w GROUP BY ALL),
m AS (
  SELECT seller, hour, auctions,
         CAST((CASE WHEN t < 0 THEN '-' ELSE '' END)
              || (((2 * abs(t) + auctions) // (2 * auctions)) // 1000)::VARCHAR || '.'
              || lpad((((2 * abs(t) + auctions) // (2 * auctions)) % 1000)::VARCHAR, 3, '0')
              AS DECIMAL(38,3)) AS avg_price,
         CAST(CAST(lo AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3)) AS min_price,
         CAST(CAST(hi AS DECIMAL(20,0)) * 0.908 AS DECIMAL(23,3)) AS max_price
  FROM h)
SELECT seller, hour, auctions, avg_price, min_price, max_price,
       lag(avg_price) OVER (PARTITION BY seller ORDER BY hour) AS prev_avg_price,
       CAST(avg_price - lag(avg_price) OVER (PARTITION BY seller ORDER BY hour)
            AS DECIMAL(38,3)) AS price_change
FROM m
"""


def price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted bid prices per auction category (unknown auctions form the null group)."""
    return b.category_prices(read_topic(spark, tables_dir))


PRICE_BY_CATEGORY_SQL = f"""
SELECT r.category, count(*) AS bids,
       CASE WHEN count(x.cprice) > 0 THEN CAST(
         (CASE WHEN sum(x.price::HUGEINT) < 0 THEN '-' ELSE '' END)
         || (((2 * abs(sum(x.price::HUGEINT * 908)) + count(x.cprice))
              // (2 * count(x.cprice))) // 1000)::VARCHAR || '.'
         || lpad((((2 * abs(sum(x.price::HUGEINT * 908)) + count(x.cprice))
              // (2 * count(x.cprice))) % 1000)::VARCHAR, 3, '0')
         AS DECIMAL(38,3)) END AS avg_price,
       min(x.cprice) AS min_price, max(x.cprice) AS max_price
FROM {_BIDS} x LEFT JOIN {_REF} r ON x.auction = r.id
WHERE x.auction IS NOT NULL GROUP BY r.category
"""


def bid_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of converted prices per category."""
    return b.category_quantiles(read_topic(spark, tables_dir))


def top_auctions_by_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty auctions with the most bids."""
    return b.top_auctions(read_topic(spark, tables_dir))


TOP_AUCTIONS_BY_BIDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bids DESC, auction) AS INTEGER) AS rank, auction, bids
FROM (SELECT auction, count(*) AS bids FROM {_BIDS} WHERE auction IS NOT NULL GROUP BY auction)
ORDER BY bids DESC, auction LIMIT 20
"""


def top_local_sellers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten sellers with the most matched local category-10 auctions."""
    topic = read_topic(spark, tables_dir)
    persons = local_sellers(topic, keep=["record_id"])
    pairs = match_sellers(local_auctions(topic), persons, clock=F.lit(None).cast("timestamp"),
                          extra=[F.col("p.id").alias("seller"),
                                 F.col("p.date_time").alias("p_time"),
                                 F.col("p.record_id").alias("p_record")])
    per = pairs.groupBy("seller").agg(
        F.count_distinct("id").alias("matched"),
        F.max(F.struct(F.col("p_time").isNotNull(), F.col("p_time"), F.col("p_record"),
                       F.col("name"))).alias("_n"),
    )
    top = per.orderBy(F.col("matched").desc(), F.col("seller").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("matched").desc(), F.col("seller").asc()))
    return top.select(rank.cast("int").alias("rank"), "seller", F.col("_n.name").alias("name"),
                      "matched")


TOP_LOCAL_SELLERS_SQL = f"""
WITH p AS (SELECT record_id, person.id AS id, person.name AS name,
                  date_trunc('millisecond', person.date_time) AS t
           FROM {_T} WHERE event_type = 0 AND person.state IN ('or', 'id', 'ca')),
a AS (SELECT auction.id AS id, auction.seller AS seller FROM {_T}
      WHERE event_type = 1 AND auction.category = 10),
m AS (SELECT p.id AS seller, a.id AS auction, p.name, p.t, p.record_id FROM a JOIN p ON a.seller = p.id),
g AS (SELECT seller, count(DISTINCT auction) AS matched,
             arg_max(name, (t IS NOT NULL, t, record_id)) AS name FROM m GROUP BY seller)
SELECT CAST(row_number() OVER (ORDER BY matched DESC, seller) AS INTEGER) AS rank, seller, name, matched
FROM g ORDER BY matched DESC, seller LIMIT 10
"""


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated the topic is on its heaviest key, per entity key column."""
    return b.key_skew(read_topic(spark, tables_dir))


def distinct_bidders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bidders per auction (HyperLogLog++), with exact bid counts."""
    return b.distinct_bidders(read_topic(spark, tables_dir))


def heavy_hitter_auctions_approx(spark: SparkSession, tables_dir: str,
                                 share: float = 0.01) -> DataFrame:
    """Auctions drawing at least ``share`` of all bids.

    Bid counts per auction are computed once and checkpointed; the total is
    read from that small table and the threshold applied to it.  Counts are
    exact, so no auction is missed or falsely included.
    """
    from gavel import workspace

    workspace.checkpoint_root(spark)
    counts = b.auction_bid_counts(read_topic(spark, tables_dir)).checkpoint(eager=True)
    total = counts.agg(F.sum("bids")).first()[0] or 0
    return counts.where(F.col("bids") >= F.lit(share * total)).select(
        "auction", F.col("bids").alias("bids_approx"))


def state_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person states that match a local state only after trimming or folding case."""
    return b.spelling_variants(read_topic(spark, tables_dir))


STATE_SPELLING_REPORT_SQL = f"""
SELECT person.state AS state, lower(trim(person.state)) AS normalised, count(*) AS persons,
       count(DISTINCT person.id) AS distinct_ids
FROM {_T} WHERE event_type = 0 AND lower(trim(person.state)) IN ('or', 'id', 'ca')
  AND person.state <> lower(trim(person.state))
GROUP BY 1, 2
"""


def person_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each person and how many versions were sent."""
    return latest_persons(read_topic(spark, tables_dir))


PERSON_LATEST_SQL = f"""
SELECT id, name, emailAddress, creditCard, city, state, date_time, versions FROM (
  SELECT person.id AS id, person.name AS name, person.emailAddress AS emailAddress,
         person.creditCard AS creditCard, person.city AS city, person.state AS state,
         date_trunc('millisecond', person.date_time) AS date_time,
         count(*) OVER (PARTITION BY person.id) AS versions,
         row_number() OVER (PARTITION BY person.id ORDER BY person.date_time DESC NULLS LAST,
                            log_time DESC, record_id DESC) AS rn
  FROM {_T} WHERE event_type = 0 AND person.id IS NOT NULL)
WHERE rn = 1
"""


def auction_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each auction and how many versions were sent."""
    return latest_auctions(read_topic(spark, tables_dir))


AUCTION_LATEST_SQL = f"""
SELECT id, itemName, initial_bid, reserve, date_time, expires, seller, category, versions FROM (
  SELECT auction.id AS id, auction.itemName AS itemName, auction.initial_bid AS initial_bid,
         auction.reserve AS reserve, date_trunc('millisecond', auction.date_time) AS date_time,
         date_trunc('millisecond', auction.expires) AS expires, auction.seller AS seller,
         auction.category AS category,
         count(*) OVER (PARTITION BY auction.id) AS versions,
         row_number() OVER (PARTITION BY auction.id ORDER BY auction.date_time DESC NULLS LAST,
                            log_time DESC, record_id DESC) AS rn
  FROM {_T} WHERE event_type = 1 AND auction.id IS NOT NULL)
WHERE rn = 1
"""


def person_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's versions of (name, city, state) with validity intervals."""
    from gavel import workspace

    workspace.checkpoint_root(spark)
    return person_versions(read_topic(spark, tables_dir))


PERSON_HISTORY_SQL = f"""
WITH r AS (SELECT record_id, log_time, person.id AS id, person.name AS name,
                  person.city AS city, person.state AS state,
                  date_trunc('millisecond', person.date_time) AS t
           FROM {_T} WHERE event_type = 0 AND person.id IS NOT NULL
             AND person.date_time IS NOT NULL),
l AS (SELECT *, lag(struct_pack(name, city, state)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY id ORDER BY t, log_time, record_id)),
s AS (SELECT * FROM l WHERE rn = 1
      OR prev IS DISTINCT FROM struct_pack(name := name, city := city, state := state))
SELECT id, t AS valid_from,
       lead(t) OVER (PARTITION BY id ORDER BY t, log_time, record_id) AS valid_to,
       name, city, state
FROM s
"""


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to sellers, bidders and auctions that the topic never describes."""
    return b.dangling_references(read_topic(spark, tables_dir))


REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT person.id AS id FROM {_T} WHERE event_type = 0 AND person.id IS NOT NULL),
a AS (SELECT auction.id AS id, auction.seller AS seller FROM {_T} WHERE event_type = 1),
x AS (SELECT bid.auction AS auction, bid.bidder AS bidder FROM {_T}
      WHERE event_type = 2 AND bid IS NOT NULL)
SELECT 'auction_null_seller' AS check_name, count(*) AS rows, 0::BIGINT AS distinct_refs
  FROM a WHERE seller IS NULL
UNION ALL SELECT 'auction_unknown_seller', count(*), count(DISTINCT seller) FROM a
  WHERE seller IS NOT NULL AND seller NOT IN (SELECT id FROM p)
UNION ALL SELECT 'bid_null_auction', count(*), 0 FROM x WHERE auction IS NULL
UNION ALL SELECT 'bid_unknown_auction', count(*), count(DISTINCT auction) FROM x
  WHERE auction IS NOT NULL AND auction NOT IN (SELECT id FROM a WHERE id IS NOT NULL)
UNION ALL SELECT 'bid_null_bidder', count(*), 0 FROM x WHERE bidder IS NULL
UNION ALL SELECT 'bid_unknown_bidder', count(*), count(DISTINCT bidder) FROM x
  WHERE bidder IS NOT NULL AND bidder NOT IN (SELECT id FROM p)
"""


def bids_after_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids placed after their auction had expired."""
    return b.late_bids(read_topic(spark, tables_dir))


BIDS_AFTER_EXPIRY_SQL = f"""
SELECT x.record_id, x.auction, x.bidder, x.date_time AS bid_time, r.expires,
       (epoch_us(x.date_time) - epoch_us(r.expires)) / 1000000.0 AS late_seconds
FROM {_BIDS} x JOIN {_REF_EXPIRING} r ON x.auction = r.id
WHERE x.date_time IS NOT NULL AND x.date_time > r.expires
"""


def seller_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and hour: auctions listed, bids received and distinct bidders."""
    return b.seller_hours(read_topic(spark, tables_dir))


SELLER_ACTIVITY_HOURLY_SQL = f"""
WITH a AS (SELECT id, seller, date_time FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_time DESC NULLS LAST,
                                          log_time DESC, record_id DESC) AS rn
             FROM {_AUCTIONS} WHERE id IS NOT NULL) WHERE rn = 1 AND seller IS NOT NULL),
l AS (SELECT seller, date_trunc('hour', date_time) AS hour, count(*) AS auctions FROM a
      WHERE date_time IS NOT NULL GROUP BY ALL),
r AS (SELECT a.seller, date_trunc('hour', x.date_time) AS hour, count(*) AS bids,
             count(DISTINCT x.bidder) AS bidders
      FROM {_BIDS} x JOIN a ON x.auction = a.id WHERE x.date_time IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.seller, r.seller) AS seller, coalesce(l.hour, r.hour) AS hour,
       coalesce(l.auctions, 0) AS auctions, coalesce(r.bids, 0) AS bids,
       coalesce(r.bidders, 0) AS bidders
FROM l FULL OUTER JOIN r ON l.seller = r.seller AND l.hour = r.hour
"""


def record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic with records landed twice kept once."""
    return distinct_records(read_topic(spark, tables_dir))


RECORD_DEDUP_SQL = "SELECT DISTINCT * FROM auction_events"


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids landed more than once, with their number of copies."""
    counts = read_topic(spark, tables_dir).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id, count(*) AS copies FROM auction_events GROUP BY record_id HAVING count(*) >= 2
"""


def event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, missing payloads and missing event times per tag."""
    rows = distinct_records(read_topic(spark, tables_dir).select(
        "record_id", "event_type", payload_missing_column().alias("missing"),
        event_time_column().isNull().alias("no_time")))
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("missing").alias("missing_payload"),
        F.count_if("no_time").alias("null_event_time"),
    )


EVENT_TYPE_PROFILE_SQL = f"""
SELECT event_type, count(*) AS records,
       count(*) FILTER (WHERE CASE WHEN event_type = 0 THEN person IS NULL
                                   WHEN event_type = 1 THEN auction IS NULL
                                   ELSE bid IS NULL END) AS missing_payload,
       count(*) FILTER (WHERE CASE WHEN event_type = 0 THEN person.date_time
                                   WHEN event_type = 1 THEN auction.date_time
                                   ELSE bid.date_time END IS NULL) AS null_event_time
FROM {_T} GROUP BY event_type
"""


def late_event_report(spark: SparkSession, tables_dir: str, late_seconds: float = 60.0
                      ) -> DataFrame:
    """Per minute of append time and tag: records, late ones, early ones and the largest lag."""
    rows = distinct_records(read_topic(spark, tables_dir).select(
        "record_id", "log_time", "event_type", event_time_column().alias("t")))
    lag = seconds_between("log_time", "t")
    return rows.groupBy(floor_to("log_time", "minute").alias("log_minute"), "event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > late_seconds).alias("late"),
        F.count_if(F.col("t") > F.col("log_time")).alias("ahead"),
        F.max(lag).alias("max_lag_seconds"),
    )


LATE_EVENT_REPORT_SQL = f"""
WITH r AS (SELECT log_time, event_type,
                  date_trunc('millisecond', CASE WHEN event_type = 0 THEN person.date_time
                                                 WHEN event_type = 1 THEN auction.date_time
                                                 ELSE bid.date_time END) AS t
           FROM {_T})
SELECT date_trunc('minute', log_time) AS log_minute, event_type, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us(log_time) - epoch_us(t)) / 1e6 > 60) AS late,
       count(*) FILTER (WHERE t > log_time) AS ahead,
       max((epoch_us(log_time) - epoch_us(t)) / 1e6) AS max_lag_seconds
FROM r GROUP BY 1, 2
"""


KEY_SKEW_REPORT_SQL = f"""
WITH r AS (SELECT 'bid.auction' AS k, bid.auction AS v FROM {_T} WHERE event_type = 2 AND bid IS NOT NULL
           UNION ALL SELECT 'bid.bidder', bid.bidder FROM {_T} WHERE event_type = 2 AND bid IS NOT NULL
           UNION ALL SELECT 'auction.seller', auction.seller FROM {_T} WHERE event_type = 1
           UNION ALL SELECT 'person.id', person.id FROM {_T} WHERE event_type = 0),
c AS (SELECT k, v, count(*) AS n FROM r WHERE v IS NOT NULL GROUP BY ALL)
SELECT k AS key_column, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
       arg_max(v, (n, -v)) AS top_key, max(n) / sum(n) AS top_share
FROM c GROUP BY k
"""


def bids_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids, converted volume and distinct bidders per minute of event time."""
    from gavel.operators.windows import per_minute

    return per_minute(b.priced_bids_all(read_topic(spark, tables_dir)))


BIDS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', date_time) AS window_start, count(*) AS bids,
       CAST(sum(cprice) AS DECIMAL(38,3)) AS volume, count(DISTINCT bidder) AS bidders
FROM {_BIDS} WHERE date_time IS NOT NULL GROUP BY 1
"""


def bid_volume_sliding_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids and volume per auction over ten-minute windows sliding by a minute."""
    from gavel.operators.windows import sliding_volume

    return sliding_volume(b.priced_bids(read_topic(spark, tables_dir)))


BID_VOLUME_SLIDING_SQL = f"""
WITH x AS (SELECT * FROM {_BIDS} WHERE auction IS NOT NULL AND date_time IS NOT NULL),
w AS (SELECT x.*, date_trunc('minute', x.date_time) - to_minutes(k) AS window_start
      FROM x, range(0, 10) AS r(k))
SELECT auction, window_start, count(*) AS bids, CAST(sum(cprice) AS DECIMAL(38,3)) AS volume,
       max(cprice) AS max_price
FROM w GROUP BY 1, 2
"""


def bidder_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bidder's bids grouped into sessions ending after ten quiet minutes."""
    from gavel.operators.windows import sessions

    topic = read_topic(spark, tables_dir)
    return sessions(b.bid_view(topic, fields=["auction", "bidder", "date_time"]))


BIDDER_SESSIONS_SQL = f"""
WITH x AS (SELECT record_id, bidder, auction, date_time FROM {_BIDS}
           WHERE bidder IS NOT NULL AND date_time IS NOT NULL),
l AS (SELECT *, lag(date_time) OVER (PARTITION BY bidder ORDER BY date_time, record_id) AS prev
      FROM x),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_time - prev >= INTERVAL 10 MINUTE
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY bidder ORDER BY date_time, record_id) AS sid FROM l)
SELECT bidder, min(date_time) AS session_start, max(date_time) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS bids, count(DISTINCT auction) AS auctions
FROM s GROUP BY bidder, sid
"""
