"""Bid, entity and topic-health jobs against SQL; sketches against exact values."""

from __future__ import annotations

import math

import pytest

from gavel.plans import analytics as an
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    ("auction_bid_summary", an.auction_bid_summary, an.AUCTION_BID_SUMMARY_SQL),
    ("auction_winner", an.auction_winner, an.AUCTION_WINNER_SQL),
    ("price_by_category", an.price_by_category, an.PRICE_BY_CATEGORY_SQL),
    ("seller_price_trend", an.seller_price_trend, an.SELLER_PRICE_TREND_SQL),
    ("top_auctions_by_bids", an.top_auctions_by_bids, an.TOP_AUCTIONS_BY_BIDS_SQL),
    ("top_local_sellers", an.top_local_sellers, an.TOP_LOCAL_SELLERS_SQL),
    ("state_spelling_report", an.state_spelling_report, an.STATE_SPELLING_REPORT_SQL),
    ("person_latest", an.person_latest, an.PERSON_LATEST_SQL),
    ("auction_latest", an.auction_latest, an.AUCTION_LATEST_SQL),
    ("person_history", an.person_history, an.PERSON_HISTORY_SQL),
    ("referential_integrity_report", an.referential_integrity_report,
     an.REFERENTIAL_INTEGRITY_REPORT_SQL),
    ("bids_after_expiry", an.bids_after_expiry, an.BIDS_AFTER_EXPIRY_SQL),
    ("seller_activity_hourly", an.seller_activity_hourly, an.SELLER_ACTIVITY_HOURLY_SQL),
    ("record_dedup", an.record_dedup, an.RECORD_DEDUP_SQL),
    ("duplicate_record_report", an.duplicate_record_report, an.DUPLICATE_RECORD_REPORT_SQL),
    ("event_type_profile", an.event_type_profile, an.EVENT_TYPE_PROFILE_SQL),
    ("late_event_report", an.late_event_report, an.LATE_EVENT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_key_skew(spark, odd_dir, sf_mid):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(an.key_skew_report(spark, tables), tables, an.KEY_SKEW_REPORT_SQL)


_EXACT_BIDDERS = """
SELECT bid.auction, count(*) AS bids, count(DISTINCT bid.bidder) AS bidders
FROM (SELECT DISTINCT * FROM auction_events)
WHERE event_type = 2 AND bid IS NOT NULL AND bid.auction IS NOT NULL GROUP BY 1
"""


def test_distinct_bidders_within_bounds(spark, sf_mid):
    got = {r["auction"]: r for r in an.distinct_bidders_approx(spark, sf_mid).collect()}
    _, exact = duckdb_rows(sf_mid, _EXACT_BIDDERS)
    assert len(got) == len(exact)
    big = [e for e in exact if e[2] > 100]
    good = sum(1 for a, _, d in big if abs(got[a]["bidders_approx"] - d) <= 0.05 * d)
    assert good >= 0.95 * len(big)
    for a, n, d in exact:
        assert got[a]["bids"] == n
        if d <= 10:
            assert abs(got[a]["bidders_approx"] - d) <= 1


def test_heavy_hitters_bounds(spark, sf_mid):
    got = {r["auction"]: r["bids_approx"] for r in
           an.heavy_hitter_auctions_approx(spark, sf_mid).collect()}
    _, exact = duckdb_rows(sf_mid, _EXACT_BIDDERS)
    total = sum(e[1] for e in exact)
    for a, n, _ in exact:
        if n >= 0.01 * total:
            assert a in got
        if n < 0.005 * total:
            assert a not in got
        if a in got:
            assert abs(got[a] - n) <= 0.005 * total
    assert got


def test_price_quantiles_within_rank_bounds(spark, odd_dir):
    got = {r["category"]: r for r in an.bid_price_quantiles_approx(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, f"""
        SELECT r.category, list(x.cprice::DOUBLE)
        FROM {an._BIDS} x LEFT JOIN {an._REF} r ON x.auction = r.id
        WHERE x.auction IS NOT NULL AND x.cprice IS NOT NULL GROUP BY r.category""")
    assert len(got) == len(rows)
    for cat, values in rows:
        values = sorted(values)
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[cat][col] <= values[hi - 1]


@pytest.mark.parametrize("name,job,sql", [
    ("bids_per_minute", an.bids_per_minute, an.BIDS_PER_MINUTE_SQL),
    ("bid_volume_sliding", an.bid_volume_sliding_batch, an.BID_VOLUME_SLIDING_SQL),
    ("bidder_sessions", an.bidder_sessions, an.BIDDER_SESSIONS_SQL),
], ids=["bids_per_minute", "bid_volume_sliding", "bidder_sessions"])
def test_windows_against_sql(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
