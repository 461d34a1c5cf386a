"""Open auctions and first bids against SQL and a hand-computed curve."""

from __future__ import annotations

import datetime as dt

import pytest

from gavel import schemas
from gavel.operators.waiting import first_bid_waits, most_open
from gavel.plans import waiting
from tests.helpers import assert_same_rows

START = dt.datetime(2026, 1, 1)


def _topic(spark, auctions, bids):
    """Auctions as (listed, expires) and bids as (auction, time), in minutes; all logged within 30 minutes."""
    rows = []
    for i, (listed, expires) in enumerate(auctions):
        rows.append((len(rows), 0, START, 1, None, (
            i, None, None, None, None, START + dt.timedelta(minutes=listed), START + dt.timedelta(minutes=expires), 1,
            None, None), None))
    for auction, time in bids:
        rows.append((len(rows), 0, START + dt.timedelta(minutes=30), 2, None, None,
                     (auction, 1, 1, None, None, START + dt.timedelta(minutes=time), None)))
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_waits_by_hand(spark):
    # Waits: 2 and 2 (bids), 5 (expired), 7 (bid), 20 (end of the topic); the last auction begins after it.
    topic = _topic(spark, [(0, 60), (1, 60), (0, 5), (3, 60), (10, 60), (40, 60)], [(0, 2.5), (0, 9), (1, 3), (3, 10), (2, 6)])
    got = [tuple(r) for r in first_bid_waits(topic).orderBy("minute").collect()]
    assert got == [(None, 2, 5, 2, pytest.approx(0.6)), (None, 7, 2, 1, pytest.approx(0.3))]


def test_expiry_and_listing_in_the_same_millisecond_overlap(spark):
    topic = _topic(spark, [(0, 5), (5, 9), (5.001, 9), (100, 200), (150, 160), (160, 170), (8, 7)], [])
    got = most_open(topic).collect()
    assert [tuple(r) for r in got] == [(None, 6, 3, START + dt.timedelta(minutes=160))]


def test_jobs_match_sql(spark, odd_dir, sf_mid):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(waiting.peak_open_auctions(spark, tables), tables, waiting.PEAK_OPEN_AUCTIONS_SQL)
        assert_same_rows(waiting.time_to_first_bid(spark, tables), tables, waiting.TIME_TO_FIRST_BID_SQL)
