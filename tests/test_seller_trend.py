"""Hourly winning-price trend per seller, on made-up rows checked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gavel import schemas
from gavel.operators.bids import seller_price_trends

T0 = dt.datetime(2024, 1, 1)


def at(minutes, ms=0):
    return T0 + dt.timedelta(minutes=minutes, milliseconds=ms)


def auction(aid, seller, expires, listed=0):
    return (aid, None, None, 1, None, at(listed), expires, seller, 10, None)


def bid(aid, price, when, bidder=7):
    return (aid, bidder, price, None, None, when, None)


def topic(spark, records):
    """Made-up topic rows for the test: (record_id, tag, auction, bid)."""
    rows = [(rid, 0, T0, tag, None, a, b) for rid, tag, a, b in records]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_trend_per_seller_and_closing_hour(spark):
    t = topic(spark, [
        # Seller 1: two auctions closing in hour 0, one in hour 2.
        (1, 1, auction(100, 1, at(30)), None),
        (2, 1, auction(101, 1, at(50)), None),
        (3, 1, auction(102, 1, at(150)), None),
        (10, 2, None, bid(100, 1000, at(10))),
        (11, 2, None, bid(100, 3000, at(20))),
        (12, 2, None, bid(100, 9000, at(31))),      # after expiry: does not count
        (13, 2, None, bid(101, 1001, at(40))),
        (14, 2, None, bid(102, 5000, at(150))),     # at expiry: counts
        (14, 2, None, bid(102, 5000, at(150))),     # landed copy
        # Seller 2's auction has only late bids, so it has no winner.
        (4, 1, auction(200, 2, at(10)), None),
        (15, 2, None, bid(200, 50, at(11))),
        # An auction without a seller is left out.
        (5, 1, auction(300, None, at(10)), None),
        (16, 2, None, bid(300, 70, at(5))),
        # The later record of auction 103 moves it to seller 3 and hour 1.
        (6, 1, auction(103, 1, at(20), listed=0), None),
        (7, 1, auction(103, 3, at(70), listed=1), None),
        (17, 2, None, bid(103, 11, at(60))),
    ])
    got = {(r["seller"], r["hour"]): r.asDict() for r in seller_price_trends(t).collect()}
    assert set(got) == {(1, at(0)), (1, at(120)), (3, at(60))}

    first = got[(1, at(0))]
    assert first["auctions"] == 2
    # Winning prices 3000 and 1001 convert to 2724.000 and 908.908.
    assert first["min_price"] == Decimal("908.908")
    assert first["max_price"] == Decimal("2724.000")
    assert first["avg_price"] == Decimal("1816.454")
    assert first["prev_avg_price"] is None and first["price_change"] is None

    later = got[(1, at(120))]
    assert later["auctions"] == 1
    assert later["avg_price"] == Decimal("4540.000")
    assert later["prev_avg_price"] == Decimal("1816.454")
    assert later["price_change"] == Decimal("2723.546")

    moved = got[(3, at(60))]
    assert moved["auctions"] == 1 and moved["avg_price"] == Decimal("9.988")


def test_mean_rounds_half_up(spark):
    # Winning prices 1, 1 and 2 convert to 0.908, 0.908 and 1.816: the mean
    # 3.632 / 3 = 1.21066.. rounds to 1.211.
    t = topic(spark, [
        (1, 1, auction(1, 5, at(10)), None),
        (2, 1, auction(2, 5, at(10)), None),
        (3, 1, auction(3, 5, at(10)), None),
        (10, 2, None, bid(1, 1, at(1))),
        (11, 2, None, bid(2, 1, at(1))),
        (12, 2, None, bid(3, 2, at(1))),
    ])
    (row,) = seller_price_trends(t).collect()
    assert row["auctions"] == 3
    assert row["avg_price"] == Decimal("1.211")
