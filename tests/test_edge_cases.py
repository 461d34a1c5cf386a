"""Edge cases of the views, the price conversion and the seller match, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.money import exact_mean
from gavel.operators.events import bid_view, event_times, person_view
from gavel.plans.topic import converted_bids

T0 = dt.datetime(2024, 1, 1)


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def person(pid, state, ms=0, name="Seller"):
    return (pid, name, None, None, "bend", state, at(ms), None)


def auction(aid, seller, category=10, ms=240_000):
    return (aid, None, None, 500, None, at(ms), None, seller, category, None)


def bid(aid, price, ms=241_250, bidder=2):
    return (aid, bidder, price, None, None, at(ms), "x")


def topic(spark, records):
    """Made-up topic rows for the test: (record_id, tag, person, auction, bid)."""
    rows = [(rid, 0, T0, tag, p, a, b) for rid, tag, p, a, b in records]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_bid_view_rules(spark):
    t = topic(spark, [
        (1, 2, None, None, bid(10, 1001)),
        (2, 2, None, None, None),                                    # null bid struct
        (3, 2, None, None, (None,) * 7),                             # struct of nulls
        (4, 7, None, None, bid(10, 5)),                              # unknown tag
        (5, None, None, None, bid(10, 6)),                           # null tag
        (1, 2, None, None, bid(10, 1001)),                           # landed copy
        (6, 2, None, None, bid(10, 1001)),                           # same bid, new record
    ])
    rows = bid_view(t).collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r["auction"] is None) == 1


def test_event_time_follows_tag(spark):
    t = topic(spark, [
        (1, 0, person(1, "or", ms=5), None, None),
        (2, 1, None, auction(10, 1, ms=7), None),
        (3, 7, None, None, bid(10, 5, ms=9)),
        (4, None, None, None, bid(10, 5, ms=11)),
        (5, 0, None, None, bid(10, 5, ms=13)),                       # null person struct
    ])
    got = {r["record_id"]: r["date_time"] for r in event_times(t).collect()}
    assert got == {1: at(5), 2: at(7), 3: at(9), 4: at(11), 5: None}


def test_conversion_is_exact(spark):
    t = topic(spark, [
        (1, 2, None, None, bid(10, 1001)),
        (2, 2, None, None, bid(10, 1)),
        (3, 2, None, None, bid(10, 9223372036854775807)),
        (4, 2, None, None, bid(10, None)),
    ])
    got = sorted((r["price"] for r in converted_bids(t).collect()),
                 key=lambda v: (v is None, v))
    assert got == [Decimal("0.908"), Decimal("908.908"),
                   Decimal("8374821809464136432.756"), None]
    assert dict(converted_bids(t).dtypes)["price"] == "decimal(23,3)"


def test_microseconds_truncate_to_milliseconds(spark):
    raw = (1, "n", None, None, "c", "or", T0 + dt.timedelta(microseconds=123456), None)
    t = topic(spark, [(1, 0, raw, None, None)])
    assert person_view(t).first()["date_time"] == T0 + dt.timedelta(microseconds=123000)


def test_exact_mean_rounds_half_up(spark):
    values = [("0.0005", 1), ("0.0015", 1), ("-0.0005", 1), ("1.000", 3), ("2.000", 3),
              ("8374821809464136432.756", 2), ("0.001", 0)]
    df = spark.createDataFrame([(Decimal(v), n) for v, n in values],
                               "total decimal(38,4), n long")
    got = [r[0] for r in df.select(exact_mean(F.col("total"), F.col("n"))).collect()]
    for (v, n), g in zip(values, got):
        if n == 0:
            assert g is None
            continue
        q = Decimal(v) / n
        want = q.copy_abs().quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        want = -want if q < 0 else want
        assert g == want, (v, n, g, want)
