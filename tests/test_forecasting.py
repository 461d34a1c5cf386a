"""Shill scoring on made-up bids, and forecasts against a NumPy fit."""

from __future__ import annotations

import datetime as dt

import numpy as np

from gavel import schemas
from gavel.operators.forecast import forecast, write_minutes
from gavel.plans import forecasting
from gavel.sources.tables import read_writes


def _topic(spark, persons, auctions, bids):
    """Made-up topic rows for the test: persons, auctions (id, seller) and bids."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, rid = [], 0
    for p in persons:
        rid += 1
        rows.append((rid, 0, t0, 0, (p, f"n{p}", None, None, "c", "or", t0, None), None, None))
    for a, seller in auctions:
        rid += 1
        rows.append((rid, 0, t0, 1, None, (a, "item", None, 1, None, t0,
                                            t0 + dt.timedelta(hours=1), seller, 10, None), None))
    for i, (a, bidder, price) in enumerate(bids):
        rid += 1
        rows.append((rid, 0, t0, 2, None, None,
                     (a, bidder, price, None, None, t0 + dt.timedelta(seconds=i), None)))
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_shill_bidder_scores_highest(spark):
    from gavel.operators.shill import shill_scores

    auctions = [(10, 1), (11, 1), (12, 1), (20, 2), (21, 2), (30, 3)]
    bids = []
    # Bidder 9 bids on every auction of seller 1 and is always outbid.
    for a in (10, 11, 12):
        bids += [(a, 9, 100), (a, 7, 150), (a, 9, 160), (a, 8, 200)]
    # Bidders 7 and 8 spread over sellers and win some; bidder 6 tries one auction twice.
    bids += [(30, 6, 10), (30, 6, 20), (30, 6, 30)]
    bids += [(20, 7, 300), (21, 8, 310), (30, 7, 50), (20, 8, 120)]
    got = {r["bidder"]: r for r in shill_scores(_topic(spark, [1, 2, 3, 7, 8, 9],
                                                       auctions, bids)).collect()}
    assert got[9]["seller"] == 1
    assert got[9]["loss_share"] == 1.0 and got[9]["coverage"] == 1.0
    assert got[9]["score"] == max(r["score"] for r in got.values())


def test_only_a_later_higher_bid_of_another_bidder_outbids(spark):
    from gavel.operators.shill import shill_scores

    bids = [(10, 7, 500), (10, 9, 100),              # 9 comes after the higher bid
            (11, 9, 100), (11, 9, 150),              # 9 raises its own bid
            (12, 9, 100), (12, 7, 150)]              # 9 is outbid
    topic = _topic(spark, [1, 7, 9], [(10, 1), (11, 1), (12, 1)], bids)
    got = {r["bidder"]: r["raise_share"] for r in shill_scores(topic).collect()}
    assert got == {7: 0.0, 9: 0.25}


def test_shill_job_runs_over_topic(spark, odd_dir):
    rows = forecasting.shill_bidding_detection(spark, odd_dir).collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len({r["bidder"] for r in rows}) == len(rows)


def test_forecast_matches_numpy_fit(spark, odd_dir):
    minutes = write_minutes(read_writes(spark, odd_dir))
    series = sorted((r["minute"], r["writes"], r["avg_latency_seconds"])
                    for r in minutes.collect())
    got = {r["minute"]: r for r in forecast(minutes).collect()}
    assert len(got) == len(series)  # no forecast for the first minute, one for the minute to come
    assert max(got) == series[-1][0] + dt.timedelta(minutes=1)
    for i in range(1, len(series)):
        past = series[max(0, i - 10):i]
        x = np.array([p[0].timestamp() / 60.0 for p in past])
        y = np.array([float(p[1]) for p in past])
        xi = series[i][0].timestamp() / 60.0
        if len(past) >= 2:
            slope, icpt = np.polyfit(x - xi, y, 1)
            line = icpt
        else:
            line = y.mean()
        expected = max(line, 0.0)
        assert abs(got[series[i][0]]["forecast_writes"] - expected) < 1e-4 * max(1.0, expected)


def test_forecast_beats_a_constant_on_a_trend(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(minutes=i), 10 + 2 * i, 0.5 + 0.1 * i) for i in range(30)]
    minutes = spark.createDataFrame(rows, "minute timestamp, writes long, avg_latency_seconds double")
    got = forecast(minutes).collect()
    for r in got:
        i = int((r["minute"] - t0.replace(tzinfo=None)).total_seconds() // 60)
        if i >= 5:
            assert abs(r["forecast_writes"] - (10 + 2 * i)) < 1e-6
    assert any(r["warn"] for r in got)
