"""Store delay rules on made-up rows: fractional seconds, nulls, negatives, empty input."""

from __future__ import annotations

import datetime as dt

from gavel import schemas
from gavel.operators.store import latency_outliers, latency_report

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)


def store(spark, rows):
    """Made-up stored rows for the test: (id, processing offset s, ingest offset s or None)."""
    data = [(i, "n", "c", "or", T0, T0 + dt.timedelta(seconds=p),
             None if q is None else T0 + dt.timedelta(seconds=q)) for i, p, q in rows]
    return spark.createDataFrame(data, schemas.STORE)


def test_latency_report_rules(spark):
    df = store(spark, [(1, 0, 61.5), (2, 1, None), (3, 2, 1.5), (4, 70, None)])
    got = {r["process_minute"]: r for r in latency_report(df).collect()}
    first = got[T0]
    assert first["events_processed"] == 3
    assert first["max_latency_seconds"] == 61.5
    assert first["min_latency_seconds"] == -0.5
    assert first["avg_latency_seconds"] == 30.5
    second = got[T0 + dt.timedelta(minutes=1)]
    assert second["events_processed"] == 1 and second["avg_latency_seconds"] is None


def test_empty_store_gives_no_rows(spark):
    assert latency_report(store(spark, [])).count() == 0


def test_outlier_kinds(spark):
    df = store(spark, [(1, 0, 61.5), (2, 0, None), (3, 10, 9.999), (4, 0, 60.0)])
    got = {r["id"]: (r["kind"], r["latency_seconds"]) for r in latency_outliers(df).collect()}
    assert got[1] == ("slow", 61.5)
    assert got[2] == ("missing", None)
    assert got[3][0] == "negative" and abs(got[3][1] + 0.001) < 1e-9
    assert 4 not in got
