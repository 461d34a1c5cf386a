"""Changes of level and what goes along with a slow store."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from gavel.operators.changes import best_cuts, level_changes
from gavel.operators.metrics import clean_samples
from gavel.plans import metrics, reports
from gavel.sources.tables import read_metrics
from tests.helpers import assert_same_rows


def plain_cuts(values, shortest, penalty=3.0):
    """The cheapest cutting from the cost of every run."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    best = {0: (0.0, 0, [])}
    for end in range(shortest, n + 1):
        options = []
        for start, (cost, cuts, places) in best.items():
            if end - start >= shortest:
                run = values[start:end]
                mean = sum(run) / len(run)
                more = penalty * noise * math.log(n) if start else 0
                options.append((round(cost + sum((v - mean) ** 2 for v in run) + more, 9), cuts + (start > 0),
                                places + [start] * (start > 0)))
        if options:
            best[end] = min(options)
    return best[n][2]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.normal(0, 3, 6), rng.integers(3, 40, 6))
    values = 1e6 + levels + rng.normal(0, 1, len(levels)) if seed % 3 else np.round(levels + rng.normal(0, 1, len(levels)))
    assert best_cuts(values, shortest=7) == plain_cuts(list(values), 7)


def test_flat_and_short_series_have_no_cut():
    assert best_cuts(np.full(500, 3.0)) == []
    assert best_cuts(np.append(np.zeros(29), np.ones(30))) == []
    assert best_cuts(np.append(np.zeros(30), np.ones(30))) == [30]


def test_planted_shift_is_found_in_gauge_and_counter(spark):
    rng = np.random.default_rng(1)
    start, rows, total = dt.datetime(2026, 1, 1), [], 0.0
    for i in range(300):
        time = start + dt.timedelta(seconds=i)
        total += (10 if i <= 200 else 25) + rng.normal()
        rows.append((time, "j", "w", "state_estimate_num_keys", "join", 0, (100.0 if i < 120 else 140.0) + rng.normal()))
        rows.append((time, "j", "w", "records_in", "source", 1, total))
    rows.append((start, "j", "w", "state_estimate_num_keys", "join", 3, float("nan")))
    df = spark.createDataFrame(rows, "sample_time timestamp, job string, instance string, metric string, "
                                     "operator string, subtask int, value double")
    got = {r["metric"]: r for r in level_changes(clean_samples(df)).collect()}
    assert got["state_estimate_num_keys"]["change_time"] == start + dt.timedelta(seconds=120)
    assert got["records_in"]["change_time"] == start + dt.timedelta(seconds=201)
    assert got["records_in"]["level_after"] == pytest.approx(25, abs=0.5)


def test_job_runs_over_the_metric_table(spark, sf_mid):
    changes = metrics.metric_change_points(spark, sf_mid)
    series = read_metrics(spark, sf_mid).select("instance", "metric", "subtask").distinct()
    assert changes.join(series, series.columns, "left_anti").count() == 0


def test_a_planted_driver_comes_first_at_its_lag(spark):
    rng = np.random.default_rng(2)
    stalls, start = rng.random(60), dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(minutes=i), rng.random(), 1.0, rng.random(), None, rng.random(), float(stalls[i]),
             float(5 - 3 * stalls[i - 2] + 0.01 * rng.random())) for i in range(60)]
    report = spark.createDataFrame([tuple(None if v is None else v if isinstance(v, dt.datetime) else float(v) for v in r)
                                    for r in rows], "minute timestamp, in_per_second double, out_per_second double, "
                                   "state_keys double, state_bytes double, cache_hit_ratio double, stall_seconds double, "
                                   "avg_latency_seconds double")
    got = reports.delay_correlations(report).orderBy("rank").collect()
    assert (got[0]["driver"], got[0]["lag_minutes"]) == ("stall_seconds", 2) and got[0]["correlation"] < -0.99
    assert not {"out_per_second", "state_bytes"} & {r["driver"] for r in got}


def test_drivers_match_sql(spark, odd_dir, sf_mid):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(reports.latency_drivers(spark, tables), tables, reports.LATENCY_DRIVERS_SQL, ignore=["rank"], digits=6)
