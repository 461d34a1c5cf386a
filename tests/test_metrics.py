"""Metric reports against SQL, including series that restart and go missing."""

from __future__ import annotations

import pytest

from gavel.plans import metrics
from tests.helpers import assert_same_rows

CASES = [
    ("metric_sample_dedup", metrics.metric_sample_dedup, metrics.METRIC_SAMPLE_DEDUP_SQL),
    ("counter_increase_per_minute", metrics.counter_increase_per_minute,
     metrics.COUNTER_INCREASE_PER_MINUTE_SQL),
    ("throughput_per_minute", metrics.throughput_per_minute, metrics.THROUGHPUT_PER_MINUTE_SQL),
    ("block_cache_hit_ratio", metrics.block_cache_hit_ratio, metrics.BLOCK_CACHE_HIT_RATIO_SQL),
    ("state_size_per_minute", metrics.state_size_per_minute, metrics.STATE_SIZE_PER_MINUTE_SQL),
    ("write_stall_minutes", metrics.write_stall_minutes, metrics.WRITE_STALL_MINUTES_SQL),
    ("scrape_gap_report", metrics.scrape_gap_report, metrics.SCRAPE_GAP_REPORT_SQL),
    ("worker_restart_report", metrics.worker_restart_report, metrics.WORKER_RESTART_REPORT_SQL),
    ("state_growth_trend", metrics.state_growth_trend, metrics.STATE_GROWTH_TREND_SQL),
    ("metric_spike_flags", metrics.metric_spike_flags, metrics.METRIC_SPIKE_FLAGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, odd_dir, sf_mid, name, job, sql):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(job(spark, tables), tables, sql, digits=7)
