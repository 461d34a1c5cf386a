"""Keyed result table jobs against SQL, and the upsert's idempotence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gavel.operators import store as st
from gavel.plans import store
from gavel.sinks.layout import read_by_state, write_by_state
from gavel.sources.tables import read_store, read_writes
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    ("processing_latency", store.processing_latency, store.PROCESSING_LATENCY_SQL),
    ("latency_by_state", store.latency_by_state, store.LATENCY_BY_STATE_SQL),
    ("store_latency_outliers", store.store_latency_outliers, store.STORE_LATENCY_OUTLIERS_SQL),
    ("suggestions_per_state_minute", store.suggestions_per_state_minute,
     store.SUGGESTIONS_PER_STATE_MINUTE_SQL),
    ("result_constraints", store.result_constraints, store.RESULT_CONSTRAINTS_SQL),
    ("result_upsert", store.result_upsert, store.RESULT_UPSERT_SQL),
    ("store_as_of", store.store_as_of, store.STORE_AS_OF_SQL),
    ("store_changes_feed", store.store_changes_feed, store.STORE_CHANGES_FEED_SQL),
    ("result_versions", store.result_versions, store.RESULT_VERSIONS_SQL),
    ("store_write_reconcile", store.store_write_reconcile, store.STORE_WRITE_RECONCILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, odd_dir, sf_mid, name, job, sql):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(job(spark, tables), tables, sql)


def test_latency_report_is_newest_first(spark, sf_mid):
    minutes = [r[0] for r in store.processing_latency(spark, sf_mid).collect()]
    assert minutes == sorted(minutes, reverse=True)


def test_latency_quantiles_within_rank_bounds(spark, odd_dir):
    import math

    got = {r["process_minute"]: r for r in store.latency_quantiles_approx(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, """
        SELECT date_trunc('minute', processing_time)::TIMESTAMP,
               list((epoch_us(ingest_time) - epoch_us(processing_time)) / 1e6)
        FROM suggestion_store WHERE ingest_time IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for minute, values in rows:
        values = sorted(values)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-9 <= got[minute][col] <= values[hi - 1] + 1e-9


def test_upsert_applied_twice_changes_nothing(spark, odd_dir, scratch):
    first, quarantine = store.upsert(spark, read_store(spark, odd_dir),
                                     read_writes(spark, odd_dir), f"{scratch}/one")
    second, _ = store.upsert(spark, first, read_writes(spark, odd_dir), f"{scratch}/two")
    assert sorted(first.collect()) == sorted(second.collect())
    assert quarantine.count() > 0
    assert first.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_layout_reads_back_with_pruning(spark, sf_mid):
    laid = store.result_layout(spark, sf_mid)
    original = read_store(spark, sf_mid)
    assert sorted(laid.collect()) == sorted(original.select(*st.STORE_COLUMNS).collect())
    one = laid.where((F.col("state") == "ca") & (F.col("processing_time") > F.lit("2026-03-02 02:00:00")))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ca" in plan
    expected = original.where((F.col("state") == "ca")
                              & (F.col("processing_time") > F.lit("2026-03-02 02:00:00")))
    assert sorted(one.collect()) == sorted(expected.select(*st.STORE_COLUMNS).collect())


@pytest.mark.parametrize("time", ["processing_time", "auction_date_time"])
def test_layout_keeps_time_ranges_in_few_files(spark, data_root, scratch, time):
    table = read_store(spark, os.path.join(data_root, "sf0.1"))
    write_by_state(table, scratch, partitions=30)
    hour = F.col(time).between("2026-03-02 03:00:00", "2026-03-02 03:59:59")
    spans = read_by_state(spark, scratch).groupBy(F.input_file_name()).agg(
        F.min(time).alias("low"), F.max(time).alias("high"))
    touched = spans.where("low <= '2026-03-02 03:59:59' AND high >= '2026-03-02 03:00:00'").count()
    assert read_by_state(spark, scratch).where(hour).count() == table.where(hour).count()
    assert touched <= spans.count() * 0.45  # a sixth of the time, edge files and late rows
