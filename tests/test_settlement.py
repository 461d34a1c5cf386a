"""Settlement, outbid notices, local shares and cross-table reports against their SQL."""

from __future__ import annotations

import pytest

from gavel.plans import reports, settlement, store
from tests.helpers import assert_same_rows

CASES = [
    (settlement.auction_settlement, settlement.AUCTION_SETTLEMENT_SQL),
    (settlement.outbid_notices, settlement.OUTBID_NOTICES_SQL),
    (settlement.local_bid_share, settlement.LOCAL_BID_SHARE_SQL),
    (reports.run_report_per_minute, reports.RUN_REPORT_PER_MINUTE_SQL),
    (reports.suggestion_store_audit, reports.SUGGESTION_STORE_AUDIT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_sql(spark, odd_dir, sf_mid, job, sql):
    for tables in (odd_dir, sf_mid):
        assert_same_rows(job(spark, tables), tables, sql, digits=7)


def test_latency_view_follows_the_table(spark, odd_dir, scratch):
    report = store.PROCESSING_LATENCY_SQL.replace("FROM suggestion_store", f"FROM ({store.RESULT_UPSERT_SQL})")
    first = reports.store_latency_view(spark, odd_dir, folder=scratch)
    assert_same_rows(first, odd_dir, report, digits=7)
    minutes = [r["process_minute"] for r in first.collect()]
    assert minutes == sorted(minutes, reverse=True)
    again = reports.store_latency_view(spark.newSession(), odd_dir, folder=scratch)
    assert_same_rows(again, odd_dir, report, digits=7)
