"""Plan shape: filters and columns reach the scan, and no job runs Python per row."""

from __future__ import annotations

import pytest

from gavel.plans import analytics, messages, metrics, store, topic


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_match_pushes_filters_and_prunes_columns(spark, sf_small):
    plan = _plan(topic.local_item_suggestion(spark, sf_small))
    assert "EqualTo(auction.category,10)" in plan
    assert "In(person.state, [ca,id,or])" in plan
    assert "description" not in plan and "emailAddress" not in plan


def test_conversion_reads_only_bid_fields(spark, sf_small):
    plan = _plan(topic.currency_conversion(spark, sf_small))
    schemas_read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas_read and all("person" not in line for line in schemas_read)
    assert "EqualTo(event_type,2)" in plan


JOBS = [topic.local_item_suggestion, topic.currency_conversion, topic.event_time,
        messages.decode_error_summary, messages.partition_throughput,
        metrics.counter_increase_per_minute, metrics.state_growth_trend,
        store.result_constraints, store.store_changes_feed, store.processing_latency,
        analytics.auction_bid_summary, analytics.auction_winner, analytics.price_by_category,
        analytics.bidder_sessions, analytics.person_history, analytics.key_skew_report,
        analytics.seller_activity_hourly]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for marker in ("EvalPython", "PythonUDF", "InPandas", "MapInArrow"):
        assert marker not in plan
