"""RocksDB state keeps the stream match's results."""

from __future__ import annotations

from gavel.plans import topic
from gavel.streaming import jobs
from gavel.streaming.settings import rocksdb_settings, use_rocksdb_state
from tests.helpers import assert_same_rows


def test_match_with_rocksdb_state(spark, sf_small, scratch):
    before = {k: spark.conf.get(k, None) for k in rocksdb_settings()}
    use_rocksdb_state(spark)
    try:
        got = jobs.stream_local_item_suggestion(spark, sf_small, folder=f"{scratch}/r")
        assert_same_rows(got, sf_small, topic.LOCAL_ITEM_SUGGESTION_SQL,
                         ignore=("processing_time",))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_batch_settings_keep_cluster_values_and_results(spark, sf_small):
    from gavel.plans import analytics
    from gavel.settings import batch_settings, use_batch_settings

    keys = batch_settings()
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = use_batch_settings(spark, shuffle_partitions=8)
        cluster = spark.sparkContext.getConf()
        assert all(not cluster.contains(k) for k in applied)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        with_settings = sorted(map(tuple, analytics.auction_bid_summary(spark, sf_small).collect()))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    plain = sorted(map(tuple, analytics.auction_bid_summary(spark, sf_small).collect()))
    assert with_settings == plain
