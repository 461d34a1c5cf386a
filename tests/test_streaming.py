"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.plans import analytics, messages, store, topic
from gavel.sources.tables import distinct_records, read_store, read_topic
from gavel.streaming import jobs
from tests.helpers import assert_same_rows, normalise


def _split(spark, src_dir, name, dst_dir, parts=4, order="log_time"):
    """Write table ``name`` as several files, in ``order``, under ``dst_dir``; return the files."""
    staging = os.path.join(dst_dir, "_staging_" + name)
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartitionByRange(parts, order).sortWithinPartitions(order) \
        .write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _feed(staging, files, tables_dir, name):
    target = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staging, f), os.path.join(target, f))


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return normalise([tuple(r[c] for c in cols) for r in df.collect()], range(len(cols)))


@pytest.fixture()
def split_topic(spark, odd_dir, scratch):
    staging, files = _split(spark, odd_dir, "auction_events", scratch)
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("suggestion_store", "result_writes", "event_messages"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), tables)
    return staging, files, tables


def test_conversion_stream_equals_batch(spark, odd_dir, split_topic, scratch):
    staging, files, tables = split_topic
    _feed(staging, files, tables, "auction_events")
    got = jobs.stream_currency_conversion(spark, tables, folder=f"{scratch}/conv",
                                          print_rows=0, max_files_per_trigger=1)
    assert _rows(got) == _rows(topic.currency_conversion(spark, odd_dir))


def test_match_stream_resumes_and_equals_batch(spark, odd_dir, split_topic, scratch):
    staging, files, tables = split_topic
    # Later files first: partners arrive in the opposite order of their times.
    _feed(staging, files[2:], tables, "auction_events")
    folder = f"{scratch}/match"
    jobs.stream_local_item_suggestion(spark, tables, folder=folder, max_files_per_trigger=1)
    _feed(staging, files[:2], tables, "auction_events")
    got = jobs.stream_local_item_suggestion(spark, tables, folder=folder,
                                            max_files_per_trigger=1)
    expected = topic.local_item_suggestion(spark, odd_dir)
    assert _rows(got, ["processing_time"]) == _rows(expected, ["processing_time"])


def test_state_census_counts_qualifying_rows(spark, sf_mid, scratch):
    got = {r["side"]: r for r in jobs.join_state_census(spark, sf_mid, folder=f"{scratch}/c").collect()}
    t = read_topic(spark, sf_mid)
    auctions = distinct_records(t.where((F.col("event_type") == 1) & (F.col("auction.category") == 10)
                                        & F.col("auction.seller").isNotNull())
                                .select("record_id", F.col("auction.seller").alias("k")))
    persons = distinct_records(t.where((F.col("event_type") == 0)
                                       & F.col("person.state").isin("or", "id", "ca")
                                       & F.col("person.id").isNotNull())
                               .select("record_id", F.col("person.id").alias("k")))
    assert got["auction"]["n_rows"] == auctions.count()
    assert got["auction"]["n_keys"] == auctions.select("k").distinct().count()
    assert got["person"]["n_rows"] == persons.count()
    assert got["person"]["n_keys"] == persons.select("k").distinct().count()


def test_store_sync_upserts_matches(spark, odd_dir, split_topic, scratch):
    staging, files, tables = split_topic
    _feed(staging, files, tables, "auction_events")
    got = jobs.suggestion_store_sync(spark, tables, folder=f"{scratch}/sync",
                                     max_files_per_trigger=2)
    again = jobs.suggestion_store_sync(spark, tables, folder=f"{scratch}/sync")
    assert _rows(got) == _rows(again)
    stored = {r["id"]: r for r in read_store(spark, odd_dir).collect()}
    matches = topic.local_item_suggestion(spark, odd_dir).dropna()
    options = {}
    for r in matches.collect():
        options.setdefault(r["id"], set()).add((r["name"], r["city"], r["state"],
                                                r["auction_date_time"]))
    rows = got.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    assert {r["id"] for r in rows} == set(stored) | set(options)
    for r in rows:
        values = (r["name"], r["city"], r["state"], r["auction_date_time"])
        if r["id"] in options:
            assert values in options[r["id"]]
        else:
            assert values == tuple(stored[r["id"]][c] for c in
                                   ("name", "city", "state", "auction_date_time"))
        if r["id"] in stored:
            assert r["ingest_time"] == stored[r["id"]]["ingest_time"]


def test_topic_landing_resumes_once_per_record(spark, odd_dir, scratch):
    staging, files = _split(spark, odd_dir, "event_messages", scratch)
    tables = os.path.join(scratch, "msgs")
    os.makedirs(tables)
    _feed(staging, files[:2], tables, "event_messages")
    folder = f"{scratch}/landing"
    jobs.topic_landing(spark, tables, folder=folder, max_files_per_trigger=1)
    _feed(staging, files, tables, "event_messages")
    landed = jobs.topic_landing(spark, tables, folder=folder, max_files_per_trigger=1)
    expected = messages.event_decode_quarantine(spark, odd_dir)
    assert landed.count() == landed.select("record_id").distinct().count()
    assert _rows(landed.select(*expected.columns)) == _rows(expected)


def test_write_latency_stream_equals_sql(spark, odd_dir, scratch):
    sql = """
    SELECT date_trunc('minute', processing_time) AS process_minute, count(*) AS writes,
           avg((epoch_us(write_time) - epoch_us(processing_time)) / 1e6) AS avg_latency_seconds,
           min((epoch_us(write_time) - epoch_us(processing_time)) / 1e6) AS min_latency_seconds,
           max((epoch_us(write_time) - epoch_us(processing_time)) / 1e6) AS max_latency_seconds
    FROM (SELECT DISTINCT * FROM result_writes) WHERE processing_time IS NOT NULL GROUP BY 1
    """
    got = jobs.write_latency_per_minute(spark, odd_dir, folder=f"{scratch}/wl")
    assert_same_rows(got, odd_dir, sql, digits=7)


def test_sliding_stream_equals_batch(spark, odd_dir, split_topic, scratch):
    staging, files, tables = split_topic
    _feed(staging, files, tables, "auction_events")
    got = jobs.bid_volume_sliding(spark, tables, folder=f"{scratch}/sl", max_files_per_trigger=1)
    assert _rows(got.select("auction", "window_start", "bids", "volume", "max_price")) == \
        _rows(analytics.bid_volume_sliding_batch(spark, odd_dir))


def test_bounded_stream_single_batch_equals_batch_and_split_is_subset(spark, odd_dir, split_topic,
                                                                       scratch):
    expected = _rows(topic.local_item_suggestion_bounded(spark, odd_dir), ["processing_time"])
    whole = jobs.stream_local_item_suggestion_bounded(spark, odd_dir, folder=f"{scratch}/b1")
    assert _rows(whole, ["processing_time"]) == expected
    staging, files, tables = split_topic
    _feed(staging, files, tables, "auction_events")
    split = jobs.stream_local_item_suggestion_bounded(spark, tables, folder=f"{scratch}/b2",
                                                      max_files_per_trigger=1)
    got = _rows(split, ["processing_time"])
    assert not (got - expected)


def test_bids_per_minute_stream_equals_batch(spark, odd_dir, split_topic, scratch):
    staging, files, tables = split_topic
    _feed(staging, files[::-1], tables, "auction_events")
    got = jobs.bids_per_minute(spark, tables, folder=f"{scratch}/bpm", max_files_per_trigger=1)
    assert _rows(got) == _rows(analytics.bids_per_minute(spark, odd_dir))


def test_benchmark_shows_state_growth_per_batch(spark, sf_small, scratch):
    rows = jobs.throughput_benchmark(spark, sf_small, folder=scratch, batches=3).collect()
    sizes = [r["state_rows"] for r in sorted(rows, key=lambda r: r["batch"]) if r["job"] == "local_item_suggestion"]
    assert len(sizes) == 3 and sizes == sorted(sizes) and sizes[0] < sizes[-1]
    events = read_topic(spark, sf_small).select("record_id").distinct().count()
    assert all(r["events"] == events and r["seconds"] > 0 and r["events_per_second"] > 0 for r in rows)


def test_benchmark_topic_is_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "_ROWS_PER_FILE", 100)
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TOPIC if f.name not in ("record_id", "log_time")]
    spark.range(1000).select(F.col("id").alias("record_id"), F.timestamp_seconds("id").alias("log_time"), *rest) \
        .write.parquet(f"{scratch}/auction_events.parquet")
    rows = jobs.throughput_benchmark(spark, scratch, folder=f"{scratch}/run", batches=2).collect()
    assert {r["batch"] for r in rows} == {0, 1}
    sizes = spark.read.parquet(f"{scratch}/run/topic").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in sizes) < 300, sizes
