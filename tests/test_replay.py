"""The replayed bounded match against a plain replay in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from gavel import schemas
from gavel.sources.tables import read_replay
from gavel.streaming import replay

MINUTE = dt.timedelta(minutes=1)


def _event_time(record):
    entity = {0: record["person"], 1: record["auction"]}.get(record["event_type"], record["bid"])
    time = entity and entity["date_time"]
    return time and time.replace(microsecond=time.microsecond // 1000 * 1000)


def plain_replay(rows):
    """Pairs of on-time records, with batches and watermarks worked out one after the other."""
    batches = defaultdict(list)
    for r in {r["record_id"]: r for r in rows}.values():
        batches[r["log_time"].replace(second=0, microsecond=0)].append(r)
    newest, auctions, persons = None, [], []
    for minute in sorted(batches):
        times = [t for r in batches[minute] if (t := _event_time(r))]
        for r in batches[minute]:
            t = _event_time(r)
            if t is None or (newest is not None and t <= newest - MINUTE):
                continue
            if r["event_type"] == 1 and r["auction"]["category"] == 10:
                auctions.append((r["auction"], t))
            if r["event_type"] == 0 and r["person"]["state"] in ("or", "id", "ca"):
                persons.append((r["person"], t))
        newest = max([*times, *([newest] if newest else [])], default=None)
    return Counter((p["name"], p["city"], p["state"], a["id"], at) for a, at in auctions for p, pt in persons
                   if a["seller"] is not None and a["seller"] == p["id"] and abs(at - pt) <= 4 * MINUTE)


def matches_of(df):
    return Counter((r["name"], r["city"], r["state"], r["id"], r["auction_date_time"]) for r in df.collect())


def _record(i, log, tag, event, **fields):
    entity = ("person", "auction", "bid")[tag]
    base = dt.datetime(2026, 1, 1)
    values = {f: fields.get(f) for f in getattr(schemas, entity.upper()).fieldNames()}
    values["date_time"] = None if event is None else base + dt.timedelta(minutes=event)
    return {"record_id": i, "topic_partition": 0, "log_time": base + dt.timedelta(minutes=log), "event_type": tag,
            "person": None, "auction": None, "bid": None, entity: values}


def test_watermark_moves_with_bids_and_partners_wait(spark, scratch):
    rows = [
        _record(1, 0.1, 0, 0.0, id=1, state="or", name="A"),
        _record(2, 1.2, 2, 10.0),                                  # a bid takes the watermark to minute 9
        _record(3, 2.5, 1, 8.9, id=7, seller=1, category=10),      # late
        _record(4, 2.6, 0, 9.5, id=1, state="or", name="B"),
        _record(5, 2.7, 1, 9.0, id=8, seller=1, category=10),      # exactly at the watermark, so late as well
        _record(6, 9.0, 1, 13.5, id=9, seller=1, category=10),     # four minutes from its seller, batches later
        _record(6, 9.0, 1, 13.5, id=9, seller=1, category=10),
        _record(7, 9.5, 1, None, id=10, seller=1, category=10),
    ]
    topic = spark.createDataFrame(rows, schemas.TOPIC)
    topic.write.parquet(f"{scratch}/replay_events.parquet")
    got = matches_of(replay.stream_local_item_suggestion_bounded_replay(spark, scratch))
    assert got == plain_replay(rows) == Counter([("B", None, "or", 9, dt.datetime(2026, 1, 1, 0, 13, 30))])


def test_stopped_replay_goes_on(spark, sf_small, scratch, monkeypatch):
    topic = read_replay(spark, sf_small).where("log_time < timestamp'2026-03-02 01:00:00Z'")
    topic.write.parquet(f"{scratch}/replay_events.parquet")
    steps = []

    def failing(stream):
        def count(batch, number):
            steps.append(number)
            if len(steps) == 9:
                raise RuntimeError("stopped on purpose")
        return stream.writeStream.foreachBatch(count)

    with pytest.raises(Exception, match="stopped on purpose"):
        replay.replay_by_minute(topic, f"{scratch}/run", failing)
    replay.replay_by_minute(topic, f"{scratch}/run", failing)
    minutes = topic.selectExpr("count(DISTINCT date_trunc('minute', log_time))").first()[0]
    assert steps == [*range(9), *range(8, minutes)]


def test_matches_equal_a_plain_replay(spark, odd_dir, scratch):
    topic = read_replay(spark, odd_dir).where("log_time < timestamp'2026-03-02 00:40:00Z'")
    topic.write.parquet(f"{scratch}/replay_events.parquet")
    want = plain_replay(topic.collect())
    assert len(want) > 5
    assert matches_of(replay.stream_local_item_suggestion_bounded_replay(spark, scratch)) == want


def test_state_is_dealt_by_the_busiest_minute(spark, scratch, monkeypatch):
    monkeypatch.setattr(replay, "_ROWS_PER_STATE_PARTITION", 10)
    rows = [_record(i, i % 3 + 0.5, 2, 1.0) for i in range(24)]   # eight records a minute
    seen = []

    def build(stream):
        seen.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return stream.writeStream.format("noop")

    replay.replay_by_minute(spark.createDataFrame(rows, schemas.TOPIC), f"{scratch}/run", build)
    assert seen == ["1"]
