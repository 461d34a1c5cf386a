"""JSON decoding: outcomes against a brute-force classifier, spellings and edge cases."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gavel import schemas, workspace
from gavel.operators.decode import classify_messages
from gavel.plans import messages
from gavel.sources.tables import read_messages
from tests.helpers import assert_same_rows, duckdb_rows

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)$")
_NUMBERS = {"id", "initial_bid", "initialBid", "reserve", "seller", "category", "auction",
            "bidder", "price"}
_TIMES = {"date_time", "dateTime", "expires"}
_KNOWN = {"person": schemas.PERSON, "auction": schemas.AUCTION, "bid": schemas.BID}


def _valid_time(text):
    if not isinstance(text, str) or not _TS.match(text):
        return False
    try:
        dt.datetime.fromisoformat(text.rstrip("Z").replace("T", " ")[:23])
        return True
    except ValueError:
        return False


def brute_outcome(payload):
    """Outcome of one payload, computed with Python's json module."""
    if payload is None:
        return "null"
    text = payload.strip()
    if text == "":
        return "blank"
    try:
        obj = json.loads(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "invalid_json"
    tag = obj.get("event_type")
    if tag is not None and (not isinstance(tag, int) or isinstance(tag, bool)):
        return "bad_field"
    for name in _KNOWN:
        entity = obj.get(name)
        if entity is None:
            continue
        if not isinstance(entity, dict):
            return "bad_field"
        for key, value in entity.items():
            if value is None:
                continue
            if key in _NUMBERS and (not isinstance(value, int) or isinstance(value, bool)):
                return "bad_field"
            if key in _TIMES and not _valid_time(value):
                return "bad_field"
    if tag not in (0, 1, 2):
        return "unknown_tag"
    return "ok"


def test_outcomes_match_brute_force(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, "SELECT DISTINCT record_id, payload FROM event_messages")
    expected = Counter(brute_outcome(p) for _, p in rows)
    got = {r["outcome"]: r["messages"]
           for r in messages.decode_error_summary(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_decoded_rows_match_brute_force(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, "SELECT DISTINCT record_id, payload FROM event_messages")
    good = {rid: json.loads(p.strip()) for rid, p in rows
            if brute_outcome(p) in ("ok", "unknown_tag")}
    decoded = {r["record_id"]: r for r in messages.event_decode_quarantine(spark, odd_dir).collect()}
    assert set(decoded) == set(good)
    for rid, obj in good.items():
        row = decoded[rid]
        assert row["event_type"] == obj.get("event_type")
        for name in _KNOWN:
            entity = obj.get(name)
            if entity is None:
                assert row[name] is None
                continue
            for key in ("id", "auction", "bidder", "price", "seller", "name", "state"):
                if key in _KNOWN[name].fieldNames():
                    assert row[name][key] == entity.get(key)
            raw_time = entity.get("date_time", entity.get("dateTime"))
            if raw_time is None:
                assert row[name]["date_time"] is None
            else:
                want = dt.datetime.fromisoformat(raw_time.rstrip("Z").replace("T", " ")[:23])
                assert row[name]["date_time"] == want.replace(
                    microsecond=want.microsecond // 1000 * 1000)


# Made-up payloads for the test, one per case.
CASES = [
    ('{"event_type": 2, "bid": {"auction": 1, "price": 1, "date_time": "2024-01-01 00:00:00.123456"}}',
     "ok"),
    ('{"event_type": 2, "bid": {"auction": 1, "dateTime": "2024-01-01T00:00:00Z"}}', "ok"),
    ('{"event_type": 1, "auction": {"id": 5, "initialBid": 7}}', "ok"),
    ('{"event_type": 2, "bid": {}}', "ok"),
    ('{"event_type": 2, "bid": null}', "ok"),
    ('{"event_type": 7, "bid": {"auction": 1}}', "unknown_tag"),
    ('{"bid": {"auction": 1}}', "unknown_tag"),
    ('{"event_type": 2, "bid": {"price": "12"}}', "bad_field"),
    ('{"event_type": 2, "bid": {"date_time": 1704067200000}}', "bad_field"),
    ('{"event_type": 2, "bid": {"date_time": "2024-01-01"}}', "bad_field"),
    ("{'event_type': 2}", "invalid_json"),
    ('{"event_type": 2, "bid": {"auction": 1', "invalid_json"),
    ('{"event_type": 2} trailing', "invalid_json"),
    ("   \n", "blank"),
    ("", "blank"),
    (None, "null"),
    ('  {"event_type": 0, "person": {"id": 3, "name": "Zo\\u00eb"}}\n', "ok"),
]


def test_edge_cases(spark):
    df = spark.createDataFrame(
        [(i, 0, dt.datetime(2024, 1, 1), None, p) for i, (p, _) in enumerate(CASES)],
        schemas.MESSAGES)
    got = {r["record_id"]: r for r in classify_messages(df).collect()}
    for i, (payload, outcome) in enumerate(CASES):
        assert got[i]["outcome"] == outcome, payload
        assert brute_outcome(payload) == outcome, payload
    assert got[0]["bid"]["date_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert got[1]["bid"]["date_time"] == dt.datetime(2024, 1, 1)
    assert got[2]["auction"]["initial_bid"] == 7
    assert got[3]["bid"] is not None and got[3]["bid"]["auction"] is None
    assert got[4]["bid"] is None
    assert got[16]["person"]["name"] == "Zoë"


def test_strict_decode_fails_and_quarantine_keeps_every_message(spark, odd_dir):
    out = workspace.run_dir(spark, "decode-test")
    with pytest.raises(Exception, match="malformed message"):
        messages.write_strictly(read_messages(spark, odd_dir), f"{out}/strict")
    assert not glob.glob(f"{out}/strict/**/*.parquet", recursive=True)
    decoded, quarantine = messages.land_decoded(spark, read_messages(spark, odd_dir), f"{out}/kept")
    _, rows = duckdb_rows(odd_dir, """SELECT count(DISTINCT record_id) FROM event_messages
                                      WHERE payload IS NOT NULL""")
    assert decoded.count() + quarantine.count() == rows[0][0]
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_archive_is_decoded_though_the_current_topic_fails(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, f"""SELECT DISTINCT record_id, payload
                                       FROM read_parquet('{odd_dir}/archive_messages.parquet')
                                       WHERE payload IS NOT NULL""")
    got = {r["record_id"]: r for r in messages.event_decode_strict(spark, odd_dir).collect()}
    assert set(got) == {rid for rid, _ in rows}
    for rid, payload in rows:
        assert brute_outcome(payload) in ("ok", "unknown_tag")
        person = json.loads(payload.strip()).get("person")
        assert (got[rid]["person"] and got[rid]["person"]["name"]) == (person and person.get("name"))


def test_strict_decode_passes_on_clean_messages(spark):
    rows = [(1, 0, dt.datetime(2024, 1, 1), "1",
             '{"event_type": 0, "person": {"id": 1, "state": "or"}}'),
            (2, 0, dt.datetime(2024, 1, 1), None, None)]
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    from gavel.operators.decode import fail_on_malformed

    out = fail_on_malformed(classify_messages(df)).collect()
    assert [r["record_id"] for r in out] == [1]


def test_partition_throughput_counts_utf8_bytes(spark, odd_dir, sf_mid):
    # The sf0.01 payloads hold names with non-ASCII letters, which take two bytes.
    for tables in (odd_dir, sf_mid):
        assert_same_rows(messages.partition_throughput(spark, tables), tables,
                         messages.PARTITION_THROUGHPUT_SQL)


def test_one_object_with_fields_of_the_right_type(spark):
    # Malformed payloads made up for the test.
    cases = {
        '{"event_type": 2}}': "invalid_json",
        '{"event_type": 2} {"x": 1}': "invalid_json",
        '{"event_type": 2},{"x": 1}': "invalid_json",
        '{"event_type": 2, "x": NaN}': "invalid_json",
        '{"event_type": 0, "person": {"name": 5}}': "bad_field",
        '{"event_type": 0, "person": {"name": null, "extra": "\\"name\\": 5"}}': "ok",
        '{"event_type": 2, "x": {"y": [1]}}': "ok",
        '{"event_type": 2, "bid": {"auction": 1, "price": 2}, "meta": {"name": 5}}': "ok",
        '{"event_type": 2, "bid": {"auction": 1}, "name": 7}': "ok",
        '{"event_type": 2, "bid": {"auction": 1, "name": 7}}': "ok",
        '{"event_type": 2, "bid": {"extra": 5}}': "bad_field",
        '{"event_type": 2, "bid": {"extra": {"a": "b"}}}': "bad_field",
        '{"event_type": 2, "x": [{"y": 1}], "z": 1}': "ok",
        '{"event_type": 2}], "x": [{"y": 1}': "invalid_json",
    }
    rows = spark.createDataFrame([(i, 0, None, None, p) for i, p in enumerate(cases)], schemas.MESSAGES)
    got = {r["payload"]: r["outcome"] for r in classify_messages(rows).collect()}
    assert got == cases
