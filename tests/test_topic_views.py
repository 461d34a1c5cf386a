"""Views, event time, price conversion and the seller match against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel.plans import topic
from tests.helpers import assert_same_rows

CASES = [
    ("event_time", topic.event_time, topic.EVENT_TIME_SQL, ()),
    ("person_view", topic.person_records, topic.PERSON_VIEW_SQL, ()),
    ("auction_view", topic.auction_records, topic.AUCTION_VIEW_SQL, ()),
    ("bid_view", topic.bid_records, topic.BID_VIEW_SQL, ()),
    ("currency_conversion", topic.currency_conversion, topic.CURRENCY_CONVERSION_SQL, ()),
    ("local_item_suggestion", topic.local_item_suggestion, topic.LOCAL_ITEM_SUGGESTION_SQL,
     ("processing_time",)),
    ("local_item_suggestion_bounded", topic.local_item_suggestion_bounded,
     topic.LOCAL_ITEM_SUGGESTION_BOUNDED_SQL, ("processing_time",)),
]


@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_against_sql_on_odd_tables(spark, odd_dir, name, job, sql, ignore):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ignore=ignore)


@pytest.mark.parametrize("name,job,sql,ignore", CASES[4:], ids=[c[0] for c in CASES[4:]])
def test_against_sql_mid_scale(spark, sf_mid, name, job, sql, ignore):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql, ignore=ignore)
