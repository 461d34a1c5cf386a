"""Event time and the flattened person, auction and bid views of the topic.

A record's tag selects its entity: 0 person, 1 auction, 2 bid.  The event
time follows the tag, and every tag other than 0 and 1 (null and unknown ones
included) takes the bid's time.  Views do not trim, fold or guard: a person
record whose struct is null still gives a row of nulls, while the bid view,
like the source's, requires a non-null bid struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.timefns import truncate_ms
from gavel.sources.tables import distinct_records

PERSON_TAG = 0
AUCTION_TAG = 1
BID_TAG = 2


def event_time_column() -> Column:
    """The record's event time chosen by tag, truncated to milliseconds."""
    chosen = (
        F.when(F.col("event_type") == PERSON_TAG, F.col("person.date_time"))
        .when(F.col("event_type") == AUCTION_TAG, F.col("auction.date_time"))
        .otherwise(F.col("bid.date_time"))
    )
    return truncate_ms(chosen)


def payload_missing_column() -> Column:
    """True when the struct that the tag selects is null."""
    return (
        F.when(F.col("event_type") == PERSON_TAG, F.col("person").isNull())
        .when(F.col("event_type") == AUCTION_TAG, F.col("auction").isNull())
        .otherwise(F.col("bid").isNull())
    )


def with_event_time(topic: DataFrame, name: str = "date_time") -> DataFrame:
    return topic.withColumn(name, event_time_column())


def event_times(topic: DataFrame) -> DataFrame:
    """One row per record: record_id, event_type and its event time."""
    rows = topic.select(
        "record_id", "event_type",
        event_time_column().alias("date_time"),
    )
    return distinct_records(rows)


def _flatten(topic: DataFrame, tag_filter: Column, struct: str,
             fields: Sequence[str], times: Sequence[str],
             keep: Sequence[str], dedup: bool = True) -> DataFrame:
    # Project before de-duplicating: the distinct then shuffles only the
    # requested fields, not long text such as descriptions.
    cols = [F.col(k) for k in keep if k != "record_id"]
    out = [F.col("record_id")] + cols + [
        (truncate_ms(F.col(f"{struct}.{f}")) if f in times else F.col(f"{struct}.{f}")).alias(f)
        for f in fields
    ]
    rows = topic.where(tag_filter).select(*out)
    if dedup:
        rows = distinct_records(rows)
    drop = [c for c in ("record_id",) if c not in keep]
    return rows.drop(*drop)


def person_view(topic: DataFrame, keep: Sequence[str] = (),
                fields: Sequence[str] | None = None, dedup: bool = True) -> DataFrame:
    """Every person record flattened (``keep`` adds envelope columns such as record_id)."""
    return _flatten(topic, F.col("event_type") == PERSON_TAG, "person",
                    fields or schemas.PERSON.fieldNames(), ("date_time",), keep, dedup)


def auction_view(topic: DataFrame, keep: Sequence[str] = (),
                 fields: Sequence[str] | None = None, dedup: bool = True) -> DataFrame:
    """Every auction record flattened; date_time and expires truncated to milliseconds."""
    return _flatten(topic, F.col("event_type") == AUCTION_TAG, "auction",
                    fields or schemas.AUCTION.fieldNames(), ("date_time", "expires"), keep, dedup)


def bid_view(topic: DataFrame, keep: Sequence[str] = (),
             fields: Sequence[str] | None = None, dedup: bool = True) -> DataFrame:
    """Every bid record with a non-null bid struct flattened."""
    return _flatten(topic, (F.col("event_type") == BID_TAG) & F.col("bid").isNotNull(), "bid",
                    fields or schemas.BID.fieldNames(), ("date_time",), keep, dedup)
