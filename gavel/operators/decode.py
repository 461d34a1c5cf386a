"""Classify and decode raw topic messages.

Each message gets exactly one outcome, checked in this order: ``null`` (no
payload), ``blank`` (only white space), ``invalid_json`` (not one JSON
object), ``bad_field`` (a known field of the wrong JSON type or a timestamp in
another form), ``unknown_tag`` (well-formed, tag null or not 0, 1 or 2) and
``ok``.  ``unknown_tag`` and ``ok`` messages are well-formed and decode; the
others, null payloads aside, are malformed.

The payload is parsed once.  Types are checked at each known field's own place,
so unknown fields may hold anything, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.jsonfns import (
    CORRUPT,
    bad_texts,
    bad_timestamp,
    one_value,
    parse_listed,
    timestamp_texts,
    trimmed,
    typed_entity,
)

WELL_FORMED = ("ok", "unknown_tag")
MALFORMED = ("blank", "invalid_json", "bad_field")
KNOWN_TAGS = (0, 1, 2)


def _outcome(listed: Column, text: Column, payload: Column) -> Column:
    raw = F.get(listed["values"], F.lit(0))
    one_object = text.startswith("{") & text.endswith("}")
    wrong_field = reduce(lambda a, b: a | b, [bad_timestamp(t) for t in timestamp_texts(raw)] + bad_texts(raw))
    tag = raw["event_type"]
    return (
        F.when(payload.isNull(), "null")
        .when(text == "", "blank")
        .when(~one_object | ~one_value(text, listed), "invalid_json")
        .when(listed[CORRUPT].isNotNull() | wrong_field, "bad_field")
        .when(tag.isNull() | ~tag.isin(*KNOWN_TAGS), "unknown_tag")
        .otherwise("ok")
    )


def _pinned(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed once per row.

    Catalyst merges adjacent projections and would then repeat an expensive
    expression (a JSON parse) for every column that reads it; a one-element
    ``inline`` generator is not merged, so the value is computed once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``outcome`` and the decoded envelope (event_type, person, auction, bid).

    Works on batch and streaming DataFrames; copies are not removed here.
    """
    staged = _pinned(messages, _text=trimmed(F.col("payload")))
    staged = _pinned(staged, _listed=parse_listed(F.col("_text")))
    raw = F.get(F.col("_listed")["values"], F.lit(0))
    staged = _pinned(staged, outcome=_outcome(F.col("_listed"), F.col("_text"), F.col("payload")))
    return staged.select(
        *[F.col(c) for c in messages.columns],
        "outcome",
        raw["event_type"].alias("event_type"),
        typed_entity(raw["person"], schemas.PERSON).alias("person"),
        typed_entity(raw["auction"], schemas.AUCTION).alias("auction"),
        typed_entity(raw["bid"], schemas.BID).alias("bid"),
    )


def landing_rows(classified: DataFrame) -> DataFrame:
    """One narrow row per message for landing: decoded fields or the raw payload.

    Malformed messages keep their payload and a reason; decoded ones drop the
    payload so that the de-duplicating shuffle does not carry it twice.
    """
    malformed = F.col("outcome").isin(*MALFORMED)
    decoded = F.col("outcome").isin(*WELL_FORMED)
    return classified.where(F.col("outcome") != "null").select(
        "record_id", "topic_partition", "log_time",
        F.when(malformed, "quarantine").otherwise("decoded").alias("kind"),
        F.when(decoded, F.col("event_type")).alias("event_type"),
        F.when(decoded, F.col("person")).alias("person"),
        F.when(decoded, F.col("auction")).alias("auction"),
        F.when(decoded, F.col("bid")).alias("bid"),
        F.when(malformed, F.col("payload")).alias("payload"),
        F.when(malformed, F.col("outcome")).alias("reason"),
    )


DECODED_COLUMNS = ["record_id", "event_type", "person", "auction", "bid"]
LANDED_COLUMNS = ["record_id", "topic_partition", "log_time", "event_type", "person",
                  "auction", "bid"]
QUARANTINE_COLUMNS = ["record_id", "topic_partition", "log_time", "payload", "reason"]


def decoded_topic(messages: DataFrame) -> DataFrame:
    """The well-formed messages as topic records; copies are not removed here."""
    return classify_messages(messages).where(F.col("outcome").isin(*WELL_FORMED)).select(*LANDED_COLUMNS)


def fail_on_malformed(classified: DataFrame) -> DataFrame:
    """Decoded rows, raising an error on the first malformed message instead."""
    malformed = F.col("outcome").isin(*MALFORMED)
    message = F.concat(F.lit("malformed message, record_id "), F.col("record_id").cast("string"),
                       F.lit(": "), F.col("outcome"))
    checked = classified.where(F.col("outcome") != "null").where(
        F.when(malformed, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*DECODED_COLUMNS)
