"""Decoding the topic's JSON payloads with ``from_json``.

The payload is parsed once against a raw schema in which timestamps are text
and both spellings of the renamed fields (``date_time``/``dateTime`` and
``initial_bid``/``initialBid``) are present; the typed envelope is then built
from it.  Field names are case-sensitive and unknown fields are ignored.

A message is malformed when it is blank, is not one JSON object (cut short,
single quotes, trailing text), has a known field of the wrong JSON type (a
quoted number) or carries a timestamp that is not ``yyyy-MM-dd HH:mm:ss[.f]``
or ``yyyy-MM-ddTHH:mm:ss[.f][Z]``.  Timestamps are UTC and truncated to
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas

CORRUPT = "_corrupt_record"

_TS_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)$"


def _raw_struct(entity: T.StructType, spellings: dict[str, str]) -> T.StructType:
    """The struct as parsed: timestamps are text still, texts keep their JSON type."""
    raw_types = {T.TimestampType: T.StringType(), T.StringType: T.VariantType()}
    fields = []
    for f in entity.fields:
        dtype = raw_types.get(type(f.dataType), f.dataType)
        fields.append(T.StructField(f.name, dtype))
        if f.name in spellings:
            fields.append(T.StructField(spellings[f.name], dtype))
    return T.StructType(fields)


_SECOND_SPELLING = {"date_time": "dateTime", "initial_bid": "initialBid"}
_ENTITIES = (("person", schemas.PERSON), ("auction", schemas.AUCTION), ("bid", schemas.BID))

RAW_PAYLOAD = T.StructType([
    T.StructField("event_type", T.IntegerType()),
    T.StructField("person", _raw_struct(schemas.PERSON, _SECOND_SPELLING)),
    T.StructField("auction", _raw_struct(schemas.AUCTION, _SECOND_SPELLING)),
    T.StructField("bid", _raw_struct(schemas.BID, _SECOND_SPELLING)),
])

# The parser stops after the first value and ignores the rest.  Inside a list, anything
# that follows the object breaks the syntax or makes the list longer.
_LISTED_PAYLOAD = T.StructType([
    T.StructField("values", T.ArrayType(RAW_PAYLOAD)),
    T.StructField(CORRUPT, T.StringType()),
])

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def trimmed(payload: Column) -> Column:
    """Payload without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(payload, r"^\s+|\s+$", "")


def parse_listed(text: Column) -> Column:
    """The text parsed as the only member of a list: ``values``, and the text again if anything failed.

    ``values`` is null if the syntax is broken.  It is there, with the failing
    field left null, if a known field has the wrong type.
    """
    return F.from_json(F.concat(F.lit('{"values":['), text, F.lit("]}")), _LISTED_PAYLOAD, JSON_OPTIONS)


def one_value(text: Column, listed: Column) -> Column:
    """Whether the text is a single JSON value.

    A text that could close the list itself is parsed once more, outside a list.
    """
    unlisted = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value string, {CORRUPT} string",
                           JSON_OPTIONS)
    return F.coalesce(F.size(listed["values"]) == 1, F.lit(False)) \
        & (~text.rlike(r"\}\s*\]\s*,") | unlisted[CORRUPT].isNull())


def bad_texts(raw: Column) -> list[Column]:
    """For every text field, whether it holds a number, a truth value, an object or a list."""
    return [F.coalesce(~F.schema_of_variant(raw[name][f.name]).isin("STRING", "VOID"), F.lit(False))
            for name, entity in _ENTITIES for f in entity.fields if isinstance(f.dataType, T.StringType)]


def parse_timestamp(text: Column) -> Column:
    """UTC timestamp from accepted text, truncated to milliseconds; null otherwise."""
    frac = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})", 1), 3, "0")
    canon = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8),
                     F.lit("."), frac, F.lit("Z"))
    return F.when(text.rlike(_TS_TEXT), canon.try_cast("timestamp"))


def bad_timestamp(text: Column) -> Column:
    """True when a timestamp is present but not in an accepted form."""
    return text.isNotNull() & parse_timestamp(text).isNull()


def _entity_fields(raw: Column, entity: T.StructType):
    cols = []
    for f in entity.fields:
        value = raw[f.name]
        if f.name in _SECOND_SPELLING:
            value = F.coalesce(value, raw[_SECOND_SPELLING[f.name]])
        if isinstance(f.dataType, T.TimestampType):
            value = parse_timestamp(value)
        elif isinstance(f.dataType, T.StringType):
            value = value.cast("string")
        cols.append(value.alias(f.name))
    return cols


def typed_entity(raw: Column, entity: T.StructType) -> Column:
    """The typed struct; a null object stays null, ``{}`` gives a struct of nulls."""
    return F.when(raw.isNull(), F.lit(None).cast(entity)).otherwise(
        F.struct(*_entity_fields(raw, entity)))


def timestamp_texts(raw: Column) -> list[Column]:
    """Every timestamp text of the raw payload, in both spellings."""
    out = []
    for name, entity in _ENTITIES:
        for f in entity.fields:
            if isinstance(f.dataType, T.TimestampType):
                out.append(raw[name][f.name])
                if f.name in _SECOND_SPELLING:
                    out.append(raw[name][_SECOND_SPELLING[f.name]])
    return out
