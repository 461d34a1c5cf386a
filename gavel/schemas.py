"""Schemas of the event envelope, its JSON payload and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

PERSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("emailAddress", T.StringType()),
    T.StructField("creditCard", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("extra", T.StringType()),
])

AUCTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("itemName", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("initial_bid", T.LongType()),
    T.StructField("reserve", T.LongType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("expires", T.TimestampType()),
    T.StructField("seller", T.LongType()),
    T.StructField("category", T.LongType()),
    T.StructField("extra", T.StringType()),
])

BID = T.StructType([
    T.StructField("auction", T.LongType()),
    T.StructField("bidder", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("extra", T.StringType()),
])

# The decoded envelope: a tag and one nullable struct per entity.
ENVELOPE = T.StructType([
    T.StructField("event_type", T.IntegerType()),
    T.StructField("person", PERSON),
    T.StructField("auction", AUCTION),
    T.StructField("bid", BID),
])

# The topic as landed: envelope plus the record's position in the topic.
TOPIC = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    *ENVELOPE.fields,
])

# Raw messages of the topic.
MESSAGES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Output of the seller match (the local item suggestion).
SUGGESTION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("auction_date_time", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
])

# Output of the price conversion.
CLOSED_AUCTION = T.StructType([
    T.StructField("auction", T.LongType()),
    T.StructField("seller", T.LongType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("bids", T.LongType()),
    T.StructField("bidder", T.LongType()),
    T.StructField("price", T.DecimalType(23, 3)),
    T.StructField("bid_time", T.TimestampType()),
])

CONVERSION = T.StructType([
    T.StructField("auction", T.LongType()),
    T.StructField("bidder", T.LongType()),
    T.StructField("price", T.DecimalType(23, 3)),
    T.StructField("dateTime", T.TimestampType()),
    T.StructField("extra", T.StringType()),
])

# The keyed result table: id is the key, only ingest_time may be null.
STORE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("auction_date_time", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

STORE_VALUE_COLUMNS = ["name", "city", "state", "auction_date_time", "processing_time"]
STORE_REQUIRED_COLUMNS = ["id", *STORE_VALUE_COLUMNS]

# Log of rows the matching job sent to the keyed table.
WRITES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("write_seq", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("auction_date_time", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("write_time", T.TimestampType()),
])

# Scraped job metrics.
METRICS = T.StructType([
    T.StructField("sample_time", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("subtask", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

# Counter metrics (monotone totals since worker start); every other metric
# whose name starts with "state_" is a gauge.
COUNTER_METRICS = (
    "state_block_cache_hit",
    "state_block_cache_miss",
    "state_bytes_read",
    "state_bytes_written",
    "state_stall_micros",
    "records_in",
    "records_out",
)

# Quarantine rows for malformed messages.
QUARANTINE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])
