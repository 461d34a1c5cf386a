"""Jobs over the raw JSON messages of the topic."""

from __future__ import annotations

import logging

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas, workspace
from gavel.functions.timefns import floor_to
from gavel.operators.decode import (
    DECODED_COLUMNS,
    QUARANTINE_COLUMNS,
    WELL_FORMED,
    classify_messages,
    fail_on_malformed,
    landing_rows,
)
from gavel.sources.tables import distinct_records, read_archive, read_messages

_log = logging.getLogger(__name__)


def write_strictly(messages: DataFrame, out_dir: str) -> None:
    """Decode all of ``messages`` into ``out_dir``, once per record; a malformed one fails the run.

    A failed run writes no rows.
    """
    distinct_records(fail_on_malformed(classify_messages(messages))).write.parquet(out_dir)


def event_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of the archived topic, with the current topic decoded in a run of its own.

    The current topic may hold malformed messages: its run then fails, is logged
    and leaves nothing behind, and the archive is decoded all the same.  A
    malformed message in the archive fails the job.
    """
    out = workspace.run_dir(spark, "event_decode_strict")
    try:
        write_strictly(read_messages(spark, tables_dir), f"{out}/current")
    except SparkRuntimeException as failure:
        if failure.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        _log.warning("current topic not decoded: %s", failure)
    write_strictly(read_archive(spark, tables_dir), f"{out}/archive")
    return spark.read.schema(schemas.TOPIC).parquet(f"{out}/archive").select(*DECODED_COLUMNS)


def land_decoded(spark: SparkSession, messages: DataFrame, out_dir: str
                 ) -> tuple[DataFrame, DataFrame]:
    """Decode, remove copies and write decoded and quarantined messages in one pass.

    Returns the written decoded table and quarantine table, read back.
    """
    rows = distinct_records(landing_rows(classify_messages(messages)))
    rows.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    decoded = spark.read.parquet(f"{out_dir}/kind=decoded") if _exists(spark, f"{out_dir}/kind=decoded") \
        else spark.createDataFrame([], _landed_schema())
    quarantine = spark.read.parquet(f"{out_dir}/kind=quarantine") \
        if _exists(spark, f"{out_dir}/kind=quarantine") \
        else spark.createDataFrame([], schemas.QUARANTINE)
    return decoded, quarantine.select(*QUARANTINE_COLUMNS)


def _landed_schema():
    from pyspark.sql import types as T
    return T.StructType([f for f in schemas.TOPIC.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def event_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events from the well-formed messages; malformed ones go to a quarantine table."""
    out = workspace.run_dir(spark, "event_decode_quarantine")
    decoded, _ = land_decoded(spark, read_messages(spark, tables_dir), out)
    return decoded.select(*DECODED_COLUMNS)


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per decoding outcome."""
    classified = classify_messages(read_messages(spark, tables_dir))
    outcomes = distinct_records(classified.select("record_id", "outcome"))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def message_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed keyed messages whose key differs from the id inside the payload."""
    classified = classify_messages(read_messages(spark, tables_dir))
    expected = (
        F.when(F.col("event_type") == 0, F.col("person.id"))
        .when(F.col("event_type") == 1, F.col("auction.id"))
        .when(F.col("event_type") == 2, F.col("bid.auction"))
    ).cast("string")
    keyed = classified.where(
        F.col("outcome").isin(*WELL_FORMED) & F.col("msg_key").isNotNull()
        & F.col("event_type").isin(0, 1, 2)
    ).select("record_id", "msg_key", expected.alias("expected_key"))
    mismatched = keyed.where(F.col("expected_key").isNull()
                             | (F.col("msg_key") != F.col("expected_key")))
    return distinct_records(mismatched)


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and null payloads per topic partition and minute."""
    messages = read_messages(spark, tables_dir)
    narrow = distinct_records(messages.select(
        "record_id", "topic_partition",
        floor_to("log_time", "minute").alias("log_minute"),
        F.octet_length("payload").alias("bytes"),
    ))
    return narrow.groupBy("topic_partition", "log_minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if(F.col("bytes").isNull()).alias("null_payloads"),
    )


PARTITION_THROUGHPUT_SQL = """
SELECT topic_partition, date_trunc('minute', log_time) AS log_minute,
       count(*) AS messages, coalesce(sum(octet_length(encode(payload))), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads
FROM (SELECT DISTINCT * FROM event_messages)
GROUP BY ALL
"""
