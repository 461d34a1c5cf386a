"""Batch readers over a folder of Parquet tables, one ``<name>.parquet`` each.

Schemas are declared, never inferred, so a missing or retyped column fails at
read time rather than deep inside a job.  Readers return the table as stored;
removing landed copies is left to the jobs, which do it after filtering and
projecting so that the de-duplicating shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gavel import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic as landed (``auction_events``), copies included."""
    return read_table(spark, tables_dir, "auction_events", schemas.TOPIC)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON messages of the topic (``event_messages``), copies included."""
    return read_table(spark, tables_dir, "event_messages", schemas.MESSAGES)


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON messages of an archived topic (``archive_messages``), copies included."""
    return read_table(spark, tables_dir, "archive_messages", schemas.MESSAGES)


def read_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A topic that arrived out of order (``replay_events``), copies included."""
    return read_table(spark, tables_dir, "replay_events", schemas.TOPIC)


def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed result table (``suggestion_store``)."""
    return read_table(spark, tables_dir, "suggestion_store", schemas.STORE)


def read_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of writes sent to the keyed table (``result_writes``)."""
    return read_table(spark, tables_dir, "result_writes", schemas.WRITES)


def read_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped job metrics (``metric_samples``)."""
    return read_table(spark, tables_dir, "metric_samples", schemas.METRICS)


def distinct_records(df: DataFrame, key: str | list[str] = "record_id") -> DataFrame:
    """Keep one copy of rows that were landed more than once.

    Copies are identical rows, so on a batch DataFrame a plain ``distinct`` of
    the projected columns (which include the key) is exact.  It is hash-based
    with a map-side pre-aggregation, and Catalyst can push later filters below
    it because every column is a grouping column.  A streaming DataFrame keeps
    only the key in state instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if df.isStreaming:
        return df.dropDuplicates(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the key columns {missing}")
    return df.distinct()
