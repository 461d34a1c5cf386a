"""Readers for the topic, the keyed result table, its write log and the metrics."""

from gavel.sources.tables import (
    distinct_records,
    read_messages,
    read_metrics,
    read_store,
    read_table,
    read_topic,
    read_writes,
    table_path,
)

__all__ = [
    "distinct_records",
    "read_messages",
    "read_metrics",
    "read_store",
    "read_table",
    "read_topic",
    "read_writes",
    "table_path",
]
