"""Session settings for the stateful streaming jobs.

The unbounded seller match keeps every qualifying person and auction in
state, so in production that state belongs in RocksDB rather than on the JVM
heap.  ``use_rocksdb_state`` selects the built-in RocksDB provider with
changelog checkpointing (each micro-batch uploads only its changes) and one
memory bound shared by all stores of an executor.  The provider is recorded in
a query's checkpoint, so choose it before the first run of a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rocksdb_settings(max_memory_mb: int = 768, write_buffer_mb: int = 32) -> dict[str, str]:
    return {
        f"{_PREFIX}.providerClass": ROCKSDB_PROVIDER,
        f"{_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        f"{_PREFIX}.rocksdb.maxMemoryUsageMB": str(max_memory_mb),
        f"{_PREFIX}.rocksdb.writeBufferCacheRatio": "0.33",
        f"{_PREFIX}.rocksdb.writeBufferSizeMB": str(write_buffer_mb),
        f"{_PREFIX}.rocksdb.maxWriteBufferNumber": "3",
    }


def use_rocksdb_state(spark: SparkSession, **kw) -> None:
    """Store streaming state in RocksDB for queries started after this call."""
    for key, value in rocksdb_settings(**kw).items():
        spark.conf.set(key, value)


@contextmanager
def session_values(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets session values for queries started within; they are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disk_state(spark: SparkSession, **kw) -> AbstractContextManager[None]:
    """Queries started within keep their state in RocksDB, whatever the session sets."""
    return session_values(spark, rocksdb_settings(**kw))
