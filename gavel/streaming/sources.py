"""Streaming readers: a Kafka topic, or a folder of landed Parquet files.

Both give the DataFrames that the batch jobs take, so every operator written
against the landed table also runs on the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a ``<name>.parquet`` folder, or that one file.

    New files added to the folder arrive as new micro-batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_topic(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "auction_events", schemas.TOPIC, **kw)


def stream_messages(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "event_messages", schemas.MESSAGES, **kw)


def stream_writes(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "result_writes", schemas.WRITES, **kw)


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "earliest", group_prefix: str | None = None,
                        min_partitions: int | None = None) -> DataFrame:
    """Read the live topic from Kafka as raw messages, the input of :mod:`gavel.streaming.live`.

    Needs the Spark Kafka connector on the classpath.  For typed events, pass the
    result to :func:`gavel.operators.decode.decoded_topic`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    raw = reader.load()
    # Kafka offsets are unique per partition; together they identify a record.
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
