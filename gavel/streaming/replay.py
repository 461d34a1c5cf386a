"""Replaying a landed topic as a stream, in batches that its log times set.

The landed table is first laid out in one folder per minute of log time.  The
folders are then handed to a running query one after the other, each as soon as
the one before it has been processed, so that every minute is a batch of its own
however many files it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gavel import schemas, workspace
from gavel.operators.events import AUCTION_TAG, PERSON_TAG, event_time_column
from gavel.operators.matching import LOCAL_CATEGORY, LOCAL_STATES, MATCH_BOUND, match_sellers
from gavel.sources.tables import distinct_records, read_replay
from gavel.streaming import runs
from gavel.streaming.settings import session_values

_ROWS_PER_STATE_PARTITION = 100_000   # of one batch; each partition adds files to write in every batch

# A record is late by the watermark of its own batch, and no batch comes without records.
_REPLAY_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _file_system(spark: SparkSession, path: str):
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make_path


def _layout_by_minute(topic: DataFrame, folder: str) -> None:
    """One folder per minute of ``log_time``, its name counting minutes; done once per ``folder``."""
    files, path = _file_system(topic.sparkSession, folder)
    if not files.exists(path(f"{folder}/_SUCCESS")):
        minute = F.format_string("%012d", F.expr("unix_micros(log_time) div 60000000"))
        distinct_records(topic).withColumn("minute", minute).repartitionByRange("log_time") \
            .write.mode("overwrite").partitionBy("minute").parquet(folder)


def replay_by_minute(topic: DataFrame, folder: str, build: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Run the query that ``build`` makes of the replayed ``topic``, one batch per minute of ``log_time``.

    Copies of a record count once.  A replay that was stopped goes on where it
    was when it is called with the same ``folder``.
    """
    spark = topic.sparkSession
    waiting, arrived, past = (f"{folder}/{name}" for name in ("waiting", "arrived", "past"))
    _layout_by_minute(topic, waiting)
    files, path = _file_system(spark, folder)
    files.mkdirs(path(arrived))
    files.mkdirs(path(past))

    def minutes(place: str) -> list[str]:
        return sorted(s.getPath().getName() for s in files.listStatus(path(place)) if s.isDirectory())

    def move(minute: str, source: str, target: str) -> None:
        if not files.rename(path(f"{source}/{minute}"), path(f"{target}/{minute}")):
            raise OSError(f"could not move {source}/{minute}")

    busiest = spark.read.schema(topic.schema).parquet(waiting).groupBy(F.date_trunc("minute", "log_time")).count() \
        .agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + busiest // _ROWS_PER_STATE_PARTITION)
    with session_values(spark, {**_REPLAY_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}):
        stream = spark.readStream.schema(topic.schema).option("recursiveFileLookup", "true").parquet(arrived)
        query = runs.start(build(stream), f"{folder}/checkpoint", {"processingTime": "0 seconds"})
    try:
        for minute in minutes(arrived) + minutes(waiting):   # the first one if a replay was stopped at it
            if minute not in minutes(arrived):
                move(minute, waiting, arrived)
            query.processAllAvailable()
            move(minute, arrived, past)
    finally:
        query.stop()


def bounded_matches(stream: DataFrame, delay: str = "1 minute") -> DataFrame:
    """The four-minute seller match, its watermark moved by every record of the topic.

    Records at or behind the watermark are dropped; the others meet every
    partner within the bound that is not late itself, and then expire.
    """
    timed = stream.withColumn("date_time", event_time_column()).withWatermark("date_time", delay)

    def side(entity: str, qualifies: Column, key: str, fields: list[str]) -> DataFrame:
        # Conditions that name the time stay above the watermark, which so sees every record.
        # That goes for the key as well: the join drops null keys as early as it can.
        return timed.where(F.when(qualifies, F.col("date_time")).isNotNull()).select(
            "date_time", F.when(F.col("date_time").isNotNull(), F.col(f"{entity}.{key}")).alias(key),
            *[F.col(f"{entity}.{f}").alias(f) for f in fields])

    auctions = side("auction", (F.col("event_type") == AUCTION_TAG) & (F.col("auction.category") == LOCAL_CATEGORY),
                    "seller", ["id"])
    persons = side("person", (F.col("event_type") == PERSON_TAG) & F.col("person.state").isin(*LOCAL_STATES),
                   "id", ["name", "city", "state"])
    return match_sellers(auctions, persons, bound=MATCH_BOUND)


def stream_local_item_suggestion_bounded_replay(spark: SparkSession, tables_dir: str, folder: str | None = None
                                                ) -> DataFrame:
    """Bounded matches of a topic that arrived out of order, replayed minute by minute."""
    out = folder or workspace.run_dir(spark, "stream_local_item_suggestion_bounded_replay")
    replay_by_minute(read_replay(spark, tables_dir), out, lambda stream: bounded_matches(stream).writeStream
                     .format("parquet").option("path", f"{out}/rows").outputMode("append"))
    return spark.read.schema(schemas.SUGGESTION).parquet(f"{out}/rows")
