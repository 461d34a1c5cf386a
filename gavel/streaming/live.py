"""The live jobs: from a stream of raw topic messages to printed and stored results.

They take any streaming DataFrame with the columns of ``schemas.MESSAGES``, such
as :func:`gavel.streaming.sources.read_kafka_messages`.  ``trigger`` is passed to
the stream, for example ``{"processingTime": "1 second"}`` to run until stopped;
by default a job ends when it has caught up.  A job started again with the same
folder goes on where it stopped.  Malformed messages are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gavel import schemas, workspace
from gavel.operators.decode import QUARANTINE_COLUMNS, classify_messages, decoded_topic, landing_rows
from gavel.operators.matching import local_item_suggestions
from gavel.plans.topic import converted_bids
from gavel.sinks.keyed_table import KeyedTable
from gavel.sources.tables import distinct_records
from gavel.streaming import runs
from gavel.streaming.sources import stream_messages

MALFORMED = "kind = 'quarantine'"


def convert_messages(messages: DataFrame, folder: str, trigger: dict | None = None,
                     print_rows: bool = True) -> StreamingQuery:
    """Convert the price of every bid; rows are stored below ``folder``/rows and printed by the executors."""
    rows = distinct_records(landing_rows(classify_messages(messages))
                            .where(f"{MALFORMED} OR (event_type = 2 AND bid IS NOT NULL)"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            runs.write_batch(batch.where(MALFORMED).select(*QUARANTINE_COLUMNS), f"{folder}/quarantine", batch_id)
            converted = converted_bids(batch.where(f"NOT {MALFORMED}"))
            runs.write_batch(converted, f"{folder}/rows", batch_id)
            if print_rows:
                converted.foreachPartition(runs.print_rows)
        finally:
            batch.unpersist()

    return runs.start(rows.writeStream.foreachBatch(emit), f"{folder}/checkpoint", trigger)


def match_messages(messages: DataFrame, folder: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Match auctions to local sellers and upsert the matches into the keyed table in ``folder``/table.

    A second query sets malformed messages aside.
    """
    table = KeyedTable(messages.sparkSession, f"{folder}/table")
    table.initialise()

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            runs.write_batch(batch, f"{folder}/rows", batch_id)
            table.apply_matches(batch, batch_id)
        finally:
            batch.unpersist()

    matches = local_item_suggestions(decoded_topic(messages))
    malformed = distinct_records(landing_rows(classify_messages(messages)).where(MALFORMED).select(*QUARANTINE_COLUMNS))
    return [runs.start(matches.writeStream.foreachBatch(store), f"{folder}/checkpoint", trigger),
            runs.start(malformed.writeStream.format("parquet").option("path", f"{folder}/quarantine"),
                       f"{folder}/quarantine-checkpoint", trigger)]


def live_topic_conversion(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every bid of the raw messages with its converted price."""
    out = folder or workspace.run_dir(spark, "live_topic_conversion")
    runs.finish(convert_messages(stream_messages(spark, tables_dir), out))
    return runs.read_batches(spark, f"{out}/rows", schemas.CONVERSION).drop("batch_id")


def live_topic_suggestion(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every match of an auction and a local seller in the raw messages."""
    out = folder or workspace.run_dir(spark, "live_topic_suggestion")
    for query in match_messages(stream_messages(spark, tables_dir), out):
        runs.finish(query)
    return runs.read_batches(spark, f"{out}/rows", schemas.SUGGESTION).drop("batch_id")
