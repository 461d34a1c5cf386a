"""Continuous jobs over the topic and the write log.

Each job builds its plan from the same operators as the batch jobs, runs it
over everything available (``trigger(availableNow=True)``), and returns what
it wrote, read back as a batch DataFrame.  Checkpoints and outputs go to a
fresh folder under the session's checkpoint root unless one is passed, and a
job given the folder of an earlier run resumes from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas, workspace
from gavel.functions.timefns import seconds_between
from gavel.functions.money import TOTAL_TYPE
from gavel.operators.bids import priced_bids, priced_bids_all
from gavel.operators.decode import (
    LANDED_COLUMNS,
    QUARANTINE_COLUMNS,
    classify_messages,
    landing_rows,
)
from gavel.operators.events import auction_view, person_view
from gavel.operators.matching import (
    LOCAL_CATEGORY,
    LOCAL_STATES,
    MATCH_BOUND,
    local_item_suggestions,
    match_sellers,
)
from gavel.operators.store import distinct_writes
from gavel.operators.windows import sliding_volume
from gavel.plans.topic import converted_bids
from gavel.sinks.keyed_table import KeyedTable
from gavel.sources.tables import distinct_records, read_store, read_topic
from gavel.streaming import runs
from gavel.streaming.settings import disk_state
from gavel.streaming.sources import stream_folder, stream_messages, stream_topic, stream_writes

_ROWS_PER_FILE = 500_000   # of the topic that throughput_benchmark replays; one task writes a file


def _folder(spark: SparkSession, job: str, folder: str | None) -> str:
    return folder or workspace.run_dir(spark, job)


def stream_currency_conversion(spark: SparkSession, tables_dir: str, folder: str | None = None,
                               print_rows: bool = True, max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    """Convert bid prices continuously; each batch is stored and all of its rows printed.

    Rows are printed where they are processed, to the executors' logs.
    """
    out = _folder(spark, "stream_currency_conversion", folder)
    rows = converted_bids(stream_topic(spark, tables_dir,
                                       max_files_per_trigger=max_files_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # stored and printed from one run of the plan
        runs.write_batch(batch, f"{out}/rows", batch_id)
        if print_rows:
            batch.foreachPartition(runs.print_rows)
        batch.unpersist()

    runs.run_available(rows.writeStream.foreachBatch(emit), f"{out}/checkpoint")
    return runs.read_batches(spark, f"{out}/rows", schemas.CONVERSION).drop("batch_id")


def stream_local_item_suggestion(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The unbounded seller match as a stream-stream join; output rows are stored as Parquet.

    Both sides keep every qualifying row in state (there is no time bound), so
    a partner arriving hours later still matches.  The state is kept on disk.  Only
    the narrow qualifying rows reach it, and each side removes landed copies first.
    """
    out = _folder(spark, "stream_local_item_suggestion", folder)
    topic = stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    writer = local_item_suggestions(topic).writeStream.format("parquet") \
        .option("path", f"{out}/rows").outputMode("append")
    with disk_state(spark):
        runs.run_available(writer, f"{out}/checkpoint")
    return spark.read.schema(schemas.SUGGESTION).parquet(f"{out}/rows")


def stream_local_item_suggestion_bounded(spark: SparkSession, tables_dir: str,
                                         folder: str | None = None, delay: str = "1 minute",
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The four-minute bounded match with watermarks, so kept rows expire.

    A one-minute watermark trails the event time on both sides.  A pair whose
    partner arrives after the watermark has passed it is not produced: that is
    the price of bounded state.  Copies are removed within the watermark too.
    """
    out = _folder(spark, "stream_local_item_suggestion_bounded", folder)
    topic = stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)

    def bounded(side: DataFrame) -> DataFrame:
        timed = side.where(F.col("date_time").isNotNull()).withWatermark("date_time", delay)
        return timed.dropDuplicatesWithinWatermark(["record_id"])

    auctions = bounded(auction_view(topic, keep=["record_id"], dedup=False,
                                    fields=["id", "seller", "category", "date_time"])
                       .where(F.col("category") == LOCAL_CATEGORY))
    persons = bounded(person_view(topic, keep=["record_id"], dedup=False,
                                  fields=["id", "name", "city", "state", "date_time"])
                      .where(F.col("state").isin(*LOCAL_STATES)))
    pairs = match_sellers(auctions, persons, bound=MATCH_BOUND)
    writer = pairs.writeStream.format("parquet").option("path", f"{out}/rows") \
        .outputMode("append")
    runs.run_available(writer, f"{out}/checkpoint")
    return spark.read.schema(schemas.SUGGESTION).parquet(f"{out}/rows")


def suggestion_store_sync(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The live job: match auctions to local sellers and upsert them into the keyed table."""
    out = _folder(spark, "suggestion_store_sync", folder)
    table = KeyedTable(spark, f"{out}/table")
    table.initialise(read_store(spark, tables_dir))
    topic = stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    matches = local_item_suggestions(topic)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # valid and invalid rows are stored from one run of the plan
        try:
            table.apply_matches(batch, batch_id)
        finally:
            batch.unpersist()

    runs.run_available(matches.writeStream.foreachBatch(upsert), f"{out}/checkpoint")
    return table.current()


def topic_landing(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the JSON topic as a typed table, once per record id, with a quarantine."""
    out = _folder(spark, "topic_landing", folder)
    messages = stream_messages(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    rows = distinct_records(landing_rows(classify_messages(messages)))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            runs.write_batch(batch.where(F.col("kind") == "decoded").select(*LANDED_COLUMNS),
                             f"{out}/landed", batch_id)
            runs.write_batch(batch.where(F.col("kind") == "quarantine")
                             .select(*QUARANTINE_COLUMNS), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    runs.run_available(rows.writeStream.foreachBatch(land), f"{out}/checkpoint")
    return runs.read_batches(spark, f"{out}/landed", schemas.TOPIC).drop("batch_id")


def join_state_census(spark: SparkSession, tables_dir: str, folder: str | None = None
                      ) -> DataFrame:
    """Rows and keys held by each side of the unbounded match after a full run."""
    out = _folder(spark, "join_state_census", folder)
    topic = stream_topic(spark, tables_dir)
    writer = local_item_suggestions(topic).writeStream.format("noop")
    runs.run_available(writer, f"{out}/checkpoint")
    meta = spark.read.format("state-metadata").load(f"{out}/checkpoint")
    join_op = meta.where(F.col("operatorName") == "symmetricHashJoin") \
        .select("operatorId").first()[0]
    parts = []
    for side, name in (("left", "auction"), ("right", "person")):
        state = spark.read.format("statestore").option("operatorId", join_op) \
            .option("joinSide", side).load(f"{out}/checkpoint")
        parts.append(state.agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count_distinct("key").alias("n_keys"))
                     .select(F.lit(name).alias("side"), "n_rows", "n_keys"))
    return parts[0].unionByName(parts[1])


def write_latency_per_minute(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously report the delay from producing a result row to storing it, per minute."""
    out = _folder(spark, "write_latency_per_minute", folder)
    writes = stream_writes(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    writes = distinct_writes_stream(writes).where(F.col("processing_time").isNotNull())
    lat = seconds_between("write_time", "processing_time")
    report = writes.groupBy(F.window("processing_time", "1 minute").start.alias("process_minute")) \
        .agg(F.count(F.lit(1)).alias("writes"), F.avg(lat).alias("avg_latency_seconds"),
             F.min(lat).alias("min_latency_seconds"), F.max(lat).alias("max_latency_seconds"))
    writer = report.writeStream.outputMode("update").foreachBatch(
        runs.update_log_writer(f"{out}/updates"))
    runs.run_available(writer, f"{out}/checkpoint")
    updates = spark.read.parquet(f"{out}/updates")
    return runs.latest_per_key(updates, ["process_minute"])


def distinct_writes_stream(writes: DataFrame) -> DataFrame:
    """Writes logged twice count once: by (batch_id, write_seq) on a stream."""
    if writes.isStreaming:
        return writes.dropDuplicates(["batch_id", "write_seq"])
    return distinct_writes(writes)


def bid_volume_sliding(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously report bids and volume per auction over ten-minute windows sliding by a minute."""
    out = _folder(spark, "bid_volume_sliding", folder)
    topic = stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    report = sliding_volume(priced_bids(topic))
    writer = report.writeStream.outputMode("update").foreachBatch(
        runs.update_log_writer(f"{out}/updates"))
    runs.run_available(writer, f"{out}/checkpoint")
    updates = spark.read.parquet(f"{out}/updates")
    return runs.latest_per_key(updates, ["auction", "window_start"])


def bids_per_minute(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously count bids, converted volume and distinct bidders per minute of event time.

    A streaming aggregation cannot count distinct values, so the stream keeps
    one state row per (minute, bidder) with that pair's bids and volume, and
    the report rolls the latest rows up per minute: bids and volume add up, and
    each non-null bidder of a minute is one pair.  Nothing is dropped for
    lateness; the state holds one row per active bidder and minute.
    """
    out = _folder(spark, "bids_per_minute", folder)
    topic = stream_topic(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    bids = priced_bids_all(topic).where(F.col("date_time").isNotNull())
    pairs = bids.groupBy(F.window("date_time", "1 minute").start.alias("window_start"), "bidder") \
        .agg(F.count(F.lit(1)).alias("bids"), F.sum("price").alias("volume"))
    writer = pairs.writeStream.outputMode("update").foreachBatch(
        runs.update_log_writer(f"{out}/updates"))
    runs.run_available(writer, f"{out}/checkpoint")
    latest = runs.latest_per_key(spark.read.parquet(f"{out}/updates"), ["window_start", "bidder"])
    return latest.groupBy("window_start").agg(
        F.sum("bids").alias("bids"),
        F.sum("volume").cast(TOTAL_TYPE).alias("volume"),
        F.count("bidder").alias("bidders"),
    )


def throughput_benchmark(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         batches: int = 6) -> DataFrame:
    """Speed and join state of the match and the conversion, their rows discarded.

    The topic is replayed in up to ``batches`` parts.  Each gives a row, so that the
    growth of the state can be seen; events and events_per_second are the whole job's.
    """
    out = _folder(spark, "throughput_benchmark", folder)
    landed = read_topic(spark, tables_dir)
    files = 1 + landed.count() // (batches * _ROWS_PER_FILE)   # of a batch
    landed.repartitionByRange(batches * files, "log_time").write.parquet(f"{out}/topic")
    events = spark.read.parquet(f"{out}/topic").select("record_id").distinct().count()
    results = []
    for name, build in (("currency_conversion", converted_bids), ("local_item_suggestion", local_item_suggestions)):
        topic = stream_folder(spark, f"{out}/topic", schemas.TOPIC, max_files_per_trigger=files)
        query = runs.run_available(build(topic).writeStream.format("noop"), f"{out}/{name}")
        steps = [(p["batchId"], p["batchDuration"] / 1000.0, p["stateOperators"]) for p in query.recentProgress]
        total = sum(seconds for _, seconds, _ in steps)
        results += [(name, batch, seconds, sum(s["numRowsTotal"] for s in states),
                     sum(s["memoryUsedBytes"] for s in states), events, events / total)
                    for batch, seconds, states in steps]
    return spark.createDataFrame(results, "job string, batch bigint, seconds double, state_rows bigint, "
                                          "state_bytes bigint, events bigint, events_per_second double")
