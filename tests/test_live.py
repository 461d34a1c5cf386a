"""The live jobs take any stream of raw messages, run on, and resume."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from gavel import schemas
from gavel.plans.messages import event_decode_quarantine
from gavel.plans.topic import converted_bids
from gavel.sinks.keyed_table import KeyedTable
from gavel.streaming import live, runs
from gavel.streaming.sources import stream_folder
from tests.helpers import normalise


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return normalise([tuple(r[c] for c in cols) for r in df.collect()], range(len(cols)))


def _parts(spark, tables_dir, scratch):
    spark.read.parquet(f"{tables_dir}/event_messages.parquet").repartition(3).write.parquet(f"{scratch}/parts")
    os.makedirs(f"{scratch}/topic")
    return sorted(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".parquet"))


def test_conversion_takes_up_later_messages_and_resumes(spark, odd_dir, scratch):
    first, second, third = _parts(spark, odd_dir, scratch)

    def land(name):
        shutil.copy(f"{scratch}/parts/{name}", f"{scratch}/topic/{name}")

    def start():
        messages = stream_folder(spark, f"{scratch}/topic", schemas.MESSAGES)
        return live.convert_messages(messages, f"{scratch}/out", {"processingTime": "0 seconds"}, print_rows=False)

    land(first)
    query = start()
    query.processAllAvailable()
    land(second)  # the job is still running
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    land(third)
    query = start()
    query.processAllAvailable()
    query.stop()
    got = runs.read_batches(spark, f"{scratch}/out/rows", schemas.CONVERSION).drop("batch_id")
    assert _rows(got) == _rows(converted_bids(event_decode_quarantine(spark, odd_dir)))
    assert spark.read.parquet(f"{scratch}/out/quarantine").where(F.col("reason").isNull()).count() == 0


def test_a_batch_writes_only_its_own_rows(spark, scratch):
    rows = "name string, city string, state string, id long, auction_date_time timestamp, processing_time timestamp"
    stamp = F.timestamp_seconds(F.lit(0))
    batches = [spark.createDataFrame([(name, "c", "or", key, None, None)], rows)
               .withColumns({"auction_date_time": stamp, "processing_time": stamp})
               for name, key in (("a", 1), ("b", 2), ("c", 1))]
    table = KeyedTable(spark, scratch)
    table.initialise()
    for number, batch in enumerate(batches):
        table.apply_matches(batch, number, clock=F.timestamp_seconds(F.lit(number)))
        table.apply_matches(batch, number, clock=F.timestamp_seconds(F.lit(99)))  # a replay
        assert spark.read.parquet(f"{scratch}/rows/batch={number}").count() == 1
    got = {r["id"]: (r["name"], r["ingest_time"].second) for r in table.current().collect()}
    assert got == {1: ("c", 0), 2: ("b", 1)}
