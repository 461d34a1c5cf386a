"""One key that holds most rows: its rows are spread, and results stay the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from gavel.operators.skew import PARTS, join_split
from gavel.operators.windows import sessions


def test_hot_key_is_dealt_to_many_tasks(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 8, 1).when(F.col("id") % 10 == 8, F.col("id")).alias("k"), "id")
    names = spark.createDataFrame([(1, "hot"), (8, "cold"), (7, "unused")], "k long, name string")
    reference = names.groupBy("k").agg(F.max("name").alias("name"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):
            spark.conf.set(k, v)
        found = join_split(rows, reference, "k")
        tasks = found.where(F.col("k") == 1).groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(tasks) > 4 and max(t["count"] for t in tasks) < 0.5 * 16_000
        assert PARTS > 1 and found.columns == ["k", "id", "name"]
        for how in ("inner", "left"):
            split = join_split(rows, reference, "k", how).select("k", "id", "name")
            plain = rows.join(reference, "k", how).select("k", "id", "name")
            assert split.count() == plain.count() and split.exceptAll(plain).isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_split_join_of_empty_tables(spark):
    rows = spark.createDataFrame([], "k long, v long")
    assert join_split(rows, rows.select("k", F.col("v").alias("w")), "k", "left").count() == 0


def test_sessions_meet_across_minutes_and_hours(spark):
    bids = spark.createDataFrame([
        (1, 5, "2026-03-02 00:49:59.999"), (1, 5, "2026-03-02 00:59:59.998"), (1, None, "2026-03-02 01:00:00.000"),
        (1, 6, "2026-03-02 01:10:00.000"), (1, 6, "2026-03-02 01:10:00.000"), (None, 6, "2026-03-02 01:10:00.000"),
        (2, 6, None)], "bidder long, auction long, t string").withColumn("date_time", F.to_timestamp("t"))
    got = sorted((str(r["session_start"]), r["bids"], r["auctions"]) for r in sessions(bids).collect())
    # 9 min 59.999 s is no end; exactly ten minutes are.
    assert got == [("2026-03-02 00:49:59.999000", 3, 1), ("2026-03-02 01:10:00", 2, 1)]
