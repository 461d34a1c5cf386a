"""Jobs that score or forecast: shill bidding, next bids and sink latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import workspace
from gavel.operators import metrics as m
from gavel.operators.forecast import forecast, write_minutes
from gavel.operators.recommend import recommend_auctions
from gavel.operators.shill import shill_scores
from gavel.sources.tables import read_metrics, read_topic, read_writes


def shill_bidding_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bidder's most suspicious seller tie with its shill score and features."""
    workspace.checkpoint_root(spark)
    return shill_scores(read_topic(spark, tables_dir))


def bidder_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open auctions that each bidder is most likely to bid on next."""
    return recommend_auctions(read_topic(spark, tables_dir))


def latency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: forecast store delay and writes, the sink's recent rate and a warning."""
    minutes = write_minutes(read_writes(spark, tables_dir))
    per_minute = m.increases_per_minute(m.clean_samples(read_metrics(spark, tables_dir)))
    sink = per_minute.where(F.col("metric") == "records_out").groupBy("minute") \
        .agg((F.sum("increase") / 60.0).alias("sink_out_per_second"))
    return forecast(minutes, sink)
