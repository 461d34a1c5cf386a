"""Scraped job metrics: clean samples, counter increases and per-minute reports.

A series is (instance, metric, subtask).  Counters are totals since the worker
started, so an increase is the difference to the previous sample, or the value
itself when it dropped (the worker restarted from zero).  Gauges are levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to, seconds_between
from gavel.operators.sequence import with_previous
from gavel.schemas import COUNTER_METRICS

SERIES = ["instance", "metric", "subtask"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """One row per (sample_time, instance, metric, subtask); NaN values become null."""
    return samples.select(
        "sample_time", "job", "instance", "metric", "operator", "subtask",
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
    ).distinct()


def counter_samples(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("metric").isin(*COUNTER_METRICS) & F.col("value").isNotNull())


def gauge_samples(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("metric").startswith("state_")
                       & ~F.col("metric").isin(*COUNTER_METRICS)
                       & F.col("value").isNotNull())


def counter_steps(clean: DataFrame, bucket: str = "hour") -> DataFrame:
    """Counter samples with the previous value and time of their series (``prev_value``, ``prev_sample_time``)."""
    counters = counter_samples(clean).select(*SERIES, "sample_time", "value")
    return with_previous(counters, SERIES, ["sample_time"], ["value", "sample_time"], bucket=bucket)


def counter_increases(clean: DataFrame) -> DataFrame:
    """One row per counter sample that has a predecessor, with its increase, minute and the seconds since."""
    steps = counter_steps(clean).where(F.col("prev_value").isNotNull())
    increase = F.when(F.col("value") < F.col("prev_value"), F.col("value")) \
        .otherwise(F.col("value") - F.col("prev_value"))
    return steps.select(*SERIES, "sample_time",
                        floor_to("sample_time", "minute").alias("minute"),
                        increase.alias("increase"),
                        seconds_between("sample_time", "prev_sample_time").alias("seconds"))


def increases_per_minute(clean: DataFrame) -> DataFrame:
    return counter_increases(clean).groupBy(*SERIES, "minute").agg(
        F.sum("increase").alias("increase"),
        F.count(F.lit(1)).alias("samples"),
    )


def _two_counter_minutes(per_minute: DataFrame, first: str, second: str) -> DataFrame:
    picked = per_minute.where(F.col("metric").isin(first, second))
    return picked.groupBy("instance", "minute").agg(
        F.coalesce(F.sum(F.when(F.col("metric") == first, F.col("increase"))), F.lit(0.0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("metric") == second, F.col("increase"))), F.lit(0.0)).alias("b"),
    )


def throughput(per_minute: DataFrame) -> DataFrame:
    both = _two_counter_minutes(per_minute, "records_in", "records_out")
    return both.select("instance", "minute",
                       (F.col("a") / 60.0).alias("in_per_second"),
                       (F.col("b") / 60.0).alias("out_per_second"))


def cache_hit_ratio(per_minute: DataFrame) -> DataFrame:
    both = _two_counter_minutes(per_minute, "state_block_cache_hit", "state_block_cache_miss")
    total = F.col("a") + F.col("b")
    return both.select("instance", "minute", F.col("a").alias("hits"), F.col("b").alias("misses"),
                       F.when(total != 0, F.col("a") / total).alias("hit_ratio"))


def stall_minutes(per_minute: DataFrame) -> DataFrame:
    stalls = per_minute.where(F.col("metric") == "state_stall_micros")
    per = stalls.groupBy("instance", "minute").agg(
        F.sum("increase").alias("total"),
        F.count_if(F.col("increase") > 0).alias("subtasks_stalled"),
    )
    return per.where(F.col("total") > 0).select(
        "instance", "minute", (F.col("total") / 1_000_000.0).alias("stall_seconds"),
        "subtasks_stalled")


def gauge_levels(clean: DataFrame) -> DataFrame:
    gauges = gauge_samples(clean).withColumn("minute", floor_to("sample_time", "minute"))
    last = gauges.groupBy(*SERIES, "minute").agg(
        F.max_by("value", "sample_time").alias("value"))
    return last.groupBy("instance", "metric", "minute").agg(
        F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("subtasks"),
    )


def scrape_gaps(clean: DataFrame, max_gap_seconds: float = 2.0) -> DataFrame:
    times = clean.select(*SERIES, "sample_time").distinct()
    steps = with_previous(times, SERIES, ["sample_time"], ["sample_time"])
    gap = (F.unix_micros("sample_time") - F.unix_micros("prev_sample_time")) / F.lit(1_000_000.0)
    return steps.where(gap > max_gap_seconds).select(
        *SERIES,
        F.col("prev_sample_time").alias("gap_start"),
        F.col("sample_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def restarts(clean: DataFrame) -> DataFrame:
    resets = counter_steps(clean).where(F.col("value") < F.col("prev_value"))
    return resets.groupBy("instance").agg(
        F.min("sample_time").alias("first_reset"),
        F.count(F.lit(1)).alias("resets"),
        F.count_distinct("metric", "subtask").alias("series"),
    )


def growth_trend(clean: DataFrame) -> DataFrame:
    """OLS slope per gauge series of value against time in hours.

    Hours since the epoch are large numbers with a small spread, which costs the
    slope about half of its digits; time is therefore measured from each
    series' first sample, taken from a one-row-per-series aggregate.
    """
    gauges = gauge_samples(clean)
    origin = gauges.groupBy(*SERIES).agg(F.min("sample_time").alias("_origin"))
    gauges = gauges.join(origin, on=SERIES)
    hours = (F.unix_micros("sample_time") - F.unix_micros("_origin")) / F.lit(3_600_000_000.0)
    per = gauges.groupBy(*SERIES).agg(
        F.regr_slope(F.col("value"), hours).alias("per_hour"),
        F.max_by("value", "sample_time").alias("last_value"),
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("sample_time").alias("_times"),
    )
    return per.where(F.col("_times") >= 2).drop("_times")


def spikes(per_minute_throughput: DataFrame, history: int = 10,
           threshold: float = 3.0) -> DataFrame:
    """Minutes whose input rate is more than ``threshold`` deviations from the previous ``history`` rows.

    The input has one row per instance and minute, so each instance's window
    covers at most one row per minute of its history.
    """
    w = Window.partitionBy("instance").orderBy("minute").rowsBetween(-history, -1)
    stats = per_minute_throughput.select(
        "instance", "minute", "in_per_second",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("in_per_second").over(w).alias("_mean"),
        F.stddev_pop("in_per_second").over(w).alias("_sd"),
    )
    z = (F.col("in_per_second") - F.col("_mean")) / F.col("_sd")
    return stats.where((F.col("_n") == history) & (F.col("_sd") > 0) & (F.abs(z) > threshold)) \
        .select("instance", "minute", "in_per_second", z.alias("z"))
