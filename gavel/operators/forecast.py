"""Next-minute forecasts of store latency and write volume.

The write log gives, per minute of write time, the writes the store accepted
and their mean delay from production; the scraped metrics give the sink's
output rate.  For each minute the job fits a least-squares line through the
previous ``history`` minutes and reads it one step ahead, which follows a
trend where a moving average lags behind it.  A minute is flagged when the
forecast delay exceeds ``warn_seconds`` or the forecast write rate exceeds
what the sink recently emitted.

The per-minute series has one row per minute of the observed span whatever
the data volume; the trailing fits over it are aggregations keyed by minute,
so no step of the job runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to, seconds_between


def minute_grid(series: DataFrame, time_col: str = "minute") -> DataFrame:
    """Every minute from the first to the last minute of ``series``.

    The span is cut into hours first, and the hours are spread over the
    cluster before each one expands into its minutes, so a long span is not
    generated by a single task.  Minutes are counted from the epoch, which
    keeps the grid free of time-zone and daylight-saving steps.
    """
    bounds = series.agg((F.unix_seconds(F.min(time_col)) / 60).cast("long").alias("lo"),
                        (F.unix_seconds(F.max(time_col)) / 60).cast("long").alias("hi"))
    hours = bounds.select("lo", "hi", F.explode(
        F.sequence(F.floor(F.col("lo") / 60), F.floor(F.col("hi") / 60))).alias("h"))
    hours = hours.repartition("h")
    first = F.greatest(F.col("h") * 60, F.col("lo"))
    last = F.least(F.col("h") * 60 + 59, F.col("hi"))
    return hours.select(F.explode(F.sequence(first, last)).alias("_m")).select(
        F.timestamp_seconds(F.col("_m") * 60).alias(time_col))


def write_minutes(writes: DataFrame) -> DataFrame:
    rows = writes.distinct().where(F.col("processing_time").isNotNull())
    per = rows.groupBy(floor_to("write_time", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.avg(seconds_between("write_time", "processing_time")).alias("avg_latency_seconds"))
    dense = minute_grid(per).join(per, on="minute", how="left")
    return dense.select("minute", F.coalesce("writes", F.lit(0)).alias("writes"),
                        "avg_latency_seconds")


def forecast(minutes: DataFrame, sink_rate: DataFrame | None = None, history: int = 10,
             warn_seconds: float = 2.0) -> DataFrame:
    """Forecast for each minute from the ``history`` minutes before it.

    The last row is the minute after the last one in ``minutes``, the one still
    to come, without observed values.

    Each minute hands its values to each of the ``history`` minutes after it,
    and every minute then aggregates what it was handed.  That is a hash
    aggregation spread over the cluster; an ordered window over the whole
    series would run in a single task.
    """
    if history < 1:
        raise ValueError("history must be at least one minute")
    staged = minutes.withColumn("_x", F.unix_seconds("minute") / F.lit(60.0))
    if sink_rate is not None:
        staged = staged.join(sink_rate, on="minute", how="left")
    else:
        staged = staged.withColumn("sink_out_per_second", F.lit(None).cast("double"))
    values = ["writes", "avg_latency_seconds"]
    handed = staged.select(
        F.explode(F.sequence(F.lit(1), F.lit(history))).alias("_k"),
        "minute", "_x", *values, "sink_out_per_second",
    ).select(F.timestamp_micros(F.unix_micros("minute") + F.col("_k") * 60_000_000)
             .alias("minute"),
             "_k", "_x", *values, "sink_out_per_second")

    def fit(y: str) -> list[F.Column]:
        return [F.regr_slope(F.col(y), F.col("_x")).alias(f"{y}_slope"),
                F.regr_intercept(F.col(y), F.col("_x")).alias(f"{y}_icpt"),
                F.avg(F.col(y)).alias(f"{y}_mean")]

    past = handed.groupBy("minute").agg(
        *fit("writes"), *fit("avg_latency_seconds"),
        F.avg("sink_out_per_second").alias("recent_sink_out_per_second"),
        F.min("_k").alias("_k"))
    # Minutes with a minute right before them: all but the first, and the next one to come.
    joined = past.where(F.col("_k") == 1).join(staged.select("minute", *values), "minute", "left")

    def trend(y: str) -> F.Column:
        """Least-squares line read one step ahead; one value alone stands for itself."""
        line = F.col(f"{y}_icpt") + F.col(f"{y}_slope") * (F.unix_seconds("minute") / F.lit(60.0))
        return F.coalesce(line, F.col(f"{y}_mean"))

    out = joined.select(
        "minute", "writes", "avg_latency_seconds",
        F.greatest(trend("writes"), F.lit(0.0)).alias("forecast_writes"),
        trend("avg_latency_seconds").alias("forecast_latency_seconds"),
        "recent_sink_out_per_second",
    )
    warn = (F.col("forecast_latency_seconds") > warn_seconds) | (
        (F.col("forecast_writes") / 60.0) > F.col("recent_sink_out_per_second"))
    return out.withColumn("warn", F.coalesce(warn, F.lit(False)))
