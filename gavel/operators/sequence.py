"""Ordered operations within a key whose history can be very long.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key into
one task.  When one key (a chatty series, a busy bidder) holds a large share of
the data, that task holds it too.  These operators partition the window by the
key *and* a time bucket instead, so one key's rows spread over as many tasks
as it has buckets, and then repair the bucket edges exactly: the first row of a
bucket takes its predecessor from the last row of the nearest earlier
non-empty bucket of the same key.  That repair works on one row per
(key, bucket), a table far smaller than the input, and joins back on the same
(key, bucket) partitioning, so the input is shuffled once.  The repair reads
the input a second time through a map-side aggregate, which is cheap for a
scan; when the input is itself an expensive plan, checkpoint it first.
Keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to

_BUCKET = "_seq_bucket"


def _with_bucket(df: DataFrame, time_col: str, bucket: str) -> DataFrame:
    return df.withColumn(_BUCKET, floor_to(time_col, bucket))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: str = "hour",
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for every column in ``values``: the previous row's value.

    ``order`` must order rows totally within a key (add a unique column to break
    ties); its first column is the timestamp that decides the bucket.  A key's
    first row gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    carried = order + [v for v in values if v not in order]
    staged = _with_bucket(df, order[0], bucket)
    row = F.struct(*[F.col(c).alias(c) for c in carried])
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    staged = staged.withColumn("_prev", F.lag(row).over(inner))

    last = staged.groupBy(*keys, _BUCKET).agg(F.max(row).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET, F.lag("_last").over(outer).alias("_carry"))

    joined = staged.join(carry, on=[*keys, _BUCKET], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[v].alias(prefix + v) for v in values],
    )


def with_running_sum(df: DataFrame, keys: Sequence[str], time: str, value: str, name: str,
                     bucket: str = "hour") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one's time.

    Rows of the same time share their sum.  Sums run within a bucket and start
    from the total of the buckets before it.
    """
    keys = list(keys)
    staged = _with_bucket(df, time, bucket)
    totals = staged.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    start = totals.select(*keys, _BUCKET, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(time)
    summed = staged.withColumn("_within", F.sum(value).over(within)).join(start, on=[*keys, _BUCKET])
    return summed.select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))


def gap_starts(prev_time: Column, time: Column, gap_seconds: float) -> Column:
    """True when a row opens a new group: no predecessor, or a gap of at least ``gap_seconds``."""
    gap = (F.unix_micros(time) - F.unix_micros(prev_time)) / F.lit(1_000_000.0)
    return prev_time.isNull() | (gap >= F.lit(gap_seconds))
