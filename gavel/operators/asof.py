"""As-of lookup: the version of an entity that held at a given moment.

Rows and versions of a key are ordered together per minute, and each minute
takes over the last version of the minutes before it.  A key with a large share
of the rows is thus spread over as many tasks as it has minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to


def with_version(rows: DataFrame, versions: DataFrame, key: str, time: str, order: Sequence[str],
                 values: dict[str, str]) -> DataFrame:
    """``rows`` with ``values`` (column of ``versions`` to new name) as they stood at ``time``.

    Both tables have ``key`` and ``time``.  The version with the latest time at or
    before the row's holds; among equal times the largest by ``order``.  Rows
    without such a version, or with a null key, get nulls.
    """
    version = F.struct(time, *order, *values)
    known = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .select(key, time, version.alias("_version"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(known, allowMissingColumns=True) \
        .withColumn("_minute", floor_to(time, "minute"))
    # The frame of an ordered window includes rows of the same time.
    within = Window.partitionBy(key, "_minute").orderBy(time)
    before = Window.partitionBy(key).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_minute").agg(F.max("_version").alias("_last")) \
        .select(key, "_minute", F.max("_last").over(before).alias("_carried"))
    found = both.withColumn("_version", F.max("_version").over(within)).where("_row") \
        .join(carried, [key, "_minute"], "left") \
        .withColumn("_version", F.coalesce("_version", "_carried"))
    return found.select(*rows.columns, *[F.col("_version")[old].alias(new) for old, new in values.items()])
