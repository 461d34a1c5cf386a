"""Joins of many rows to one row per key, where a few keys hold much of the data.

Adaptive execution splits a hot key only if both sides of a join are shuffled for
that join.  A reference table that was just aggregated by the key is not shuffled
again, so the hot key would stay in one task.  Here the heaviest keys are found
first and their rows dealt to several tasks, each with its own copy of the key's
reference row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVIEST = 200   # keys that are split; any other key holds under 1/200 of the rows
PARTS = 64       # tasks that share a split key

_PART = "_part"


def join_split(rows: DataFrame, reference: DataFrame, key: str, how: str = "inner",
               counted: DataFrame | None = None) -> DataFrame:
    """``rows`` joined to ``reference``, which has one row per ``key``; ``how`` is inner or left.

    Runs one job to count the rows per key; only the heaviest keys reach the driver.
    ``counted`` is a cheaper table to count the keys in, if there is one.  Which
    keys are split changes nothing in the result.
    """
    heaviest = (rows if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), key).limit(HEAVIEST)
    split = F.col(key).isin([r[key] for r in heaviest.collect()])
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn(_PART, F.when(split, part).otherwise(0))
    copies = F.when(split, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(reference.withColumn(_PART, F.explode(copies)), on=[key, _PART], how=how).drop(_PART)
