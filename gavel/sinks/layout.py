"""Write the keyed result table laid out for lookups by state and by time.

The table is partitioned by state, so reading one state lists one folder.
Inside a state, files are cut and sorted by processing_time, so Parquet's
min/max statistics let a time range skip whole files and row groups.  Most
results are produced soon after their auction was listed; the few late ones
have files of their own, so a range of auction_date_time skips files as well.
Cutting by range rather than hashing on state spreads one large state over as
many files as its share of the data calls for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel import schemas


LATE = "INTERVAL 10 MINUTES"


def write_by_state(store: DataFrame, path: str, partitions: int | None = None) -> None:
    late = F.coalesce(F.col("processing_time") - F.col("auction_date_time") > F.expr(LATE), F.lit(True))
    cut = ["state", "_late", "processing_time"]
    marked = store.withColumn("_late", late)
    ranged = marked.repartitionByRange(partitions, *cut) if partitions else marked.repartitionByRange(*cut)
    laid = ranged.sortWithinPartitions("state", "_late", "processing_time", "auction_date_time").drop("_late")
    laid.write.mode("overwrite").partitionBy("state").parquet(path)


def read_by_state(spark, path: str) -> DataFrame:
    """Read a laid-out table back; the state folder names are read as text."""
    return spark.read.schema(schemas.STORE).parquet(path)
