"""Running streaming queries to completion and materialising their results.

``run_available`` processes everything that is available now and stops, the
way a scheduled or backfill run does; the same query with a processing-time
trigger runs continuously.  Progress lives in the checkpoint folder, so a run
that is stopped and started again resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query; without a ``trigger`` it stops once it has used up what is there."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return finish(start(writer, checkpoint))


def print_rows(rows: Iterator[Row]) -> None:
    """Prints the rows of one partition where it is processed."""
    for row in rows:
        print(*row, sep=", ")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replayed batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def remove_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove the folder of a batch that this run has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_folder(root, batch_id))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every batch folder under ``root`` as one table (``batch_id`` included)."""
    from pyspark.sql import types as T

    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(root)


def update_log_writer(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that logs the rows an update-mode query emits per batch."""

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return log


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final result of an update-mode aggregation: each key's last emitted row."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    last = F.max(F.struct(F.col("batch_id"), *[F.col(v) for v in values]))
    return updates.groupBy(*keys).agg(last.alias("_r")).select(
        *keys, *[F.col("_r")[v].alias(v) for v in values])
