"""The keyed result table, kept as a log of its rows and merged when it is read.

A batch only adds its own valid rows, in a folder named after the batch, so its
cost does not depend on the size of the table.  Reading takes each id's last
write and the time it was first stored, in one aggregation.  A batch that was
already stored is skipped, so replaying it (after a restart, say) leaves the
table unchanged; one that failed half-way is written again.

The log is never rewritten, so every batch makes reading a little slower: on a
local disk, 200 batches of 20 rows took a read from 0.2 to 0.5 seconds.  A job with
a batch a second should start a new table, with the current rows, once a day.

The merge is also available as SQL text, so that named views over the table
always answer from the rows stored by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators.store import STORE_COLUMNS, WRITE_ORDER, split_writes

FIRST_ROWS = -1  # batch of the rows that the table started with

# Rows without a write time were there from the start: any write replaces their
# values (nulls are the smallest), and none replaces their ingest time.
_MERGE = """
SELECT id, {values}, first.ingest_time AS ingest_time FROM (
    SELECT id, max(struct({order}, {columns})) AS last, min(struct(write_time, ingest_time)) AS first
    FROM parquet.`{rows}` GROUP BY id)
"""


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, batch: int) -> bool:
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.root}/rows/batch={batch}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def _add(self, rows: DataFrame, batch: int) -> None:
        rows.select(*STORE_COLUMNS, *WRITE_ORDER).write.mode("overwrite").parquet(f"{self.root}/rows/batch={batch}")

    def initialise(self, table: DataFrame | None = None) -> None:
        """Create the table with the rows of ``table``, or empty; an existing table stays as it is."""
        if self._stored(FIRST_ROWS):
            return
        if table is None:
            table = self.spark.createDataFrame([], schemas.STORE)
        unwritten = [F.lit(None).cast(schemas.WRITES[c].dataType).alias(c) for c in WRITE_ORDER]
        self._add(table.select("*", *unwritten), FIRST_ROWS)

    def current_sql(self) -> str:
        """SQL for the table as it stands whenever the query runs."""
        columns = schemas.STORE_VALUE_COLUMNS
        return _MERGE.format(values=", ".join(f"last.{c} AS {c}" for c in columns), columns=", ".join(columns),
                             order=", ".join(WRITE_ORDER), rows=f"{self.root}/rows")

    def current(self) -> DataFrame:
        return self.spark.sql(self.current_sql())

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")

    def apply_writes(self, writes: DataFrame, batch: int) -> None:
        """Store the valid writes of one batch and set the others aside with a reason."""
        if self._stored(batch):
            return
        valid, invalid = split_writes(writes)
        invalid.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch}")
        self._add(valid.withColumn("ingest_time", F.col("write_time")), batch)

    def apply_matches(self, rows: DataFrame, batch: int, clock: Column | None = None) -> None:
        """Upsert one micro-batch of match rows.

        They have no order among themselves: of an id's rows the largest one stays.
        """
        stamp = clock if clock is not None else F.current_timestamp()
        self.apply_writes(rows.select(
            F.lit(batch).cast("bigint").alias("batch_id"), F.lit(0).alias("write_seq"),
            *schemas.STORE_REQUIRED_COLUMNS, stamp.alias("write_time")), batch)
