"""Upsert match rows into a database table over JDBC.

Spark's JDBC writer only appends or overwrites, so each micro-batch is
validated, reduced to one row per id, written in parallel to a staging table
and then merged by the database in one statement.  ``ingest_time`` is left to
the table's default on insert and never updated, so an id keeps the time it
was first stored.  The statement below is PostgreSQL's; other databases need
their own ``MERGE``.  The JDBC driver of the target must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.schemas import STORE_REQUIRED_COLUMNS

UPSERT_TEMPLATE = (
    "INSERT INTO {table} (name, city, state, id, auction_date_time, processing_time) "
    "SELECT name, city, state, id, auction_date_time, processing_time FROM {staging} "
    "ON CONFLICT (id) DO UPDATE SET name = EXCLUDED.name, city = EXCLUDED.city, "
    "state = EXCLUDED.state, auction_date_time = EXCLUDED.auction_date_time, "
    "processing_time = EXCLUDED.processing_time"
)


def upsert_batch(rows: DataFrame, batch_id: int, url: str, table: str,
                 properties: dict[str, str], writers: int = 4) -> None:
    valid = rows.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in STORE_REQUIRED_COLUMNS)))
    one = valid.groupBy("id").agg(F.max(F.struct(
        "processing_time", "name", "city", "state", "auction_date_time")).alias("r")) \
        .select("r.name", "r.city", "r.state", "id", "r.auction_date_time", "r.processing_time")
    staging = f"{table}_staging_{batch_id}"
    one.repartition(writers).write.mode("overwrite").jdbc(url, staging, properties=properties)
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(UPSERT_TEMPLATE.format(table=table, staging=staging))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.close()
    finally:
        conn.close()


def read_store(spark, url: str, table: str, properties: dict[str, str],
               partitions: int = 8, lower_id: int | None = None,
               upper_id: int | None = None):
    """Read the stored results over JDBC, split on ``id`` into parallel range queries.

    Without id bounds the table is read by one query; pass the id range (for
    example from ``SELECT min(id), max(id)``) to spread the read over
    ``partitions`` connections.
    """
    from gavel import schemas

    if lower_id is None or upper_id is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id,
                             upperBound=upper_id + 1, numPartitions=partitions,
                             properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.STORE.fields])
