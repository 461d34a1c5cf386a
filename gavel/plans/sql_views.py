"""The seller match for SQL users: named views over the topic and a result table.

``register_views`` publishes ``persons`` and ``auctions`` (the rows of the
person and auction views) as temporary views, so any SQL client of the
session can query them by name; registering again replaces them.  The match
itself is plain Spark SQL, and its rows go into ``auction_results.
local_item_suggestion``, created if absent.  Catalyst pushes the SQL's filters
below the views' de-duplication and into the Parquet scan, as for the
DataFrame form of the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas, workspace
from gavel.operators.events import auction_view, person_view
from gavel.operators.matching import LOCAL_CATEGORY, LOCAL_STATES
from gavel.sources.tables import read_topic

RESULT_SCHEMA = "auction_results"
RESULT_TABLE = f"{RESULT_SCHEMA}.local_item_suggestion"

# Markers are filled from the operator's category and states; a seller's records multiply, as there.
SELLER_MATCH_SPARK_SQL = """
WITH listings AS (
    SELECT seller AS person, id, date_time AS auction_date_time FROM auctions WHERE category = :category
), sellers AS (
    SELECT id AS person, name, city, state FROM persons WHERE state IN ({states})
)
SELECT name, city, state, id, auction_date_time, now() AS processing_time
FROM sellers JOIN listings USING (person)
"""


def register_views(spark: SparkSession, topic: DataFrame) -> None:
    person_view(topic).createOrReplaceTempView("persons")
    auction_view(topic).createOrReplaceTempView("auctions")


def _result_folder(spark: SparkSession) -> str:
    return f"{workspace.table_dir(spark, RESULT_SCHEMA)}/local_item_suggestion"


def create_result_table(spark: SparkSession) -> None:
    """Create the schema and table if absent; sessions that share a checkpoint folder share the rows."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {RESULT_SCHEMA}")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {RESULT_TABLE} (
            name STRING, city STRING, state STRING, id BIGINT,
            auction_date_time TIMESTAMP, processing_time TIMESTAMP, run STRING
        ) USING parquet PARTITIONED BY (run) LOCATION '{_result_folder(spark)}'""")


def local_item_suggestion_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller match run as SQL text over named views, stored in the result table.

    Each run adds a partition of its own, so the results of earlier runs stay readable.
    """
    register_views(spark, read_topic(spark, tables_dir))
    create_result_table(spark)
    run = uuid.uuid4().hex
    states = {f"state{i}": state for i, state in enumerate(LOCAL_STATES)}
    query = SELLER_MATCH_SPARK_SQL.format(states=", ".join(f":{name}" for name in states))
    spark.sql(query, args={"category": LOCAL_CATEGORY, **states}) \
        .withColumn("run", F.lit(run)).write.insertInto(RESULT_TABLE)
    return spark.read.schema(schemas.SUGGESTION).parquet(f"{_result_folder(spark)}/run={run}")
