"""Jobs about the persons behind the ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import workspace
from gavel.operators.decode import decoded_topic
from gavel.operators.duplicates import linked_ids
from gavel.operators.entities import latest_persons
from gavel.sources.tables import read_archive


def person_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the archived topic that belong to one person, despite typing slips."""
    workspace.checkpoint_root(spark)
    return linked_ids(latest_persons(decoded_topic(read_archive(spark, tables_dir))))
