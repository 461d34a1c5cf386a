"""The SQL form of the seller match equals the DataFrame form."""

from __future__ import annotations

from gavel.plans import topic
from gavel.plans.sql_views import RESULT_TABLE, local_item_suggestion_sql
from tests.helpers import assert_same_rows


def test_sql_match_equals_oracle_and_reruns(spark, odd_dir):
    first = local_item_suggestion_sql(spark, odd_dir)
    assert_same_rows(first, odd_dir, topic.LOCAL_ITEM_SUGGESTION_SQL, ignore=("processing_time",))
    again = local_item_suggestion_sql(spark, odd_dir)
    assert again.count() == first.count()
    spark.sql(f"DROP TABLE {RESULT_TABLE}")  # a new session's catalog doesn't know the table, its files stay
    assert local_item_suggestion_sql(spark, odd_dir).count() == again.count()
    assert spark.table("persons").columns[:2] == ["id", "name"]
