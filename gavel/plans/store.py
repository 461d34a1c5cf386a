"""Jobs over the keyed result table and the log of writes sent to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import workspace
from gavel.operators import store as st
from gavel.sinks.layout import read_by_state, write_by_state
from gavel.sources.tables import read_store, read_writes

AS_OF_DEFAULT = dt.datetime(2026, 3, 2, 3, 0, 0, tzinfo=dt.timezone.utc)


def processing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results and their store delay per minute of processing time, newest first."""
    report = st.latency_report(read_store(spark, tables_dir))
    return report.orderBy(F.col("process_minute").desc())


_LATENCY = "(epoch_us(ingest_time) - epoch_us(processing_time)) / 1000000.0"

PROCESSING_LATENCY_SQL = f"""
SELECT date_trunc('minute', processing_time) AS process_minute, count(*) AS events_processed,
       avg({_LATENCY}) AS avg_latency_seconds, min({_LATENCY}) AS min_latency_seconds,
       max({_LATENCY}) AS max_latency_seconds
FROM suggestion_store GROUP BY 1 ORDER BY process_minute DESC
"""


def latency_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store latency report per seller state and minute."""
    return st.latency_report(read_store(spark, tables_dir), by=["state"])


LATENCY_BY_STATE_SQL = f"""
SELECT state, date_trunc('minute', processing_time) AS process_minute, count(*) AS events_processed,
       avg({_LATENCY}) AS avg_latency_seconds, min({_LATENCY}) AS min_latency_seconds,
       max({_LATENCY}) AS max_latency_seconds
FROM suggestion_store GROUP BY 1, 2
"""


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of store delay per minute."""
    return st.latency_quantiles(read_store(spark, tables_dir))


def store_latency_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose delay is negative, over a minute, or missing."""
    return st.latency_outliers(read_store(spark, tables_dir))


STORE_LATENCY_OUTLIERS_SQL = f"""
SELECT id, CASE WHEN ingest_time IS NULL THEN 'missing' WHEN {_LATENCY} < 0 THEN 'negative'
                ELSE 'slow' END AS kind, {_LATENCY} AS latency_seconds
FROM suggestion_store WHERE ingest_time IS NULL OR {_LATENCY} < 0 OR {_LATENCY} > 60
"""


def suggestions_per_state_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored matches, sellers and cities per state and minute of auction time."""
    return st.matches_per_state_minute(read_store(spark, tables_dir))


SUGGESTIONS_PER_STATE_MINUTE_SQL = """
SELECT state, date_trunc('minute', auction_date_time) AS auction_minute, count(*) AS suggestions,
       count(DISTINCT name) AS sellers, count(DISTINCT city) AS cities
FROM suggestion_store GROUP BY 1, 2
"""


def result_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged writes breaking each constraint of the keyed table."""
    return st.constraint_violations(read_writes(spark, tables_dir))


RESULT_CONSTRAINTS_SQL = """
WITH w AS (SELECT DISTINCT * FROM result_writes),
r AS (SELECT count(*) AS n FROM w WHERE id IS NOT NULL
      AND (batch_id, id) IN (SELECT (batch_id, id) FROM w WHERE id IS NOT NULL
                             GROUP BY ALL HAVING count(*) > 1))
SELECT 'null_id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM w
UNION ALL SELECT 'null_name', count(*) FILTER (WHERE name IS NULL) FROM w
UNION ALL SELECT 'null_city', count(*) FILTER (WHERE city IS NULL) FROM w
UNION ALL SELECT 'null_state', count(*) FILTER (WHERE state IS NULL) FROM w
UNION ALL SELECT 'null_auction_date_time', count(*) FILTER (WHERE auction_date_time IS NULL) FROM w
UNION ALL SELECT 'null_processing_time', count(*) FILTER (WHERE processing_time IS NULL) FROM w
UNION ALL SELECT 'repeated_id_in_batch', n FROM r
"""


def upsert(spark: SparkSession, store: DataFrame, writes: DataFrame, out_dir: str
           ) -> tuple[DataFrame, DataFrame]:
    """Apply ``writes`` to ``store``, write the merged table and the quarantine, read both back."""
    valid, invalid = st.split_writes(writes)
    invalid.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    st.apply_writes(store, valid).write.mode("overwrite").parquet(f"{out_dir}/table")
    return (spark.read.parquet(f"{out_dir}/table").select(*st.STORE_COLUMNS),
            spark.read.parquet(f"{out_dir}/quarantine"))


def result_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after applying every valid logged write."""
    out = workspace.run_dir(spark, "result_upsert")
    table, _ = upsert(spark, read_store(spark, tables_dir), read_writes(spark, tables_dir), out)
    return table


def _upsert_sql(where: str = "TRUE") -> str:
    return f"""
WITH v AS (SELECT DISTINCT * FROM result_writes
           WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
             AND auction_date_time IS NOT NULL AND processing_time IS NOT NULL AND {where}),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_time DESC, batch_id DESC,
                                   write_seq DESC) AS rn,
             min(write_time) OVER (PARTITION BY id) AS first_write FROM v),
l AS (SELECT * FROM o WHERE rn = 1)
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.name ELSE s.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN l.city ELSE s.city END AS city,
       CASE WHEN l.id IS NOT NULL THEN l.state ELSE s.state END AS state,
       CASE WHEN l.id IS NOT NULL THEN l.auction_date_time ELSE s.auction_date_time END
         AS auction_date_time,
       CASE WHEN l.id IS NOT NULL THEN l.processing_time ELSE s.processing_time END
         AS processing_time,
       CASE WHEN s.id IS NOT NULL THEN s.ingest_time ELSE l.first_write END AS ingest_time
FROM suggestion_store s FULL OUTER JOIN l ON s.id = l.id
"""


RESULT_UPSERT_SQL = _upsert_sql()


def store_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF_DEFAULT
                ) -> DataFrame:
    """The keyed table as it stood at ``as_of``: only writes accepted by then are applied."""
    writes = read_writes(spark, tables_dir).where(F.col("write_time") <= F.lit(as_of))
    out = workspace.run_dir(spark, "store_as_of")
    table, _ = upsert(spark, read_store(spark, tables_dir), writes, out)
    return table


STORE_AS_OF_SQL = _upsert_sql("write_time <= TIMESTAMPTZ '2026-03-02 03:00:00+00'")


def store_changes_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid write classified as insert, update or no-op."""
    valid, _ = st.split_writes(read_writes(spark, tables_dir))
    return st.change_feed(read_store(spark, tables_dir), valid)


STORE_CHANGES_FEED_SQL = """
WITH v AS (SELECT DISTINCT * FROM result_writes
           WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
             AND auction_date_time IS NOT NULL AND processing_time IS NOT NULL),
p AS (SELECT *, lag(struct_pack(name, city, state, auction_date_time, processing_time))
                OVER (PARTITION BY id ORDER BY write_time, batch_id, write_seq) AS prev FROM v)
SELECT p.batch_id, p.write_seq, p.id, p.write_time,
       CASE WHEN p.prev IS NULL AND s.id IS NULL THEN 'insert'
            WHEN coalesce(p.prev, struct_pack(name := s.name, city := s.city, state := s.state,
                          auction_date_time := s.auction_date_time,
                          processing_time := s.processing_time))
                 IS NOT DISTINCT FROM struct_pack(name := p.name, city := p.city, state := p.state,
                          auction_date_time := p.auction_date_time,
                          processing_time := p.processing_time) THEN 'noop'
            ELSE 'update' END AS change
FROM p LEFT JOIN suggestion_store s ON p.id = s.id
"""


def result_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per auction id: writes, distinct versions, batches, first and last write."""
    return st.write_versions(read_writes(spark, tables_dir))


RESULT_VERSIONS_SQL = """
SELECT id, count(*) AS writes,
       count(DISTINCT struct_pack(name, city, state, auction_date_time)) AS versions,
       count(DISTINCT batch_id) AS batches, min(write_time) AS first_write,
       max(write_time) AS last_write
FROM (SELECT DISTINCT * FROM result_writes) WHERE id IS NOT NULL GROUP BY id
"""


def store_write_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction ids where the keyed table and the write log disagree."""
    valid, _ = st.split_writes(read_writes(spark, tables_dir))
    return st.reconcile(read_store(spark, tables_dir), valid)


STORE_WRITE_RECONCILE_SQL = """
WITH v AS (SELECT DISTINCT * FROM result_writes
           WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
             AND auction_date_time IS NOT NULL AND processing_time IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_time DESC,
                     batch_id DESC, write_seq DESC) AS rn FROM v) WHERE rn = 1),
j AS (SELECT coalesce(s.id, l.id) AS id, s.id IS NOT NULL AS in_store, l.id IS NOT NULL AS in_writes,
             CASE WHEN s.id IS NOT NULL AND l.id IS NOT NULL THEN
               s.name IS NOT DISTINCT FROM l.name AND s.city IS NOT DISTINCT FROM l.city
               AND s.state IS NOT DISTINCT FROM l.state
               AND s.auction_date_time IS NOT DISTINCT FROM l.auction_date_time
               AND s.processing_time IS NOT DISTINCT FROM l.processing_time END AS matches_last
      FROM suggestion_store s FULL OUTER JOIN l ON s.id = l.id)
SELECT * FROM j WHERE matches_last IS NOT TRUE
"""


def result_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results rewritten for lookups by state and by time, read back."""
    out = workspace.run_dir(spark, "result_layout")
    write_by_state(read_store(spark, tables_dir), out)
    return read_by_state(spark, out).select(*st.STORE_COLUMNS)
