"""Reports that put the live job's topic, result table, write log and metrics side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel import workspace
from gavel.functions.timefns import floor_to, seconds_between, truncate_ms
from gavel.operators import metrics as m
from gavel.operators.matching import local_item_suggestions
from gavel.operators.store import distinct_writes
from gavel.plans import metrics as metric_jobs
from gavel.sinks.keyed_table import KeyedTable
from gavel.sources.tables import read_metrics, read_store, read_topic, read_writes

RESULT_SCHEMA = "auction_results"
STORED_VIEW = f"{RESULT_SCHEMA}.stored_suggestions"
LATENCY_VIEW = f"{RESULT_SCHEMA}.store_latency"


def run_report_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput, state size, cache hits, write stalls and store delay of the job per minute.

    A minute has a row if any of them is known for it.
    """
    samples = m.clean_samples(read_metrics(spark, tables_dir))
    increases = m.increases_per_minute(samples)
    per_second = m.throughput(increases).groupBy("minute").agg(
        F.sum("in_per_second").alias("in_per_second"), F.sum("out_per_second").alias("out_per_second"))
    levels = m.gauge_levels(samples).where(F.col("metric").isin("state_estimate_num_keys", "state_total_sst_files_size"))
    sizes = levels.groupBy("minute").agg(
        F.sum(F.when(F.col("metric") == "state_estimate_num_keys", F.col("value"))).alias("state_keys"),
        F.sum(F.when(F.col("metric") == "state_total_sst_files_size", F.col("value"))).alias("state_bytes"))
    hits = m.cache_hit_ratio(increases).groupBy("minute").agg(
        F.try_divide(F.sum("hits"), F.sum("hits") + F.sum("misses")).alias("cache_hit_ratio"))
    stalls = m.stall_minutes(increases).groupBy("minute").agg(F.sum("stall_seconds").alias("stall_seconds"))
    delay = seconds_between("write_time", "processing_time")
    writes = distinct_writes(read_writes(spark, tables_dir)).where(F.col("processing_time").isNotNull()) \
        .groupBy(floor_to("processing_time", "minute").alias("minute")).agg(
            F.count(F.lit(1)).alias("writes"), F.avg(delay).alias("avg_latency_seconds"),
            F.max(delay).alias("max_latency_seconds"))
    together = reduce(lambda a, b: a.join(b, "minute", "full_outer"), [per_second, sizes, hits, stalls, writes])
    return together.fillna(0, ["stall_seconds", "writes"])


RUN_REPORT_PER_MINUTE_SQL = f"""
WITH t AS (SELECT minute, sum(in_per_second) AS in_per_second, sum(out_per_second) AS out_per_second
           FROM ({metric_jobs.THROUGHPUT_PER_MINUTE_SQL}) GROUP BY minute),
z AS (SELECT minute, sum(value) FILTER (WHERE metric = 'state_estimate_num_keys') AS state_keys,
             sum(value) FILTER (WHERE metric = 'state_total_sst_files_size') AS state_bytes
      FROM ({metric_jobs.STATE_SIZE_PER_MINUTE_SQL})
      WHERE metric IN ('state_estimate_num_keys', 'state_total_sst_files_size') GROUP BY minute),
h AS (SELECT minute, CASE WHEN sum(hits + misses) <> 0 THEN sum(hits) / sum(hits + misses) END AS cache_hit_ratio
      FROM ({metric_jobs.BLOCK_CACHE_HIT_RATIO_SQL}) GROUP BY minute),
s AS (SELECT minute, sum(stall_seconds) AS stall_seconds FROM ({metric_jobs.WRITE_STALL_MINUTES_SQL}) GROUP BY minute),
w AS (SELECT date_trunc('minute', processing_time) AS minute, count(*) AS writes,
             avg((epoch_us(write_time) - epoch_us(processing_time)) / 1e6) AS avg_latency_seconds,
             max((epoch_us(write_time) - epoch_us(processing_time)) / 1e6) AS max_latency_seconds
      FROM (SELECT DISTINCT * FROM result_writes) WHERE processing_time IS NOT NULL GROUP BY 1)
SELECT minute, in_per_second, out_per_second, state_keys, state_bytes, cache_hit_ratio,
       coalesce(stall_seconds, 0) AS stall_seconds, coalesce(writes, 0) AS writes, avg_latency_seconds,
       max_latency_seconds
FROM t FULL JOIN z USING (minute) FULL JOIN h USING (minute) FULL JOIN s USING (minute) FULL JOIN w USING (minute)
"""


DRIVERS = ["in_per_second", "out_per_second", "state_keys", "state_bytes", "cache_hit_ratio", "stall_seconds"]


def delay_correlations(report: DataFrame, most_lag: int = 5) -> DataFrame:
    """How closely the store delay follows each job metric, up to ``most_lag`` minutes later, closest first.

    ``report`` has the columns of :func:`run_report_per_minute`.  Minutes without
    a partner are left out, and so are metrics or delays that never change.
    """
    causes = report.where(F.col("in_per_second").isNotNull()).select("minute", F.explode(F.create_map(
        *[c for d in DRIVERS for c in (F.lit(d), F.col(d).cast("double"))])).alias("driver", "value")) \
        .where(F.col("value").isNotNull())
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_lag))).alias("lag_minutes")
    later = F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("lag_minutes"))
    effects = report.where(F.col("avg_latency_seconds").isNotNull()) \
        .select("minute", F.col("avg_latency_seconds").alias("delay"))
    pairs = causes.select("*", lags).withColumn("minute", later).join(effects, "minute")
    correlation = F.try_divide(F.covar_pop("value", "delay"), F.stddev_pop("value") * F.stddev_pop("delay"))
    found = pairs.groupBy("driver", "lag_minutes").agg(
        F.count(F.lit(1)).alias("pairs"), correlation.alias("correlation"),
        (F.min("value") < F.max("value")).alias("varies"), (F.min("delay") < F.max("delay")).alias("delays_vary"))
    order = Window.orderBy(F.abs("correlation").desc(), "driver", "lag_minutes")   # a few rows per metric
    return found.where("pairs >= 3 AND varies AND delays_vary").select(
        "driver", "lag_minutes", "pairs", "correlation", F.row_number().over(order).alias("rank"))


def latency_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which metrics of the job go along with slow storing, in the same minute or some minutes ahead."""
    workspace.checkpoint_root(spark)
    return delay_correlations(run_report_per_minute(spark, tables_dir).checkpoint())


LATENCY_DRIVERS_SQL = f"""
WITH r AS ({RUN_REPORT_PER_MINUTE_SQL}),
c AS (UNPIVOT (SELECT minute, {", ".join(f"{d}::DOUBLE AS {d}" for d in DRIVERS)} FROM r WHERE in_per_second IS NOT NULL)
      ON {", ".join(DRIVERS)} INTO NAME driver VALUE v),
p AS (SELECT driver, lag::INTEGER AS lag_minutes, v, e.avg_latency_seconds AS delay
      FROM c, range(6) t(lag), r e WHERE e.minute = c.minute + to_minutes(lag) AND e.avg_latency_seconds IS NOT NULL),
k AS (SELECT driver, lag_minutes, count(*) AS pairs, corr(v, delay) AS correlation FROM p GROUP BY ALL
      HAVING count(*) >= 3 AND min(v) < max(v) AND min(delay) < max(delay))
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC, driver, lag_minutes) AS rank FROM k
"""


def suggestion_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results against the matches recomputed from the topic, one row per auction id."""
    shown = ["name", "city", "state", "auction_date_time"]
    matches = local_item_suggestions(read_topic(spark, tables_dir)).select("id", *shown).dropna() \
        .groupBy("id", *shown).agg(F.count(F.lit(1)).alias("n"))
    stored = read_store(spark, tables_dir).select("id", *shown) \
        .withColumn("auction_date_time", truncate_ms("auction_date_time"))
    # Both sides in one table: a combination that is stored and matched shows up with both marks.
    both = matches.withColumn("stored", F.lit(0)).unionByName(
        stored.withColumns({"n": F.lit(0).cast("bigint"), "stored": F.lit(1)}))
    per_version = both.groupBy("id", *shown).agg(F.sum("n").alias("n"), F.max("stored").alias("stored"))
    per_id = per_version.groupBy("id").agg(
        F.sum("n").alias("matches"), F.max("stored").alias("stored"),
        F.max((F.col("stored") == 1) & (F.col("n") > 0)).alias("equal"))
    status = F.when(F.col("stored") == 0, "missing").when(F.col("matches") == 0, "unexplained") \
        .when(F.col("equal"), "confirmed").otherwise("different")
    return per_id.select("id", status.alias("status"), "matches")


SUGGESTION_STORE_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM auction_events),
p AS (SELECT person.id AS person, person.name AS name, person.city AS city, person.state AS state
      FROM ev WHERE event_type = 0 AND person.state IN ('or', 'id', 'ca')),
a AS (SELECT auction.id AS id, auction.seller AS person, date_trunc('millisecond', auction.date_time) AS listed
      FROM ev WHERE event_type = 1 AND auction.category = 10),
m AS (SELECT id, name, city, state, listed FROM a JOIN p USING (person)
      WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND listed IS NOT NULL),
j AS (SELECT coalesce(m.id, s.id) AS id, count(m.id) AS matches, count(s.id) AS stored,
             coalesce(bool_or(m.name = s.name AND m.city = s.city AND m.state = s.state
                              AND m.listed = date_trunc('millisecond', s.auction_date_time)), false) AS same
      FROM m FULL JOIN suggestion_store s ON m.id = s.id GROUP BY 1)
SELECT id, CASE WHEN stored = 0 THEN 'missing' WHEN matches = 0 THEN 'unexplained' WHEN same THEN 'confirmed'
                ELSE 'different' END AS status, matches
FROM j
"""

_LATENCY_REPORT = """
SELECT process_minute, count(*) AS events_processed, avg(delay) AS avg_latency_seconds,
       min(delay) AS min_latency_seconds, max(delay) AS max_latency_seconds
FROM (SELECT date_trunc('MINUTE', processing_time) AS process_minute,
             (unix_micros(ingest_time) - unix_micros(processing_time)) / 1e6D AS delay FROM {stored})
GROUP BY process_minute ORDER BY process_minute DESC
"""


def register_store_views(spark: SparkSession, table: KeyedTable) -> None:
    """Name the keyed table and its latency report for SQL users.

    The views read the table when they are queried, so they show what was written since.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {RESULT_SCHEMA}")
    spark.sql(f"CREATE OR REPLACE VIEW {STORED_VIEW} AS {table.current_sql()}")
    spark.sql(f"CREATE OR REPLACE VIEW {LATENCY_VIEW} AS {_LATENCY_REPORT.format(stored=STORED_VIEW)}")


def store_latency_view(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The store latency report, asked from its view after the logged writes were applied.

    With the ``folder`` of an earlier run, the table found there is kept and set up again.
    """
    table = KeyedTable(spark, folder or workspace.run_dir(spark, "store_latency_view"))
    table.initialise(read_store(spark, tables_dir))
    register_store_views(spark, table)
    table.apply_writes(read_writes(spark, tables_dir), 0)
    return spark.table(LATENCY_VIEW)
