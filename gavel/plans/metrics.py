"""Jobs over the scraped job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import metrics as m
from gavel.operators.changes import level_changes
from gavel.sources.tables import read_metrics


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_samples(read_metrics(spark, tables_dir))


def metric_sample_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample per series and time, NaN values marked missing."""
    return _clean(spark, tables_dir)


def counter_increase_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter increases per series and minute, a drop counting as a restart from zero."""
    return m.increases_per_minute(_clean(spark, tables_dir))


def throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read and written per second, per worker and minute."""
    return m.throughput(m.increases_per_minute(_clean(spark, tables_dir)))


def block_cache_hit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State store block cache hits, misses and hit ratio per worker and minute."""
    return m.cache_hit_ratio(m.increases_per_minute(_clean(spark, tables_dir)))


def state_size_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state gauge per worker and minute: sum over subtasks of their last value."""
    return m.gauge_levels(_clean(spark, tables_dir))


def metric_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each metric series moved to a new level, with its level before and after."""
    return level_changes(_clean(spark, tables_dir))


def write_stall_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which a worker's state store stalled writes."""
    return m.stall_minutes(m.increases_per_minute(_clean(spark, tables_dir)))


def scrape_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive samples of a series more than two seconds apart."""
    return m.scrape_gaps(_clean(spark, tables_dir))


def worker_restart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workers whose counters fell back toward zero."""
    return m.restarts(_clean(spark, tables_dir))


def state_growth_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares growth per hour of every state gauge series."""
    return m.growth_trend(_clean(spark, tables_dir))


def metric_spike_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where a worker's input rate departs sharply from its recent level."""
    return m.spikes(m.throughput(m.increases_per_minute(_clean(spark, tables_dir))))


_CLEAN = """
s AS (SELECT DISTINCT sample_time, job, instance, metric, operator, subtask,
             CASE WHEN lower(value::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE value END AS value
      FROM metric_samples)"""

_COUNTERS = "('state_block_cache_hit', 'state_block_cache_miss', 'state_bytes_read', " \
            "'state_bytes_written', 'state_stall_micros', 'records_in', 'records_out')"

_INCREASES = f"""{_CLEAN},
c AS (SELECT instance, metric, subtask, sample_time, value,
             lag(value) OVER (PARTITION BY instance, metric, subtask ORDER BY sample_time) AS prev
      FROM s WHERE metric IN {_COUNTERS} AND value IS NOT NULL),
i AS (SELECT instance, metric, subtask, date_trunc('minute', sample_time) AS minute,
             CASE WHEN value < prev THEN value ELSE value - prev END AS inc
      FROM c WHERE prev IS NOT NULL),
pm AS (SELECT instance, metric, subtask, minute, sum(inc) AS increase, count(*) AS samples
       FROM i GROUP BY ALL)"""

METRIC_SAMPLE_DEDUP_SQL = f"WITH {_CLEAN} SELECT * FROM s"

COUNTER_INCREASE_PER_MINUTE_SQL = f"WITH {_INCREASES} SELECT * FROM pm"

THROUGHPUT_PER_MINUTE_SQL = f"""WITH {_INCREASES}
SELECT instance, minute,
       coalesce(sum(increase) FILTER (WHERE metric = 'records_in'), 0) / 60.0 AS in_per_second,
       coalesce(sum(increase) FILTER (WHERE metric = 'records_out'), 0) / 60.0 AS out_per_second
FROM pm WHERE metric IN ('records_in', 'records_out') GROUP BY ALL
"""

BLOCK_CACHE_HIT_RATIO_SQL = f"""WITH {_INCREASES},
h AS (SELECT instance, minute,
             coalesce(sum(increase) FILTER (WHERE metric = 'state_block_cache_hit'), 0) AS hits,
             coalesce(sum(increase) FILTER (WHERE metric = 'state_block_cache_miss'), 0) AS misses
      FROM pm WHERE metric IN ('state_block_cache_hit', 'state_block_cache_miss') GROUP BY ALL)
SELECT instance, minute, hits, misses,
       CASE WHEN hits + misses <> 0 THEN hits / (hits + misses) END AS hit_ratio
FROM h
"""

STATE_SIZE_PER_MINUTE_SQL = f"""WITH {_CLEAN},
g AS (SELECT instance, metric, subtask, date_trunc('minute', sample_time) AS minute,
             arg_max(value, sample_time) AS value
      FROM s WHERE metric LIKE 'state\\_%' ESCAPE '\\' AND metric NOT IN {_COUNTERS}
        AND value IS NOT NULL
      GROUP BY ALL)
SELECT instance, metric, minute, sum(value) AS value, count(*) AS subtasks FROM g GROUP BY ALL
"""

WRITE_STALL_MINUTES_SQL = f"""WITH {_INCREASES}
SELECT instance, minute, sum(increase) / 1000000.0 AS stall_seconds,
       count(*) FILTER (WHERE increase > 0) AS subtasks_stalled
FROM pm WHERE metric = 'state_stall_micros' GROUP BY ALL HAVING sum(increase) > 0
"""

SCRAPE_GAP_REPORT_SQL = f"""WITH {_CLEAN},
t AS (SELECT DISTINCT instance, metric, subtask, sample_time FROM s),
l AS (SELECT *, lag(sample_time) OVER (PARTITION BY instance, metric, subtask
                                       ORDER BY sample_time) AS prev FROM t)
SELECT instance, metric, subtask, prev AS gap_start, sample_time AS gap_end,
       (epoch_us(sample_time) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM l WHERE (epoch_us(sample_time) - epoch_us(prev)) / 1000000.0 > 2
"""

WORKER_RESTART_REPORT_SQL = f"""WITH {_CLEAN},
c AS (SELECT instance, metric, subtask, sample_time, value,
             lag(value) OVER (PARTITION BY instance, metric, subtask ORDER BY sample_time) AS prev
      FROM s WHERE metric IN {_COUNTERS} AND value IS NOT NULL)
SELECT instance, min(sample_time) AS first_reset, count(*) AS resets,
       count(DISTINCT (metric, subtask)) AS series
FROM c WHERE value < prev GROUP BY instance
"""

STATE_GROWTH_TREND_SQL = f"""WITH {_CLEAN},
g AS (SELECT *, (epoch_us(sample_time) - min(epoch_us(sample_time))
                  OVER (PARTITION BY instance, metric, subtask)) / 3600000000.0 AS h
      FROM s WHERE metric LIKE 'state\\_%' ESCAPE '\\' AND metric NOT IN {_COUNTERS}
        AND value IS NOT NULL)
SELECT instance, metric, subtask,
       regr_slope(value, h) AS per_hour,
       arg_max(value, sample_time) AS last_value, count(*) AS samples
FROM g GROUP BY ALL HAVING count(DISTINCT sample_time) >= 2
"""

METRIC_SPIKE_FLAGS_SQL = f"""WITH {_INCREASES},
tp AS (SELECT instance, minute,
              coalesce(sum(increase) FILTER (WHERE metric = 'records_in'), 0) / 60.0 AS x
       FROM pm WHERE metric IN ('records_in', 'records_out') GROUP BY ALL),
w AS (SELECT instance, minute, x,
             count(*) OVER r AS n, avg(x) OVER r AS mu, stddev_pop(x) OVER r AS sd
      FROM tp WINDOW r AS (PARTITION BY instance ORDER BY minute
                           ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT instance, minute, x AS in_per_second, (x - mu) / sd AS z
FROM w WHERE n = 10 AND sd > 0 AND abs((x - mu) / sd) > 3
"""
