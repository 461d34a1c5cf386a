"""The keyed result table: latency reports, constraint checks and upserts.

The table holds one row per auction id.  Writes arrive in a log; a write is
valid when id, name, city, state, auction_date_time and processing_time are
all present.  Applying writes keeps the last valid write per id (ordered by
write_time, batch_id, write_seq) and the first ingest_time: an id already
stored keeps its stamp, a new id takes the write_time of its first valid write.

Per-id choices are made with ``max(struct(order..., values...))`` in a
``groupBy``, which pre-aggregates on the map side, so an id written very often
never gathers all its writes in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.timefns import floor_to, seconds_between
from gavel.schemas import STORE_REQUIRED_COLUMNS, STORE_VALUE_COLUMNS

WRITE_ORDER = ["write_time", "batch_id", "write_seq"]
STORE_COLUMNS = ["id", *STORE_VALUE_COLUMNS, "ingest_time"]


def latency_seconds() -> Column:
    """Store delay: ingest_time minus processing_time in signed fractional seconds."""
    return seconds_between("ingest_time", "processing_time")


def latency_report(store: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows and avg / min / max store delay per processing minute (and ``by`` columns)."""
    keys = list(by or [])
    rows = store.select(*keys, floor_to("processing_time", "minute").alias("process_minute"),
                        latency_seconds().alias("latency"))
    return rows.groupBy(*keys, "process_minute").agg(
        F.count(F.lit(1)).alias("events_processed"),
        F.avg("latency").alias("avg_latency_seconds"),
        F.min("latency").alias("min_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
    )


def latency_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = store.where(F.col("ingest_time").isNotNull()).select(
        floor_to("processing_time", "minute").alias("process_minute"),
        latency_seconds().alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("process_minute").agg(q.alias("q")).select(
        "process_minute", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def latency_outliers(store: DataFrame, slow_seconds: float = 60.0) -> DataFrame:
    lat = latency_seconds()
    kind = (F.when(F.col("ingest_time").isNull(), "missing")
            .when(lat < 0, "negative").when(lat > slow_seconds, "slow"))
    return store.select("id", kind.alias("kind"), lat.alias("latency_seconds")) \
        .where(F.col("kind").isNotNull())


def matches_per_state_minute(store: DataFrame) -> DataFrame:
    rows = store.select("state", floor_to("auction_date_time", "minute").alias("auction_minute"),
                        "name", "city")
    return rows.groupBy("state", "auction_minute").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("name").alias("sellers"),
        F.count_distinct("city").alias("cities"),
    )


def distinct_writes(writes: DataFrame) -> DataFrame:
    """Writes logged twice are exact copies: keep one per (batch_id, write_seq)."""
    return writes.distinct()


def write_is_valid() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STORE_REQUIRED_COLUMNS])


def constraint_violations(writes: DataFrame) -> DataFrame:
    """Rows failing each constraint of the keyed table, one row per check."""
    checks = [f"null_{c}" for c in STORE_REQUIRED_COLUMNS]
    per_key = distinct_writes(writes).groupBy("batch_id", "id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in STORE_REQUIRED_COLUMNS],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in checks],
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("repeated_id_in_batch"),
    )
    names = [*checks, "repeated_id_in_batch"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {pairs}) AS (check_name, violations)"))


def last_valid_writes(valid: DataFrame) -> DataFrame:
    """Per id: the values of its last valid write and the time of its first."""
    last = F.max(F.struct(*[F.col(c) for c in WRITE_ORDER],
                          *[F.col(c) for c in STORE_VALUE_COLUMNS]))
    agg = valid.groupBy("id").agg(last.alias("_last"), F.min("write_time").alias("first_write"))
    return agg.select("id", *[F.col("_last")[c].alias(c) for c in STORE_VALUE_COLUMNS],
                      "first_write")


def _unique_store(store: DataFrame) -> DataFrame:
    """The stored table with a run-time check that ids are unique and present."""
    per_id = store.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in [*STORE_VALUE_COLUMNS, "ingest_time"]],
    )
    guard = F.when((F.col("_n") > 1) | F.col("id").isNull(),
                   F.raise_error(F.concat(F.lit("keyed table holds id "),
                                          F.col("id").cast("string"),
                                          F.lit(" more than once or null"))))
    return per_id.where(F.coalesce(guard.cast("boolean"), F.lit(True))).drop("_n")


def apply_writes(store: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid writes into the keyed table (last write wins, first ingest_time stays)."""
    latest = last_valid_writes(valid).alias("w")
    before = _unique_store(store).alias("s")
    merged = before.join(latest, F.col("s.id") == F.col("w.id"), "full_outer")
    written = F.col("w.id").isNotNull()
    cols = [F.coalesce(F.col("s.id"), F.col("w.id")).alias("id")]
    cols += [F.when(written, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
             for c in STORE_VALUE_COLUMNS]
    cols.append(F.when(F.col("s.id").isNotNull(), F.col("s.ingest_time"))
                .otherwise(F.col("w.first_write")).alias("ingest_time"))
    out = merged.select(*cols)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STORE_REQUIRED_COLUMNS])
    guard = F.when(missing, F.raise_error(F.lit("merged row breaks a not-null constraint")))
    return out.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def split_writes(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid writes, invalid writes with a reason), copies removed."""
    rows = distinct_writes(writes)
    reasons = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
                                 for c in STORE_REQUIRED_COLUMNS])
    return rows.where(write_is_valid()), rows.where(~write_is_valid()).withColumn("reason", reasons)


def change_feed(store: DataFrame, valid: DataFrame) -> DataFrame:
    """Classify each valid write against the table as it stood just before it."""
    from gavel.operators.sequence import with_previous

    steps = with_previous(valid, ["id"], WRITE_ORDER, ["write_time", *STORE_VALUE_COLUMNS],
                          bucket="hour", prefix="prev_")
    stored = store.select("id", *[F.col(c).alias(f"stored_{c}") for c in STORE_VALUE_COLUMNS],
                          F.lit(True).alias("_stored"))
    joined = steps.join(stored, on="id", how="left")
    has_prev = F.col("prev_write_time").isNotNull()
    before = {c: F.when(has_prev, F.col(f"prev_{c}")).otherwise(F.col(f"stored_{c}"))
              for c in STORE_VALUE_COLUMNS}
    present = has_prev | F.col("_stored").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(before[c]) for c in STORE_VALUE_COLUMNS])
    change = F.when(~present, "insert").when(same, "noop").otherwise("update")
    return joined.select("batch_id", "write_seq", "id", "write_time", change.alias("change"))


def write_versions(writes: DataFrame) -> DataFrame:
    rows = distinct_writes(writes).where(F.col("id").isNotNull())
    version = F.struct("name", "city", "state", "auction_date_time")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("write_time").alias("first_write"),
        F.max("write_time").alias("last_write"),
    )


def reconcile(store: DataFrame, valid: DataFrame) -> DataFrame:
    latest = last_valid_writes(valid).alias("w")
    stored = store.alias("s")
    joined = stored.join(latest, F.col("s.id") == F.col("w.id"), "full_outer")
    in_store = F.col("s.id").isNotNull()
    in_writes = F.col("w.id").isNotNull()
    equal = reduce(lambda a, b: a & b,
                   [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in STORE_VALUE_COLUMNS])
    matches = F.when(in_store & in_writes, equal)
    out = joined.select(F.coalesce(F.col("s.id"), F.col("w.id")).alias("id"),
                        in_store.alias("in_store"), in_writes.alias("in_writes"),
                        matches.alias("matches_last"))
    return out.where(~F.coalesce(F.col("matches_last"), F.lit(False)))
