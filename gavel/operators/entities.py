"""Latest versions and version histories of repeated person and auction records.

Persons are sent again with new values and auctions are sometimes sent twice.
The latest version per id is chosen with ``max(struct(order..., values...))``
in a ``groupBy``: Spark pre-aggregates it on the map side, so an id sent very
often never gathers all its records in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.events import auction_view, person_view
from gavel.operators.sequence import with_previous


def latest_by(rows: DataFrame, key: str, order: Sequence[Column], values: Sequence[str],
              count_as: str | None = None) -> DataFrame:
    """One row per ``key``: ``values`` of the row that is largest by ``order``.

    ``order`` columns are compared left to right; nulls rank lowest.
    """
    ranked = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    aggs = [F.max(ranked).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col("_best")[v].alias(v) for v in values],
                      *([count_as] if count_as else []))


def newest_first(time: str, *tiebreak: str) -> list[Column]:
    """Ordering that ranks null times oldest, then by ``tiebreak`` columns."""
    return [F.col(time).isNotNull(), F.col(time), *[F.col(t) for t in tiebreak]]


PERSON_FIELDS = ["name", "emailAddress", "creditCard", "city", "state", "date_time"]
AUCTION_FIELDS = ["itemName", "initial_bid", "reserve", "date_time", "expires", "seller",
                  "category"]


def latest_persons(topic: DataFrame) -> DataFrame:
    rows = person_view(topic, keep=["record_id", "log_time"],
                       fields=["id", *PERSON_FIELDS]).where(F.col("id").isNotNull())
    return latest_by(rows, "id", newest_first("date_time", "log_time", "record_id"),
                     PERSON_FIELDS, count_as="versions")


def latest_auctions(topic: DataFrame) -> DataFrame:
    rows = auction_view(topic, keep=["record_id", "log_time"],
                        fields=["id", *AUCTION_FIELDS]).where(F.col("id").isNotNull())
    return latest_by(rows, "id", newest_first("date_time", "log_time", "record_id"),
                     AUCTION_FIELDS, count_as="versions")


def auction_reference(topic: DataFrame, require_expires: bool = False,
                      values: Sequence[str] = ("seller", "category", "expires")) -> DataFrame:
    """Per auction id the ``values`` of the record with the latest date_time, then larger record_id.

    Used to attach auctions to bids.
    """
    rows = auction_view(topic, keep=["record_id"],
                        fields=list(dict.fromkeys(["id", "date_time", "expires", *values])))
    rows = rows.where(F.col("id").isNotNull())
    if require_expires:
        rows = rows.where(F.col("expires").isNotNull())
    return latest_by(rows, "id", newest_first("date_time", "record_id"), list(values))


def person_versions(topic: DataFrame) -> DataFrame:
    """Validity intervals of each person's (name, city, state)."""
    rows = person_view(topic, keep=["record_id", "log_time"],
                       fields=["id", "name", "city", "state", "date_time"])
    rows = rows.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    order = ["date_time", "log_time", "record_id"]
    steps = with_previous(rows, ["id"], order, ["date_time", "name", "city", "state"],
                          bucket="day")
    changed = ~(F.col("name").eqNullSafe(F.col("prev_name"))
                & F.col("city").eqNullSafe(F.col("prev_city"))
                & F.col("state").eqNullSafe(F.col("prev_state")))
    first = F.col("prev_date_time").isNull()
    starts = steps.where(first | changed).select("id", "date_time", "log_time", "record_id",
                                                 "name", "city", "state")
    # The next step reads its input twice; keep the version starts in the checkpoint folder.
    starts = starts.checkpoint(eager=True)
    linked = with_previous(starts, ["id"], order, ["record_id"], bucket="day")
    nxt = linked.where(F.col("prev_record_id").isNotNull()).select(
        "id", F.col("prev_record_id").alias("record_id"), F.col("date_time").alias("valid_to"))
    out = starts.join(nxt, on=["id", "record_id"], how="left")
    return out.select("id", F.col("date_time").alias("valid_from"), "valid_to",
                      "name", "city", "state")
