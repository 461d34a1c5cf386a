"""Time expressions that do not depend on the session time zone.

Event times are UTC instants.  Truncation to minutes and hours is done on
epoch microseconds, so a session in another zone still gets UTC-aligned
buckets, the same ones a ``window()`` would produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, unit: str) -> Column:
    """Truncate a timestamp to a whole ``unit`` (millisecond .. day), UTC-aligned."""
    step = _UNIT_MICROS[unit]
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def truncate_ms(c: Column | str) -> Column:
    """Drop sub-millisecond digits: event times are millisecond precision."""
    return floor_to(c, "millisecond")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional seconds from ``earlier`` to ``later`` (61.5 stays 61.5)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
