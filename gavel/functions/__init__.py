"""Column expressions shared by the jobs; all of them stay JVM-side."""

from gavel.functions.money import CONVERSION_RATE, convert_price, exact_mean
from gavel.functions.timefns import (
    floor_to,
    seconds_between,
    truncate_ms,
)

__all__ = [
    "CONVERSION_RATE",
    "convert_price",
    "exact_mean",
    "floor_to",
    "seconds_between",
    "truncate_ms",
]
