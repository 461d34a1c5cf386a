"""Exact price arithmetic.

Prices are integer cents in a bigint.  The conversion multiplies by a decimal
literal, never by a double: a double loses digits on large prices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion rate applied to every bid price.
CONVERSION_RATE = Decimal("0.908")

CONVERTED_TYPE = "decimal(23,3)"
TOTAL_TYPE = "decimal(38,3)"


def convert_price(price: Column | str, rate: Decimal = CONVERSION_RATE) -> Column:
    """``price * rate`` as an exact ``decimal(23,3)``; null stays null.

    decimal(23,3) holds the largest bigint times 0.908 exactly.
    """
    p = F.col(price) if isinstance(price, str) else price
    return (p.cast("decimal(20,0)") * F.lit(rate)).cast(CONVERTED_TYPE)


def exact_mean(total: Column, count: Column, scale: int = 3) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` digits.

    Decimal division in Spark rounds at a fixed scale first, so rounding its
    result again can round twice.  Here the quotient is formed on integers:
    with ``n = 2 * |total| * 10^scale + count`` and ``d = 2 * count``,
    ``(n - n % d) / d`` is the correctly rounded magnitude.  Null when count is 0.
    """
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    mag = F.abs(total).cast("decimal(38,3)") * factor
    n = (mag * F.lit(2) + count.cast("decimal(20,0)")).cast("decimal(38,3)")
    d = (count.cast("decimal(20,0)") * F.lit(2)).cast("decimal(21,0)")
    q = ((n - n % d) / d).cast("decimal(38,0)")
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(count > 0, (signed / factor).cast(f"decimal(38,{scale})"))
