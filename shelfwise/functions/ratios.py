"""Exact rounding of a ratio of two aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` with ties away from zero, as a double.

    ``num`` and ``den`` must hold whole numbers (cents, or counts). Dividing
    decimals first and rounding afterwards rounds twice (a quotient such as
    0.12344996 would become 0.1235), so the quotient is formed with integer
    arithmetic: ``floor((2|n| * 10^p + |d|) / (2|d|))`` with the sign of
    ``n / d``. The result is NULL when either side is NULL or ``den`` is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = F.lit(10**places).cast("decimal(38,0)")
    top = F.lit(2).cast("decimal(38,0)") * F.abs(n) * scale + F.abs(d)
    bottom = F.lit(2).cast("decimal(38,0)") * F.abs(d)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))
