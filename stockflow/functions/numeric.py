"""Exact rounding helpers.

Percentages and means are rounded half away from zero.  Rounding a double
produced by a division can land on the wrong side of a tie, and Spark's
decimal division drops digits for wide operands, so these helpers round exact
integer ratios with integral division and convert to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def half_up_div(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, as a long.

    ``num`` is integral (any sign); ``den`` is a positive integer.  For
    |num| / den the half-up quotient is floor((2|num| + den) / (2 den)),
    computed with the exact ``div`` operator; the sign is put back after.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return (F.signum(n).cast("long") * magnitude).cast("long")


def ratio_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero to ``places`` decimals.

    ``part`` and ``whole`` are integral counts and ``whole`` is positive
    (callers guard it with ``greatest(whole, 1)``).  The double returned is the
    nearest double to the exact rounded decimal.
    """
    scale = 10 ** places
    scaled = half_up_div(part.cast(_WIDE) * F.lit(100 * scale), whole)
    return scaled.cast("double") / F.lit(float(scale))


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded half away from zero to ``places`` decimals.

    ``total`` is a decimal with at most ``places`` fraction digits, hence an
    exact multiple of 10**-places; ``count`` is positive.  Returns a double.
    """
    scale = 10 ** places
    units = (total * F.lit(scale)).cast(_WIDE)
    return half_up_div(units, count).cast("double") / F.lit(float(scale))


def decimal_mean(total: Column, count: Column) -> Column:
    """Unrounded mean of a decimal sum as a double."""
    return total.cast("double") / count.cast("double")
