"""Numeric helpers shared by the profiling and quality jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double, in that operation order; NULL when ``whole`` is 0.

    The order matters: limits are compared against this unrounded value, and
    7 / 100 * 100 is 7.000000000000001, which exceeds a 7 percent limit.
    """
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def round_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half up to ``places`` decimals, computed exactly.

    Decimal arithmetic avoids binary-float ties such as 2.675 landing below the
    half; the result is returned as double.
    """
    exact = F.try_divide(part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")) * F.lit(100)
    return F.round(exact, places).cast("double")
