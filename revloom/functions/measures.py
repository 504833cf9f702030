"""Null-safe sums and exactly rounded ratios."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, or return 0 if there are none."""
    return coalesce_zero(
        F.sum(value if condition is None else F.when(condition, as_column(value)))
    )


def sum_columns(columns: list[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or 0 if the list is empty."""
    return reduce(add, columns, F.lit(0).cast("long"))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` to one decimal place, half away from zero.

    Returns null if the denominator is 0. Uses integer division of decimals because floating-point
    error can round a tie the wrong way (23 / 80 * 100 is just under 28.75).
    """
    num = as_column(numerator)
    denom = as_column(denominator)
    two = F.lit(2).cast("decimal(1,0)")
    tenths = F.call_function(
        "div", F.abs(num) * two * (10 * scale) + F.abs(denom), F.abs(denom) * two
    )
    return F.when(
        denom != 0, F.when((num < 0) == (denom < 0), tenths).otherwise(-tenths) / 10.0
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place; null if ``total`` is 0."""
    return rounded_ratio(part, total, 100)


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Compute the Wilson score interval of a proportion, which is reliable for small samples."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper
