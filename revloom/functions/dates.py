"""Calendar arithmetic and the predicate for active subscription versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of ``day``'s month as a date."""
    return F.trunc(day, "month")


def to_month_index(day: Column | str) -> Column:
    """Convert ``day`` to a month index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates; 31 January to 1 February counts as one month."""
    return to_month_index(end) - to_month_index(start)


def live_on(day: Column | date) -> Column:
    """Check whether ``valid_from <= day < valid_to``, treating null ``valid_to`` as open-ended."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= day) & (valid_to.isNull() | (valid_to > day))


def arrival_timestamp(loaded_at_col: str = "loaded_at") -> Column:
    """Return a row's load timestamp. Bulk-loaded rows have none and are treated as the oldest."""
    return F.coalesce(loaded_at_col, F.lit("0001-01-01").cast("timestamp_ntz")).alias(
        "arrival"
    )


def is_loaded_before(day: date) -> Column:
    """Check whether a row was loaded before the start of ``day``; true if ``loaded_at`` is null."""
    return F.isnull("loaded_at") | (
        F.col("loaded_at") < F.lit(day).cast("timestamp_ntz")
    )


def explode_periods(
    day: Column | str, grains: tuple[str, ...], overall_start: date | None
) -> Column:
    """Generate a (grain, period_start) row per grain, plus grain 'all' at ``overall_start``."""
    starts = {grain: F.trunc(day, grain) for grain in grains} | {
        "all": F.lit(overall_start).cast("date")
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))
