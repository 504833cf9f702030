"""The reporting window used by all monthly metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from revloom.functions.dates import to_month_index


def shift_month(day: date, months: int) -> date:
    """Add ``months`` calendar months to ``day`` and return the first day of that month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return shift_month(day, 1) - timedelta(days=1)


@dataclass(frozen=True)
class ReportingWindow:
    """An inclusive date range. Results depend on this range, never on the system time.

    Monthly metrics cover every calendar month that overlaps the range. The last month is evaluated
    at month end, even when ``end`` falls mid-month.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}"
            )

    @property
    def as_of(self) -> date:
        """The as-of date for point-in-time metrics."""
        return self.end

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def last_month(self) -> date:
        return self.end.replace(day=1)

    @property
    def months(self) -> int:
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def position(self, day: Column | str) -> Column:
        """Return the zero-based month offset of ``day`` from the window's first month."""
        return to_month_index(day) - (self.start.year * 12 + self.start.month)

    def month_at(self, month_offset: Column | str) -> Column:
        """Return the first day of the month at ``month_offset`` from the window's first month."""
        return F.add_months(F.lit(self.first_month), month_offset)

    def covers(self, date_col: str) -> Column:
        """Return a predicate for whether ``date_col`` falls in one of the window's months."""
        return F.col(date_col).between(self.first_month, month_end(self.end))


# Three-year reporting period used when the caller does not specify one.
DEFAULT_WINDOW = ReportingWindow(date(2023, 9, 16), date(2026, 9, 16))
