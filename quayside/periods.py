"""Job date parameters: single dates and half-open ``[start, end)`` windows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.dates import DATE_PATTERN

Day = date | str

# A date parameter that is optional even in production, because the job derives a default from the current date.
OptionalDay = Day | None


def parse_day(value: Day) -> date:
    """Parse a date parameter with the same rules as ``functions.dates.repair_date``, but raise if it is invalid.

    Schedulers compute the next month by incrementing the month number, so ``2023-13-01`` rolls over to 2024-01-01.
    """
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    match = re.fullmatch(DATE_PATTERN, value)
    if match is None:
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD")
    year, month, day = (int(group) for group in match.groups())
    extra_years, month = divmod(month, 12) if month > 12 else (0, month)
    try:
        return date(year + extra_years, month, day)
    except (ValueError, OverflowError) as error:
        raise ValueError(f"{value!r} is not a calendar date") from error


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateWindow:
    """The half-open date range ``[start, end)``. Empty when ``start`` equals ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def parse(cls, start: Day, end: Day) -> DateWindow:
        """Build a window from two date parameters."""
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def before(cls, as_of: Day, days: int) -> DateWindow:
        """Build a lookback window of the last ``days`` full days before ``as_of``."""
        end = parse_day(as_of)
        return cls(end - timedelta(days), end)

    @classmethod
    def month(cls, month: str) -> DateWindow:
        """Build the window for a calendar month given as ``YYYY-MM``."""
        start = parse_day(f"{month}-01")
        return cls(start, month_start(start, 1))

    @property
    def length(self) -> int:
        """The number of days in the window."""
        return (self.end - self.start).days

    @property
    def tag(self) -> str:
        """The window formatted as ``YYYYMMDD_YYYYMMDD``, for use in table names."""
        return f"{self.start:%Y%m%d}_{self.end:%Y%m%d}"

    def days(self) -> list[date]:
        """Return every date in the window in ascending order."""
        return [self.start + timedelta(offset) for offset in range(self.length)]

    def whole_months(self) -> DateWindow:
        """Truncate both bounds to the start of their month for a backfill. The result spans at least one month."""
        return DateWindow(
            month_start(self.start),
            max(month_start(self.end), month_start(self.start, 1)),
        )

    def split_by_months(self, months: int) -> Iterator[DateWindow]:
        """Split the window at month boundaries into consecutive chunks of at most ``months`` months."""
        if months < 1:
            raise ValueError("A piece spans at least one month")
        start = self.start
        while start < self.end:
            end = min(month_start(start, months), self.end)
            yield DateWindow(start, end)
            start = end

    def without(self, others: Iterable[DateWindow]) -> list[DateWindow]:
        """Return the parts of this window not covered by any of ``others``."""
        gaps, start = [], self.start
        for other in united(others):
            if start < min(other.start, self.end):
                gaps.append(DateWindow(start, min(other.start, self.end)))
            start = max(start, other.end)
        return [*gaps, DateWindow(start, self.end)] if start < self.end else gaps

    def covers(self, column: str) -> Column:
        """Test whether a date or timestamp column is in the window. Avoids casting it, to allow predicate pushdown."""
        value = F.col(column)
        return (value >= self.start) & (value < self.end)

    def days_within(self, start: Column, end: Column) -> Column:
        """Count the days of ``[start, end)`` that overlap the window. A null bound is treated as unbounded."""
        return F.greatest(
            F.datediff(
                F.least(end, F.lit(self.end)), F.greatest(start, F.lit(self.start))
            ),
            F.lit(0),
        )


ALL_DAYS = DateWindow(date.min, date.max)


def united(windows: Iterable[DateWindow]) -> list[DateWindow]:
    """Merge overlapping or adjacent windows into a sorted list, dropping empty ones."""
    merged = []
    for window in sorted(windows, key=lambda window: window.start):
        if merged and window.start <= merged[-1].end:
            merged[-1] = DateWindow(merged[-1].start, max(merged[-1].end, window.end))
        elif window.length:
            merged.append(window)
    return merged


def in_any_window(windows: Iterable[DateWindow], column: str) -> Column:
    """Test whether a date or timestamp column is in any of ``windows``."""
    return reduce(or_, (window.covers(column) for window in windows), F.lit(False))
