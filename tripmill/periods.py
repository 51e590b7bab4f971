"""Timezone-naive intervals used to select runs, files and partitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

TimestampLike = str | date | datetime


def as_datetime(moment: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a datetime. ``2019-01`` means the first day of that month."""
    if isinstance(moment, str):
        return datetime.fromisoformat(
            f"{moment}-01" if len(moment) == len("yyyy-MM") else moment
        )
    return moment if isinstance(moment, datetime) else datetime.combine(moment, time())


def month_start(moment: TimestampLike) -> date:
    """Return the first day of the month containing ``moment``."""
    return as_datetime(moment).date().replace(day=1)


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


@dataclass(frozen=True)
class Interval:
    """The half-open interval ``[start, end)``, in local wall-clock time."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                f"trip times are wall-clock times, but {self} names a time zone"
            )
        if self.end < self.start:
            raise ValueError(f"{self} ends before it starts")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of(cls, start: TimestampLike, end: TimestampLike) -> Interval:
        """Create an interval from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(as_datetime(start), as_datetime(end))

    @classmethod
    def of_days(
        cls, first: TimestampLike, last: TimestampLike | None = None
    ) -> Interval:
        """Create an interval of calendar days from ``first`` through ``last``, which defaults to ``first``."""
        return cls.of(
            as_datetime(first).date(),
            as_datetime(last or first).date() + timedelta(days=1),
        )

    @classmethod
    def of_months(
        cls, first: TimestampLike, last: TimestampLike | None = None
    ) -> Interval:
        """Create an interval of calendar months from ``first`` through ``last``, which defaults to ``first``."""
        return cls.of(month_start(first), next_month(month_start(last or first)))

    @classmethod
    def of_year(cls, year: int) -> Interval:
        """Create an interval covering one calendar year."""
        return cls.of(date(year, 1, 1), date(year + 1, 1, 1))

    def months(self) -> list[date]:
        """Return the first day of each month that fully or partially overlaps the interval."""
        months = []
        month = month_start(self.start)
        while self.overlaps(Interval.of_months(month)):
            months.append(month)
            month = next_month(month)
        return months

    def overlaps(self, other: Interval) -> bool:
        """Return whether the two intervals have a non-empty intersection."""
        return max(self.start, other.start) < min(self.end, other.end)

    def covers(self, other: Interval) -> bool:
        """Return whether this interval fully contains ``other``."""
        return self.start <= other.start and other.end <= self.end
