"""Date range filters. Bounds are plain comparisons to allow predicate pushdown."""

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column
from millrace.functions.times import utc_literal


@dataclass(frozen=True)
class Period:
    """A UTC time range from ``start`` up to ``end``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None
    includes_end: bool = False

    def __post_init__(self):
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before its start {self.start}"
            )

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Return whether a timestamp is within the period. Null timestamps never match."""
        timestamp = column(timestamp)
        in_range = timestamp.isNotNull()
        if self.start:
            in_range &= timestamp >= utc_literal(self.start)
        if self.end:
            end = utc_literal(self.end)
            in_range &= timestamp <= end if self.includes_end else timestamp < end
        return in_range

    def widened(self, margin: timedelta) -> "Period":
        """Return the period extended by ``margin`` on both sides."""
        return Period(
            self.start and self.start - margin,
            self.end and self.end + margin,
            self.includes_end,
        )

    def months_later(self, months: int) -> "Period":
        """Return the period with both bounds shifted by the given number of months."""
        return Period(
            self.start and add_months(self.start, months),
            self.end and add_months(self.end, months),
            self.includes_end,
        )

    def calendar_months(self) -> list["Period"]:
        """Split a bounded, half-open period at calendar month boundaries."""
        if not (self.start and self.end):
            raise ValueError(
                "only a period with a start and an end can be cut into months"
            )
        periods, start = [], self.start
        while start < self.end:
            end = min(add_months(datetime(start.year, start.month, 1), 1), self.end)
            periods.append(Period(start, end))
            start = end
        return periods


ALL_TIME = Period()


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add months to a timestamp, clamping the day to the last day of the target month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


def within(df: DataFrame, time_column: str, *periods: Period) -> DataFrame:
    """Filter to rows whose timestamp is within any of the periods."""
    predicate = F.lit(False)
    for period in periods:
        predicate |= period.holds(time_column)
    return df.where(predicate)


def load_periods(
    df: DataFrame, time_column: str, periods: list[Period], index_column: str
) -> DataFrame:
    """Read multiple periods in one scan, tagging each row with its zero-based period index.

    As with separate reads, a row is returned once for each period that contains it.
    """
    indices = [
        F.when(period.holds(time_column), index) for index, period in enumerate(periods)
    ]
    return within(df, time_column, *periods).withColumn(
        index_column, F.explode(F.array_compact(F.array(*indices)))
    )
