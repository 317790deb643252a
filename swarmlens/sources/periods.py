"""The stretch of calendar that a run covers."""

import calendar
import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, DateLike


def as_date(value: DateLike) -> datetime.date:
    """A date from a date, a timestamp or text such as ``2016-02-29``."""
    if isinstance(value, str):
        return datetime.date.fromisoformat(value)
    if isinstance(value, datetime.date):
        return datetime.date(value.year, value.month, value.day)
    raise ValueError(f"not a date: {value!r}")


@dataclass(frozen=True)
class Months:
    """The months ``first`` to ``last`` of one year, or of every year. It is empty if ``first > last``."""

    year: int | None = None
    first: int = 1
    last: int = 12

    def __post_init__(self) -> None:
        if self.year is not None and self.year not in range(
            datetime.MINYEAR, datetime.MAXYEAR + 1
        ):
            raise ValueError(f"not a year: {self.year!r}")
        for month in (self.first, self.last):
            if month not in range(1, 13):
                raise ValueError(f"not a month: {month!r}")

    def __contains__(self, date: datetime.date) -> bool:
        return self.year in (None, date.year) and self.first <= date.month <= self.last

    @property
    def is_bounded(self) -> bool:
        return self.year is not None

    def days(self) -> list[datetime.date]:
        """Every calendar day of the range, in order."""
        if not self.is_bounded:
            raise ValueError(
                "the days of a month range can only be listed for a given year"
            )
        return [
            datetime.date(self.year, month, day + 1)
            for month in range(self.first, self.last + 1)
            for day in range(calendar.monthrange(self.year, month)[1])
        ]

    def condition(self) -> Column:
        """A filter on the bare day fields, so that it prunes partitions and row groups."""
        months = F.col("month").between(self.first, self.last)
        return months if self.year is None else (F.col("year") == self.year) & months


class Dates:
    """One date or several, which need not be consecutive."""

    is_bounded = True

    def __init__(self, dates: DateLike | Iterable[DateLike]):
        several = isinstance(dates, Iterable) and not isinstance(dates, str)
        self._dates = frozenset(map(as_date, dates if several else [dates]))

    def __contains__(self, date: datetime.date) -> bool:
        return date in self._dates

    def days(self) -> list[datetime.date]:
        """The dates in order."""
        return sorted(self._dates)

    def condition(self) -> Column:
        """A filter on the bare day fields, so that it prunes partitions and row groups."""
        if not self._dates:
            return F.lit(False)
        # The last test is the exact one. The others are there because Parquet statistics can answer them.
        allowed = {
            field: {getattr(date, field) for date in self._dates}
            for field in DAY_FIELDS
        }
        allowed["year * 10000L + month * 100L + day"] = {
            int(str(date).replace("-", "")) for date in self._dates
        }
        tests = (
            f"{value} IN ({', '.join(map(str, sorted(numbers)))})"
            for value, numbers in allowed.items()
        )
        return F.expr(" AND ".join(tests))


Period = Months | Dates
ALL_TIME = Months()
