"""Conversions between the crawl's integer time fields and date columns.

Inputs and stored outputs have ``year``, ``month`` and ``day`` columns. Intermediate plans use one ``date`` column,
which makes shuffle keys smaller and supports built-in date arithmetic.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = datetime.date | str

DAY_FIELDS = ("year", "month", "day")
HOURS_PER_DAY = 24

# Plain arithmetic on the raw columns can't raise in ANSI mode and allows partition pruning.
_VALID_DATE_SQL = """
    year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN month <> 2 THEN 31
        WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
        ELSE 28
    END
"""


def is_valid_date() -> Column:
    """Check whether year, month and day form a Gregorian date. Faulty clocks produce dates such as 30 February."""
    return F.expr(_VALID_DATE_SQL)


def calendar_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``, returning null if it is invalid."""
    return F.when(is_valid_date(), F.make_date(*DAY_FIELDS))


def with_date_column(df: DataFrame) -> DataFrame:
    """Drop rows with invalid dates and replace ``year``, ``month`` and ``day`` with a ``date`` column."""
    other_columns = [name for name in df.columns if name not in DAY_FIELDS]
    return df.filter(is_valid_date()).select(
        calendar_date().alias("date"), *other_columns
    )


def split_date(df: DataFrame) -> DataFrame:
    """Replace the ``date`` column with ``year``, ``month`` and ``day``, preserving column order."""
    columns = [f"`{name}`" for name in df.columns]
    date_index = columns.index("`date`")
    columns[date_index : date_index + 1] = [
        f"{field}(date) AS {field}" for field in DAY_FIELDS
    ]
    return df.selectExpr(*columns)


def date_literal(date: DateLike) -> Column:
    """Return a date literal. Dates pass to and from the JVM as ISO strings because Py4J corrupts very early dates."""
    return F.lit(str(date)).cast("date")


def is_in_dates(dates: Iterable[DateLike]) -> Column:
    """Check whether a row's ``date`` is in ``dates``."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"date IN ({literals})" if literals else "false")


def is_in_hours(hours: range) -> Column:
    """Check whether a row's ``hour`` is in ``hours``."""
    return F.expr(f"hour IN ({', '.join(map(str, hours))})" if hours else "false")


def collect_distinct_dates(date: Column | None = None) -> Column:
    """Aggregate distinct dates into a sorted array of ISO strings, bounded in size by the number of calendar days."""
    return F.sort_array(F.collect_set("date" if date is None else date)).cast(
        "array<string>"
    )


def hour_index() -> Column:
    """Convert ``date`` and ``hour`` to hours since the Unix epoch, ignoring time zones and daylight saving."""
    return F.unix_date("date").cast("long") * HOURS_PER_DAY + F.col("hour")


def hour_index_to_date(index: Column) -> Column:
    """Extract the date from an hour index."""
    return F.date_from_unix_date(F.floor(index / HOURS_PER_DAY).cast("int"))


def hour_index_to_hour(index: Column) -> Column:
    """Extract the hour of day from an hour index."""
    return F.pmod(index, F.lit(HOURS_PER_DAY)).cast("int")
