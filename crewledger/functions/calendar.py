"""Calendar expressions that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def month_number(date_col: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for an index from ``month_number``."""
    return F.last_day(
        F.make_date(
            F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
        )
    )


def year_start(year: Column) -> Column:
    """Return January 1 of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def years_between(start_date: Column, end_date: Column) -> Column:
    """Return the fractional years between two dates, using the average year length."""
    return F.datediff(end_date, start_date) / DAYS_PER_YEAR
