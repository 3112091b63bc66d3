"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    months_between,
    trunc,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def months_apart(end_month: Column | str, start_month: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return months_between(end_month, start_month).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's date in UTC, its storage time zone, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
