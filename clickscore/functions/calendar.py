"""Calendar fields of wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 7 * 24


def click_weekday(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(timestamp)


def click_hour(timestamp: Column) -> Column:
    return F.hour(timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a
    daylight saving gap.
    """
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def hour_of_week(weekday: Column, hour: Column) -> Column:
    """Return the hour of the week, from 0 to 167."""
    return weekday * 24 + hour
