"""Timezone-naive date and timestamp helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    minute,
    month,
    weekday,
    weekofyear,
    when,
    year,
)

from tabulith.functions import ColumnOrName, as_column

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; return null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,6}})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date; return null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.substr(1, 10).try_cast("date"),
    )


def parse_timestamp_or_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd`` as midnight; return null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the day of the week."""
    return lit(list(WEEKDAYS))[weekday(timestamp)]


def calendar_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract calendar features from a timestamp. Monday is day 0 and weeks are ISO weeks."""
    return {
        "hour_of_day": hour(timestamp),
        "day_of_month": dayofmonth(timestamp),
        "dow": weekday(timestamp),
        "iso_week": weekofyear(timestamp),
        "month_no": month(timestamp),
        "year_no": year(timestamp),
        "weekend": (weekday(timestamp) >= 5).cast("int"),
    }


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its minute."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + (60 * hour(timestamp) + minute(timestamp)).cast("interval minute")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of minutes elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double") / 60
