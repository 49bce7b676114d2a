"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parses the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def week_start(date: ColumnOrName) -> Column:
    """Truncates a date to the first day of its week."""
    return F.trunc(date, "week")


def format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Formats a timestamp in UTC; ``date_format`` would use the session time zone."""
    return F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Returns the UTC date of a timestamp."""
    return format_utc(timestamp, "yyyy-MM-dd").cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Returns the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
