"""Date and time expressions. All times are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillrank.rules import DATE_FORMAT

SECONDS_PER_DAY = 86_400

_MONTH_DAY_YEAR_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"


def parse_day(text: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse ``text`` as a date in ``date_format``, returning null for invalid input."""
    if date_format != DATE_FORMAT:
        return F.try_to_date(text, date_format)
    # Faster and stricter than the general parser, which also accepts signed years and year 0.
    year = F.substring(text, 7, 4)
    month = F.substring(text, 1, 2)
    day = F.substring(text, 4, 2)
    return F.when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def midnight_utc(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)
