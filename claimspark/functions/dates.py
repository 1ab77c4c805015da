"""Date parsing and time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict YYYY-MM-DD date, or return null if it is invalid.

    A plain cast would also accept "2024-03", "2024-3-1" and trailing text.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date.cast("string"), 1, 7)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
