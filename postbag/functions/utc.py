"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from postbag.functions.integers import floor_to_multiple, quotient

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Matches an ISO 8601 calendar date and time with a zone offset, with or without separators.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), HOUR_US))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return quotient(pmod(unix_micros(timestamp), lit(DAY_US)), HOUR_US)


def day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    epoch_days = quotient(floor_to_multiple(unix_micros(timestamp), DAY_US), DAY_US)
    return date_from_unix_date(epoch_days.cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Return null for a missing zone or an invalid date or time."""
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = replace(extended, lit(":."), lit(":00."))
    # Spark can cast the common, full extended format directly.
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)
