"""Arithmetic and formatting for ``timestamp_ntz`` columns that hold UTC values.

``date_format``, ``date_trunc`` and ``unix_seconds`` apply the session time zone, which shifts epoch
values and timestamps in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    monthname,
    replace,
    substring_index,
)

from logflow.functions.columns import to_column

MINUTE = 60
HOUR = 3600

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def time_literal(value: date | None) -> Column:
    """Convert a Python date or naive datetime to a literal. Plain ``lit`` would apply the local time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def sent_time() -> Column:
    """Return the sender's timestamp, falling back to the receive time."""
    return coalesce("stamp", "recvd")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero; measuring from year 1 makes pre-1970 values round down too.
    elapsed = to_column(timestamp) - expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")
    return elapsed.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    return to_column(timestamp) + expr("INTERVAL '1' SECOND") * seconds


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in seconds, as a decimal with six places."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(to_epoch_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    return from_epoch_seconds(period_number(timestamp, seconds) * seconds)


def format_iso_date(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2025-03-01T07:05:09Z``."""
    return concat(
        replace(_format_whole_seconds(timestamp), lit(" "), lit("T")), lit("Z")
    )


def format_syslog_date(timestamp: Column | str) -> Column:
    """Format a timestamp in syslog style, e.g. ``Mar  1 07:05:09``."""
    day = to_column(timestamp).cast("date")
    time_of_day = substring_index(_format_whole_seconds(timestamp), " ", -1)
    space = lit(" ")
    return concat(
        monthname(day),
        space,
        lpad(dayofmonth(day).cast("string"), 2, " "),
        space,
        time_of_day,
    )


def _format_whole_seconds(timestamp: Column | str) -> Column:
    return substring_index(to_column(timestamp).cast("string"), ".", 1)
