"""Derive log records, gauges, rates and gaps from periodic probe results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from logflow.functions.fields import (
    explode_pairs,
    find_last_by_name,
    deduplicate_pairs,
    get_last_value,
    pair,
    to_pairs,
)
from logflow.functions.numbers import parse_digits
from logflow.functions.text import null_to_empty
from logflow.functions.times import seconds_between
from logflow.operators.ordering import OrderedScan, previous_non_null, latest_per_key
from logflow.sources.timers import period_seconds
from logflow.storage.workspace import materialize

POLL_ORDER = ("polled", "poll_id")
TEXT_KINDS = ("string", "number")
MESSAGE_NAME = "MESSAGE"


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return the distinct polls that raised an error."""
    return (
        polls.filter(~_succeeded())
        .select("poll_id", "monitor_id", "polled", "host", "error_text")
        .distinct()
    )


def to_records(
    polls: DataFrame, keep: Sequence[str] = ("poll_id", "polled", "host")
) -> DataFrame:
    """Convert each successful poll to a log record. Supports streaming DataFrames.

    A string or number becomes the message. A table's strings and numbers become fields, except that the
    entry named MESSAGE becomes the message. Any other result produces an empty record.
    """
    return _with_reported_values(polls).select(
        *keep,
        lit("info").alias("severity"),
        null_to_empty(get_last_value(MESSAGE_NAME, "_reported")).alias("message"),
        F.filter("_reported", lambda entry: entry["name"] != MESSAGE_NAME).alias(
            "fields"
        ),
    )


def reported_values(polls: DataFrame) -> DataFrame:
    """Return one row per successful poll and reported name."""
    return _with_reported_values(polls).select(
        "monitor_id", explode_pairs("_reported"), "poll_id", "polled"
    )


def latest_values(values: DataFrame) -> DataFrame:
    """Return the latest row per monitor and name from the output of :func:`reported_values`."""
    return latest_per_key(values, ["monitor_id", "name"], POLL_ORDER)


def compute_counter_rates(
    polls: DataFrame, counters: Sequence[str] = ("rx_bytes", "tx_bytes")
) -> DataFrame:
    """Compute each counter's delta and rate since its monitor's previous reading; null on a counter reset."""

    def extract_reading(name: str) -> Column:
        entry = find_last_by_name(name, "entries")
        amount = when(entry["kind"].isin(*TEXT_KINDS), parse_digits(entry["value"], 18))
        return struct(lit(name).alias("name"), amount.alias("amount"))

    readings = (
        polls.filter(_succeeded() & (col("kind") == "table"))
        .select(
            "monitor_id", *POLL_ORDER, inline(array(*map(extract_reading, counters)))
        )
        .filter(col("amount").isNotNull())
    )
    delta = col("amount") - col("previous.amount")
    return (
        _with_previous(readings, ["monitor_id", "name"], ["polled", "amount"])
        .select(
            "poll_id",
            "name",
            "monitor_id",
            when(delta >= 0, delta).alias("delta"),
            seconds_between("previous.polled", "polled")
            .cast("double")
            .alias("elapsed_s"),
        )
        .withColumn("per_second", try_divide("delta", "elapsed_s"))
    )


def find_missed_ticks(polls: DataFrame) -> DataFrame:
    """Find gaps of at least one missed tick between a monitor's successful polls."""
    successful_polls = polls.filter(_succeeded()).select(
        "monitor_id", *POLL_ORDER, period_seconds().alias("period")
    )
    return (
        _with_previous(successful_polls, ["monitor_id"], ["polled"])
        .withColumn("distance", seconds_between("previous.polled", "polled"))
        .select(
            "poll_id",
            "monitor_id",
            col("previous.polled").alias("gap_from"),
            col("polled").alias("gap_until"),
            # Round the number of elapsed periods half up, using exact arithmetic.
            expr("(2 * distance + period) div (2 * period) - 1").alias("missed"),
        )
        .filter(col("missed") >= 1)
    )


def _succeeded() -> Column:
    return col("error_text").isNull()


def _with_reported_values(polls: DataFrame) -> DataFrame:
    """Return successful polls with their values as pairs sorted by name; a scalar is named MESSAGE."""
    scalar_entries = F.filter(
        "entries",
        lambda entry: entry["kind"].isin(*TEXT_KINDS) & entry["value"].isNotNull(),
    )
    table_pairs = transform(
        scalar_entries, lambda entry: pair(entry["name"], entry["value"])
    )
    scalar_pairs = to_pairs({MESSAGE_NAME: col("scalar_text")})
    kind = col("kind")
    return (
        polls.filter(_succeeded())
        .withColumn(
            "_reported",
            when(kind == "table", table_pairs).when(
                kind.isin(*TEXT_KINDS), scalar_pairs
            ),
        )
        .withColumn("_reported", deduplicate_pairs("_reported"))
    )


def _with_previous(
    df: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate, add the preceding row's ``columns`` per key as ``previous``, and drop each key's first row."""
    scan = OrderedScan(materialize(df.distinct()), key_columns, POLL_ORDER)
    return scan.add(previous=previous_non_null(struct(*columns))).rows.filter(
        col("previous").isNotNull()
    )
