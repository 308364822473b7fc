"""Keyed state that is written by messages and read by later ones.

In batch mode, a key's state is the last value written at or before a message in arrival order. It is
computed with an ordered scan rather than a join, and hot keys are split into blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from logflow.functions.columns import filter_without_pushdown
from logflow.functions.fields import field, get_last_value, set_fields
from logflow.functions.numbers import parse_digits, parse_suffixed
from logflow.functions.text import null_to_empty
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    last_non_null,
    latest_per_key,
    with_running_aggregates,
)
from logflow.storage.workspace import materialize

FIELD_STATE_SCHEMA = (
    "host string, name string, value string, msg_id bigint, recvd timestamp_ntz"
)


def track_state(messages: DataFrame, key: Column, value: Column) -> DataFrame:
    """Forward-fill the last non-null ``value`` per ``key`` in arrival order.

    Adds ``state_key``; ``is_set``; ``state_value``, which is empty before the key's first write;
    and ``set_by``, the ID of the message that wrote it. A message reads its own write.
    """
    is_set = col("_value").isNotNull()
    keyed = messages.withColumns({"state_key": key, "_value": value})
    filled = with_running_aggregates(
        keyed,
        ["state_key"],
        state_value=last_non_null("_value"),
        set_by=last_non_null(when(is_set, col("msg_id"))),
    )
    return filled.withColumns(
        {"is_set": is_set, "state_value": null_to_empty("state_value")}
    ).drop("_value")


def lookup_state(messages: DataFrame, key: Column, value: Column) -> DataFrame:
    """Return ``state_key``, ``state_value`` and ``set_by`` for messages that have a key but do not write to it."""
    accesses = messages.select(
        *ARRIVAL_ORDER, key.alias("key"), value.alias("value")
    ).filter(col("key").isNotNull())
    tracked = track_state(materialize(accesses), col("key"), col("value"))
    return tracked.filter(~col("is_set")).select(
        "msg_id", "state_key", "state_value", "set_by"
    )


def explode_field_updates(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per field that it sets."""
    return messages.select(
        null_to_empty("host").alias("host"), inline(set_fields()), "msg_id", "recvd"
    )


def latest_settings(settings: DataFrame) -> DataFrame:
    """Return the latest row per host and field name from the output of :func:`explode_field_updates`."""
    return latest_per_key(settings, ["host", "name"])


def traffic_per_user(messages: DataFrame) -> DataFrame:
    """Aggregate requests and bytes per day and user, attributing each request to its session's user at that time."""
    session, size = col("session"), col("size")
    requests_and_logins = messages.select(
        *ARRIVAL_ORDER,
        field("session").alias("session"),
        field("user").alias("user"),
        field("bytes").alias("size"),
    ).filter(size.isNotNull() | (session.isNotNull() & col("user").isNotNull()))
    login_user = when(session.isNotNull(), col("user"))
    requests = track_state(
        materialize(requests_and_logins), session, login_user
    ).filter(size.isNotNull())
    return (
        requests.withColumn("size", parse_digits(size, 12))
        .groupBy(
            col("recvd").cast("date").alias("day"),
            col("state_value").alias("user_name"),
        )
        .agg(
            count("*").alias("requests"),
            count_distinct("state_key").alias("sessions"),
            coalesce(F.sum(size), lit(0)).alias("bytes"),
            count_if(size.isNull()).alias("unreadable"),
        )
    )


def volume_fill(messages: DataFrame) -> DataFrame:
    """Compute utilization per host and volume from the latest report with valid sizes."""
    parsed_reports = messages.filter(field("volume").isNotNull()).select(
        null_to_empty("host").alias("host"),
        field("volume").alias("volume"),
        *(
            parse_suffixed(get_last_value(name)).alias(name)
            for name in ("used", "total")
        ),
        *ARRIVAL_ORDER,
    )
    valid_reports = filter_without_pushdown(
        parsed_reports, col("used").isNotNull() & (col("total") != 0)
    )
    latest = latest_per_key(valid_reports, ["host", "volume"])
    return latest.select(
        "host",
        "volume",
        "msg_id",
        "used",
        "total",
        (col("used") / col("total")).alias("fill"),
    )
