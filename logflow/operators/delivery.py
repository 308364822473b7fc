"""Delivery status, latency and queue metrics derived from reported delivery attempts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    percentile_approx,
    sequence,
    shiftright,
    struct,
    when,
)

from logflow.functions.times import (
    HOUR,
    micros_between,
    period_number,
    period_start,
    add_seconds,
)
from logflow.operators.ordering import row_index, running_sum, with_running_aggregates
from logflow.operators.routing import Destination, route
from logflow.storage.workspace import materialize

SUCCESS = "success"
DROP = "drop"
QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
QUANTILE_ACCURACY = 2000

_ATTEMPT_COLUMNS = ("attempt", "attempted", "outcome", "error_text")
STATUS_PART_SCHEMA = (
    "msg_id bigint, dest_id bigint, word int, seen bigint,"
    " last struct<attempt:int,attempted:timestamp_ntz,outcome:string,error_text:string>"
)


def count_outcomes(attempts: DataFrame, destinations: DataFrame) -> DataFrame:
    """Count distinct attempts and delivered, dropped and pending messages per destination."""
    is_delivered = col("delivered")
    is_dropped = col("given_up")
    counts = (
        attempts.groupBy("dest_id", "msg_id")
        .agg(
            count_distinct("attempt").alias("attempts"),
            bool_or(col("outcome") == SUCCESS).alias("delivered"),
            bool_or(col("outcome") == DROP).alias("given_up"),
        )
        .groupBy("dest_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("processed"),
            count_if(is_delivered).alias("delivered"),
            count_if(~is_delivered & is_dropped).alias("dropped"),
            count_if(~is_delivered & ~is_dropped).alias("pending"),
        )
    )
    return (
        destinations.select("dest_id", "dest_name")
        .join(counts, "dest_id", "left")
        .fillna(0)
    )


def compute_latency_quantiles(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute median, tail and maximum latency per destination, in microseconds from receipt to first success.

    Quantiles are approximated with mergeable sketches to avoid sorting a destination's latencies in a
    single task. Each result is an observed latency within 0.05% of the target rank.
    """
    quantiles = (col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES))
    return (
        attempts.filter(col("outcome") == SUCCESS)
        .groupBy("msg_id", "dest_id")
        .agg(F.min("attempted").alias("at"))
        .join(messages.select("msg_id", "recvd"), "msg_id")
        .withColumn("delay", micros_between("recvd", "at"))
        .groupBy("dest_id")
        .agg(
            count("*").alias("delivered"),
            percentile_approx(
                "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("delay").alias("max_us"),
        )
        .select("dest_id", "delivered", *quantiles, "max_us")
    )


def build_pending_queues(
    messages: DataFrame, attempts: DataFrame, destinations: Iterable[Destination]
) -> DataFrame:
    """Return the pending messages for each acknowledged destination, numbered from 1 in arrival order."""
    attempt_summary = attempts.groupBy("dest_id", "msg_id").agg(
        F.max("attempt").alias("last_attempt"),
        bool_or(_is_terminal_outcome()).alias("is_settled"),
    )
    pending = (
        _route_to_acked_destinations(messages, destinations)
        .join(attempt_summary, ["dest_id", "msg_id"], "left")
        .filter(~coalesce("is_settled", lit(False)))
        .withColumn("next_attempt", coalesce("last_attempt", lit(0)) + 1)
        .select("dest_id", "msg_id", "recvd", "next_attempt", "message")
    )
    queued = with_running_aggregates(
        materialize(pending), ["dest_id"], queue_no=row_index(1)
    )
    return queued.select("dest_id", "msg_id", "queue_no", "next_attempt", "message")


def compute_queue_depths(
    messages: DataFrame, attempts: DataFrame, destinations: Iterable[Destination]
) -> DataFrame:
    """Compute hourly queue depth for each acknowledged destination, starting from its first message.

    A message is enqueued on receipt and dequeued on its first success or drop, or immediately if that
    outcome predates receipt. ``peak_depth`` is the maximum depth during the hour. Results extend to the
    last hour with activity in any queue, so a stalled queue still reports its depth.
    """
    completions = (
        attempts.filter(_is_terminal_outcome())
        .groupBy("dest_id", "msg_id")
        .agg(F.min("attempted").alias("settled"))
    )
    dequeued_at = when(col("settled").isNotNull(), greatest("settled", "recvd"))
    queue_events = array(
        struct(col("recvd").alias("at"), lit(False).alias("is_exit")),
        struct(dequeued_at.alias("at"), lit(True).alias("is_exit")),
    )
    timeline = (
        _route_to_acked_destinations(messages, destinations)
        .join(completions, ["dest_id", "msg_id"], "left")
        .select("dest_id", "msg_id", inline(queue_events))
        .filter(col("at").isNotNull())
    )
    order = ["at", "msg_id", "is_exit"]
    is_exit = col("is_exit")
    active_hours = (
        with_running_aggregates(
            materialize(timeline),
            ["dest_id"],
            order,
            depth=running_sum(when(is_exit, -1).otherwise(1)),
        )
        .groupBy("dest_id", period_start("at", HOUR).alias("hour_start"))
        .agg(
            count_if(~is_exit).alias("queued"),
            count_if(is_exit).alias("settled"),
            F.max(col("depth") + is_exit.cast("int")).alias("peak_depth"),
            max_by("depth", struct(*order)).alias("end_depth"),
        )
    )
    return _forward_fill_idle_hours(materialize(active_hours))


def _forward_fill_idle_hours(active_hours: DataFrame) -> DataFrame:
    """Add rows for hours with no queue activity, forward-filling the last active hour's ending depth."""
    hour = period_number("hour_start", HOUR)
    next_active_hour = lead(hour).over(
        Window.partitionBy("dest_id").orderBy("hour_start")
    )
    span_hours = (
        coalesce(next_active_hour, active_hours.agg(F.max(hour) + 1).scalar()) - hour
    )
    idle_values = {"queued": lit(0), "settled": lit(0), "peak_depth": col("end_depth")}
    hour_offset = col("later")
    return (
        active_hours.withColumn("lasts", span_hours)
        .withColumn("later", explode(sequence(lit(0), col("lasts") - 1)))
        .withColumns(
            {
                name: when(hour_offset > 0, value).otherwise(col(name))
                for name, value in idle_values.items()
            }
        )
        .withColumn("hour_start", add_seconds("hour_start", hour_offset * HOUR))
        .select(active_hours.columns)
    )


def _route_to_acked_destinations(
    messages: DataFrame, destinations: Iterable[Destination]
) -> DataFrame:
    return route(
        messages, [destination for destination in destinations if destination.acked]
    )


def _is_terminal_outcome() -> Column:
    return col("outcome").isin(SUCCESS, DROP)


def partial_status_aggregates(attempts: DataFrame) -> DataFrame:
    """Convert attempt reports to partial aggregates that can be merged idempotently and in any order.

    Attempt numbers are tracked in a bitmap stored as one 64-bit ``word`` per row. Nearly every message
    needs only one row, and row size stays bounded even if a message is retried indefinitely.
    """
    return attempts.select(
        "msg_id",
        "dest_id",
        shiftright("attempt", 6).alias("word"),
        expr("shiftleft(1L, attempt & 63)").alias("seen"),
        struct(*_ATTEMPT_COLUMNS).alias("last"),
    )


def merge_status_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("msg_id", "dest_id", "word").agg(
        bit_or("seen").alias("seen"), F.max("last").alias("last")
    )


def get_current_status(merged_parts: DataFrame) -> DataFrame:
    """Return the highest-numbered attempt and the count of distinct ``reports`` per message and destination.

    Only the rare messages with attempts beyond the first bitmap word can span rows, so only those are re-aggregated.
    """
    key_columns = ["msg_id", "dest_id"]
    parts = merged_parts.select(
        *key_columns, "last", bit_count("seen").cast("bigint").alias("reports")
    )
    overflow_keys = merged_parts.filter(col("word") != 0).select(*key_columns)
    reaggregated = (
        parts.join(overflow_keys, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(F.max("last"), F.sum("reports"))
    )
    return (
        parts.join(overflow_keys, key_columns, "left_anti")
        .union(reaggregated)
        .select(*key_columns, "last.*", "reports")
    )
