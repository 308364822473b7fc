"""Failover routing for records whose target partition is down at arrival time."""

from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from logflow.errors import require_positive
from logflow.functions.columns import literal
from logflow.operators.ordering import (
    running_sum,
    with_running_aggregates,
    search_sorted,
)

# Maximum number of (event, partition) entries in an outage timeline embedded in the query plan.
MAX_TIMELINE_ENTRIES = 200_000


def assign_failover_partitions(
    records: DataFrame,
    outages: DataFrame,
    topic: str,
    width: int,
    max_timeline_entries: int = MAX_TIMELINE_ENTRIES,
) -> DataFrame:
    """Add ``partition_no``: the first partition available at ``recvd``, starting at ``wanted`` and wrapping around.

    If all partitions are down, the last one tried is used and ``is_available`` is false. To avoid a
    range join, a short outage history is embedded as a sorted literal and binary-searched without a
    shuffle, while a long one is unioned with the records and scanned in time order.
    """
    require_positive(width=width)
    events = _outage_events(outages, topic, width)
    max_events = max_timeline_entries // width
    collected_events = events.orderBy("recvd").limit(max_events + 1).collect()
    if len(collected_events) <= max_events:
        records = _with_down_partitions_by_search(records, collected_events)
    else:
        records = _with_down_partitions_by_scan(records, events, width)

    preferred = col("wanted")
    down_partitions = col("_down")
    failover_order = concat(
        sequence(preferred, lit(width - 1)), sequence(lit(0), preferred)
    )
    first_available = when(
        array_contains(down_partitions, preferred),
        get(array_except(failover_order, down_partitions), 0),
    ).otherwise(preferred)
    return records.withColumns(
        {
            "partition_no": coalesce(first_available, (preferred + width - 1) % width),
            "is_available": array_size(down_partitions) < width,
        }
    ).drop("_down")


def _outage_events(outages: DataFrame, topic: str, width: int) -> DataFrame:
    """Convert the topic's outages to events with a ``step`` of +1 at each start and -1 at each end."""
    start = col("down_from")
    end = col("down_until")
    events = array(
        *(
            struct(ts.alias("recvd"), lit(step).alias("step"))
            for ts, step in ((start, 1), (end, -1))
        )
    )
    return (
        outages.filter(
            (col("topic") == topic) & col("partition_no").between(0, width - 1)
        )
        .filter(end.isNull() | (end > start))
        .select(col("partition_no").alias("affected"), inline(events))
        .filter(col("recvd").isNotNull())
    )


def _with_down_partitions_by_search(records: DataFrame, events: list[Row]) -> DataFrame:
    timestamps = []
    down_snapshots = [[]]
    active_outages = Counter()
    for timestamp, event_group in groupby(events, lambda event: event.recvd):
        for event in event_group:
            active_outages[event.affected] += event.step
        timestamps.append(timestamp)
        down_snapshots.append(
            [partition for partition, count in active_outages.items() if count]
        )
    indexed = search_sorted(
        records, timestamps, TimestampNTZType(), col("recvd"), "_passed"
    )
    return indexed.withColumn(
        "_down", get(literal(down_snapshots, "array<array<int>>"), "_passed")
    ).drop("_passed")


def _with_down_partitions_by_scan(
    records: DataFrame, events: DataFrame, width: int
) -> DataFrame:
    # Outage events have a null msg_id, so they sort before records with the same timestamp.
    net_changes = events.groupBy("recvd", "affected").agg(F.sum("step").alias("step"))
    timeline = records.unionByName(net_changes, allowMissingColumns=True)
    active_outages = {
        f"_open_{partition}": running_sum(
            when(col("affected") == partition, col("step")).otherwise(0)
        )
        for partition in range(width)
    }
    down_exprs = (
        when(col(name) > 0, partition) for partition, name in enumerate(active_outages)
    )
    scanned = with_running_aggregates(timeline, **active_outages).filter(
        col("affected").isNull()
    )
    return scanned.select(
        *records.columns, array_compact(array(*down_exprs)).alias("_down")
    )
