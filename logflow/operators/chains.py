"""Resolve state propagated between keys, such as an owner that child jobs inherit from their parent."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from logflow.functions.text import null_to_empty
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    last_non_null,
    with_running_aggregates,
)
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize


def resolve_chains(
    messages: DataFrame, key: Column, value: Column, copy_from: Column
) -> DataFrame:
    """Return the state of ``key`` after each message, as ``msg_id``, ``key``, ``value`` and ``hops``.

    A message with a ``value`` writes it with zero hops. Otherwise, it copies the current value of the
    ``copy_from`` key and adds one hop. A message with neither is read-only. An unset key yields an
    empty value and null hops. Messages with a null key are dropped.

    Each read is first linked to the latest preceding write. The links form a forest of messages, whose
    roots are found by pointer doubling in O(log n) iterations, where n is the longest chain's length.
    """
    steps = messages.select(
        *ARRIVAL_ORDER,
        key.alias("key"),
        value.alias("value"),
        copy_from.alias("copy_from")
    )
    nodes = _resolve_roots(
        _link_to_writers(materialize(steps.filter(col("key").isNotNull())))
    )
    hops = when(col("value").isNotNull(), col("hops"))
    return nodes.select(
        "msg_id", "key", null_to_empty("value").alias("value"), hops.alias("hops")
    )


def _link_to_writers(steps: DataFrame) -> DataFrame:
    """Return one node per message, with a ``link`` to the message whose write it reads and the distance in ``hops``."""
    is_read = col("value").isNull()
    is_copy = is_read & col("copy_from").isNotNull()

    def build_access(slot: Column, is_write: bool) -> Column:
        return struct(slot.alias("slot"), lit(is_write).alias("is_write"))

    # Within a message the read sorts before the write, so a key may be copied from itself.
    read = build_access(when(is_read, coalesce("copy_from", "key")), False)
    write = build_access(when(~is_read | is_copy, col("key")), True)
    accesses = steps.select("*", inline(array(read, write))).filter(
        col("slot").isNotNull()
    )
    last_writer = last_non_null(when(col("is_write"), col("msg_id")))
    link = when(is_read, col("writer"))
    return (
        with_running_aggregates(
            accesses, ["slot"], [*ARRIVAL_ORDER, "is_write"], writer=last_writer
        )
        .filter(col("is_write") != is_read)
        .select(
            "msg_id",
            "key",
            "value",
            is_copy.cast("int").alias("hops"),
            link.alias("link"),
        )
    )


def _resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node to its root's value and its distance from the root.

    Each iteration relinks nodes to their grandparents and materializes only those that were still
    unresolved. A salted join spreads the children of a high-fan-out parent across tasks.
    """
    is_unresolved = col("link").isNotNull()
    resolved_dfs = []
    while True:
        observation = Observation()
        nodes = materialize(nodes.observe(observation, count("link").alias("open")))
        resolved_dfs.append(nodes.filter(~is_unresolved))
        if not observation.get["open"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        targets = reduce(DataFrame.unionByName, resolved_dfs[:-1], nodes).select(
            col("msg_id").alias("link"), struct("value", "hops", "link").alias("target")
        )
        hops = (col("hops") + col("target.hops")).alias("hops")
        joined = salted_join(nodes.filter(is_unresolved), targets, "link", "msg_id")
        nodes = joined.select("msg_id", "key", "target.value", hops, "target.link")
