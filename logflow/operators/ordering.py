"""Skew-resistant running aggregates in arrival order.

A window over ``partitionBy(key).orderBy(time)`` sorts each key in a single task, and an unpartitioned window
does so for the whole table. :class:`OrderedScan` computes the same results over evenly sized blocks:

1. Sample the input to find keys larger than one *block* and choose their block boundaries. Boundaries
   use the full sort key, so even a burst of rows with the same timestamp can be split.
2. Summarise each block of a hot key with a map-side aggregation. Combining these few rows gives
   each block's *prefix*: the aggregate of the key's preceding blocks.
3. Shuffle once, run a regular window per (key, block), and merge in the prefix.

Block assignment depends only on a row's own values, so task retries are deterministic. The
input is read once per step; pass it through ``materialize`` first if it is expensive to compute.
"""

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import isqrt
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    expr,
    get,
    last,
    lit,
    max_by,
    pmod,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from logflow.functions.columns import LOSSLESS_JSON_OPTIONS, literal, to_column
from logflow.operators.skew import find_hot_keys
from logflow.session import shuffle_partitions

ARRIVAL_ORDER = ("recvd", "msg_id")

BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 16
# Caps the data collected to the driver or embedded in the plan: the sample, boundaries and block summaries.
MAX_BLOCKS = 1 << 16
# Keys are not split into blocks smaller than this, since a single task sorts this many rows quickly.
MIN_BLOCK_ROWS = 10_000
MIN_BLOCK_ROWS_SETTING = "spark.logflow.minBlockRows"

BLOCK_COLUMN = "_block"
_PART_COLUMN = "_part"


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a block and combined across blocks."""

    within_block: Callable[[WindowSpec], Column]
    """Builds the window expression evaluated within a single block."""
    summary: Callable[[Column], Column]
    """Builds a block's partial aggregate, given the sort key as a struct."""
    chain: Callable[[Any, Any], Any]
    """Combines an earlier and a later summary; neither is ``None``."""
    merge: Callable[[Column, Column], Column]
    """Merges the block's prefix (null if none) with the block-local value to give the final value."""
    looks_ahead: bool = False
    """Whether each block receives the summary of its entire key, instead of only the preceding blocks."""


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of a non-null integer column, including the current row."""
    return RunningAggregate(
        within_block=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        chain=operator.add,
        merge=lambda prefix, local: local + coalesce(prefix, lit(0)),
    )


def key_total(value: Column | str) -> RunningAggregate:
    """Return the sum of a non-null integer column over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        within_block=lambda window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda _: F.sum(value),
        chain=operator.add,
        merge=coalesce,
        looks_ahead=True,
    )


def row_index(start: int = 0) -> RunningAggregate:
    """Return consecutive row numbers beginning at ``start``."""
    return RunningAggregate(
        within_block=lambda window: F.row_number().over(window).cast("bigint")
        + (start - 1),
        summary=lambda _: count("*"),
        chain=operator.add,
        merge=lambda prefix, local: local + coalesce(prefix, lit(0)),
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return _last_non_null_until(to_column(value), Window.currentRow)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value strictly before the current row."""
    return _last_non_null_until(to_column(value), -1)


def _last_non_null_until(value: Column, frame_end: int) -> RunningAggregate:
    return RunningAggregate(
        within_block=lambda window: last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        chain=lambda _, later: later,
        merge=lambda prefix, local: coalesce(local, prefix),
    )


class OrderedScan:
    """Splits ordered rows into blocks and computes running aggregates across them.

    ``order`` must uniquely identify rows within each ``by`` key; null is treated as a regular key. Each
    :meth:`add` call may reference columns from earlier calls, and all calls share a single shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        order: Sequence[str] = ARRIVAL_ORDER,
    ):
        self._by, self._order = by, struct(*order)
        self._window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(*order)
        key = struct(*by) if by else lit(0)
        key_hash = xxhash64(key)
        sort_key = struct(
            key_hash.alias("hash"), key.alias("key"), self._order.alias("at")
        )
        sort_keys = df.select(sort_key.alias("place"))
        self._cuts = _compute_block_boundaries(
            sort_keys, _min_block_rows(df) if by else 1
        )

        # Block n starts at the n-th boundary. Block 0 holds the keys that are not split.
        if not self._cuts:
            self._rows = df.withColumn(BLOCK_COLUMN, lit(0))
            return
        self._may_be_cut = key_hash.isin(
            [boundary["hash"] for boundary in self._cuts if boundary["at"] is None]
        )
        sort_key_type = sort_keys.schema["place"].dataType.toNullable()
        self._rows = search_sorted(
            df,
            self._cuts,
            sort_key_type,
            when(self._may_be_cut, sort_key),
            BLOCK_COLUMN,
        )
        if by:
            # The hash only lets most rows skip the search. Compare the actual key to rule out hash collisions.
            block_keys = literal(
                [boundary["key"] for boundary in self._cuts],
                ArrayType(sort_key_type["key"].dataType),
            )
            block = col(BLOCK_COLUMN)
            self._rows = self._rows.withColumn(
                BLOCK_COLUMN,
                when(get(block_keys, block - 1) == key, block).otherwise(0),
            )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK_COLUMN, _PART_COLUMN)

    @property
    def blocked(self) -> DataFrame:
        """The rows with their block number in :data:`BLOCK_COLUMN`."""
        return self._rows

    def deal_in_order(self) -> None:
        """Range-partition the rows by block number, reusing the shuffle required by the running aggregates."""
        with_partition_id = self._rows.withColumn(
            _PART_COLUMN, (col(BLOCK_COLUMN) / BLOCKS_PER_PARTITION).cast("int")
        )
        self._rows = with_partition_id.repartitionById(
            len(self._cuts) // BLOCKS_PER_PARTITION + 1, _PART_COLUMN
        )
        self._window = self._window.partitionBy(_PART_COLUMN, BLOCK_COLUMN, *self._by)

    def add(self, **aggregates: RunningAggregate) -> "OrderedScan":
        values = {
            name: aggregate.within_block(self._window)
            for name, aggregate in aggregates.items()
        }
        if self._cuts:
            prefix = get(self._inherited_by_block(aggregates), col(BLOCK_COLUMN) - 1)
            values = {
                name: aggregates[name].merge(prefix[name], local)
                for name, local in values.items()
            }
        self._rows = self._rows.withColumns(values)
        return self

    def _inherited_by_block(self, aggregates: dict[str, RunningAggregate]) -> Column:
        """Return an array literal containing each block's prefix."""
        summaries = (
            self._rows.filter(self._may_be_cut)
            .groupBy(BLOCK_COLUMN)
            .agg(
                *(
                    aggregate.summary(self._order).alias(name)
                    for name, aggregate in aggregates.items()
                )
            )
        )
        json_df = summaries.select(
            BLOCK_COLUMN, to_json(struct(*aggregates), LOSSLESS_JSON_OPTIONS)
        )
        summary_by_block = {
            block: json.loads(text) for block, text in json_df.collect()
        }

        prefixes = []
        for _, blocks in groupby(
            enumerate(self._cuts, start=1), lambda item: item[1]["key"]
        ):
            prefixes += _compute_block_prefixes(
                [summary_by_block.get(block, {}) for block, _ in blocks], aggregates
            )
        return literal(prefixes, ArrayType(StructType(summaries.schema.fields[1:])))


def _compute_block_prefixes(
    summaries: list[dict], aggregates: dict[str, RunningAggregate]
) -> list[dict]:
    """Compute block prefixes from one key's ordered summaries. Look-ahead aggregates get the key's total."""
    prefixes, acc = [], {}
    for summary in summaries:
        prefixes.append(dict(acc))
        for name, value in summary.items():
            if value is not None:
                acc[name] = (
                    aggregates[name].chain(acc[name], value) if name in acc else value
                )
    key_totals = {
        name: value for name, value in acc.items() if aggregates[name].looks_ahead
    }
    return [prefix | key_totals for prefix in prefixes]


def _min_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))


def _compute_block_boundaries(sort_keys: DataFrame, min_block_rows: int) -> list[dict]:
    """Return sorted block lower bounds. A key's first bound has a null ``at``, so it sorts before all its rows."""
    total_rows = sort_keys.count()
    num_blocks = min(
        BLOCKS_PER_PARTITION * shuffle_partitions(sort_keys),
        MAX_BLOCKS,
        total_rows // min_block_rows,
    )
    if num_blocks < 2:
        return []
    sample = sort_keys.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / total_rows), seed=0
    )
    evenly_spaced = F.filter(
        sort_array(collect_list("place")), lambda _, i: i % SAMPLES_PER_BLOCK == 0
    )
    candidates = json.loads(
        sample.agg(to_json(evenly_spaced, LOSSLESS_JSON_OPTIONS)).collect()[0][0]
    )

    boundaries = []
    for _, (first, *rest) in groupby(candidates, operator.itemgetter("key")):
        if rest:
            boundaries += [{**first, "at": None}, *rest]
    return boundaries


def search_sorted(
    df: DataFrame,
    ascending: list,
    data_type: DataType,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add a column counting the sorted constants less than or equal to ``value``, or 0 if it is null.

    The binary search is unrolled into one projection per step, each holding only the constants it can
    probe. A loop in a higher-order function would be interpreted, making struct comparisons very slow.
    """
    index = col(output_column)
    df = df.withColumns({"_sought": value.cast(data_type), output_column: lit(0)})
    for bit in reversed(range(len(ascending).bit_length())):
        stride = 1 << bit
        probes = literal(ascending[stride - 1 :: 2 * stride], ArrayType(data_type))
        should_advance = get(probes, shiftright(index, bit + 1)) <= col("_sought")
        df = df.withColumn(
            output_column, when(should_advance, index + stride).otherwise(index)
        )
    return df.drop("_sought")


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns per ``by`` key, or over the whole table if no key is given."""
    return OrderedScan(df, by, order).add(**aggregates).rows


def with_row_numbers(
    df: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, **partition_keys: Sequence[str]
) -> DataFrame:
    """Add several zero-based row number columns in a single scan, each with its own partition keys.

    All columns share table-wide blocks, one pass counting rows per key and block, and one shuffle. The
    counts stay distributed: each key's offset from preceding blocks is unioned in as a leading row.
    """
    blocked = OrderedScan(df, order=order).blocked
    counts = blocked.groupBy(
        BLOCK_COLUMN,
        *dict.fromkeys(name for by in partition_keys.values() for name in by),
    ).count()
    combined = blocked.withColumn("_one", lit(1))
    row_numbers = {}
    for name, by in partition_keys.items():
        # Each key has at most one row per block here, so this window is bounded even when unpartitioned.
        offset = F.sum("count").over(
            Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
        ) - col("count")
        offset_rows = (
            counts.groupBy(BLOCK_COLUMN, *by)
            .agg(F.sum("count").alias("count"))
            .select(BLOCK_COLUMN, *by, offset.alias(name))
        )
        combined = combined.unionByName(offset_rows, allowMissingColumns=True)
        running_window = (
            Window.partitionBy(BLOCK_COLUMN, *by)
            .orderBy("_one", *order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        row_numbers[name] = F.sum(coalesce(name, "_one")).over(running_window) - 1
    return (
        combined.repartition(BLOCK_COLUMN)
        .withColumns(row_numbers)
        .filter("_one = 1")
        .drop("_one", BLOCK_COLUMN)
    )


def sort_with_row_number(
    df: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Sort rows globally across partitions and add a zero-based row number."""
    scan = OrderedScan(df, order=order)
    scan.deal_in_order()
    return scan.add(**{output_column: row_index()}).rows


def partition_into_aligned_blocks(
    df: DataFrame, order: Sequence[str], output_column: str, first: int, multiple: int
) -> DataFrame:
    """Number rows from ``first`` and partition by :data:`BLOCK_COLUMN`, with boundaries aligned to ``multiple``.

    Grouping by block and ``row number div multiple`` then needs no further shuffle. Exact boundaries come
    from scanning only the ``order`` columns, so full rows are shuffled once. Those columns are persisted
    to executor disk during the scan, so the input is read only twice. This matters most for streaming
    micro-batches, where Spark decodes every column on every pass.
    """
    num_blocks = min(BLOCKS_PER_PARTITION * shuffle_partitions(df), MAX_BLOCKS)
    row_number = col("number")
    block_size = multiple * (expr(f"total div {num_blocks * multiple:d}") + 1)
    order_df = df.select(*order).persist(StorageLevel.DISK_ONLY)
    try:
        sort_keys = order_df.select(struct(*order).alias("place"))
        numbered = with_running_aggregates(
            sort_keys, order=["place"], number=row_index(first), total=key_total(lit(1))
        )
        boundary_rows = numbered.filter(
            (row_number % block_size == 0) & (row_number > first)
        )
        json_df = boundary_rows.select(
            row_number, to_json("place", LOSSLESS_JSON_OPTIONS)
        )
        boundaries = {
            start_number: json.loads(text)
            for start_number, text in sorted(json_df.collect())
        }
    finally:
        order_df.unpersist()

    sort_key_type = sort_keys.schema["place"].dataType.toNullable()
    blocked = search_sorted(
        df, list(boundaries.values()), sort_key_type, struct(*order), BLOCK_COLUMN
    )
    block_start = coalesce(
        get(literal(list(boundaries), "array<bigint>"), col(BLOCK_COLUMN) - 1),
        lit(first),
    )
    return blocked.withColumn(
        output_column,
        block_start
        + F.row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order))
        - 1,
    )


def latest_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per key. Map-side partial aggregation prevents hot keys from causing skew."""
    value_columns = [name for name in df.columns if name not in by]
    latest = df.groupBy(*by).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    )
    return latest.select(
        *(name if name in by else f"_latest.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    *,
    ascending: bool = True,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their one-based rank (``place``) and ``key_size``. Null keys are kept.

    Full rows are shuffled once. For hot keys, a cutoff is precomputed from the ``order`` columns alone
    using salted partitions, so only their top ``n`` rows are shuffled in full.
    """

    def build_rank_window(*partition_columns: str) -> WindowSpec:
        direction = asc_nulls_first if ascending else desc_nulls_first
        return (
            Window.partitionBy(*partition_columns)
            .orderBy(direction("_rank"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    sort_key = col("_rank")
    row_number = col("place")
    cutoff = col("_last")
    keyed = df.withColumns({"_key": struct(*by), "_rank": struct(*order)})
    key_counts = keyed.groupBy("_key").count()
    hot_keys = broadcast(
        find_hot_keys(key_counts, max(n, _min_block_rows(df))).select("_key")
    )
    cutoffs = (
        keyed.join(hot_keys, "_key")
        .select(
            "_key",
            sort_key,
            pmod(F.hash(sort_key), isqrt(shuffle_partitions(df)) + 1).alias("_share"),
        )
        .withColumn("place", F.row_number().over(build_rank_window("_key", "_share")))
        .filter(row_number <= n)
        .withColumn("place", F.row_number().over(build_rank_window("_key")))
        .filter(row_number == n)
        .select("_key", sort_key.alias("_last"))
    )
    is_candidate = cutoff.isNull() | (
        sort_key <= cutoff if ascending else sort_key >= cutoff
    )
    candidates = keyed.join(broadcast(cutoffs), "_key", "left").filter(is_candidate)

    # Union in each key's count as a row with a null sort key, which sorts first. This avoids a join and its shuffle.
    ranked = candidates.unionByName(
        key_counts.toDF("_key", "key_size"), allowMissingColumns=True
    ).withColumns(
        {
            "place": F.row_number().over(build_rank_window("_key")),
            "key_size": F.max("key_size").over(build_rank_window("_key")),
        }
    )
    return ranked.filter(row_number.between(2, n + 1)).select(
        *df.columns, (row_number - 1).alias("place"), "key_size"
    )


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their one-based rank (``place``). Each task retains at most ``n`` rows."""
    top_df = df.orderBy(*order).limit(n).withColumn("place", spark_partition_id())
    return top_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("place").orderBy(*order))
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()
