"""Tests that ordered scans match standard window functions while keeping partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, last, row_number, struct
from pyspark.sql.types import LongType

from logflow.operators import ordering
from logflow.operators.ordering import (
    OrderedScan,
    key_total,
    last_non_null,
    previous_non_null,
    row_index,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_same_rows, timestamp_at, create_df, records, values

SCHEMA = (
    "msg_id bigint, recvd timestamp_ntz, host string, zone int, amount int, note string"
)


def create_skewed_df(spark, count):
    """Create rows where a third share a host and a third a timestamp. Notes are sparse, so most blocks have none."""
    rng = random.Random(count)
    rows = [
        {
            "msg_id": msg_id,
            "recvd": timestamp_at(
                rng.choice([5, rng.random() / 1000, rng.randrange(100)])
            ),
            "host": rng.choice(
                ["hot", "hot", None, "", "\U0001f600", f"rare{msg_id % 50}"]
            ),
            "zone": rng.choice([1, 1, None]),
            "amount": rng.randrange(-3, 9),
            "note": f"note{msg_id}" if rng.random() < 0.01 else None,
        }
        for msg_id in rng.sample(range(10 * count), count)
    ]
    return create_df(spark, SCHEMA, rows)


@pytest.mark.parametrize("count", [0, 1, 40, 3000])
@pytest.mark.parametrize("by", [[], ["host"], ["host", "zone"]])
def test_running_aggregates_match_window_functions(spark, by, count):
    df = create_skewed_df(spark, count)
    window = Window.partitionBy(*by).orderBy("recvd", "msg_id")
    lag_struct = struct("recvd", "note")
    expected_df = df.withColumns(
        {
            "number": row_number().over(window),
            "total": F.sum("amount").over(window),
            "whole": F.sum("amount").over(Window.partitionBy(*by)),
            "held": last("note", True).over(window),
            "before": lag(lag_struct).over(window),
        }
    )
    actual_df = with_running_aggregates(
        df,
        by,
        number=row_index(1),
        total=running_sum("amount"),
        whole=key_total("amount"),
        held=last_non_null("note"),
        before=previous_non_null(lag_struct),
    )
    assert_same_rows(records(actual_df), records(expected_df))


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers_match_window_for_each_key_set(spark, count):
    df = create_skewed_df(spark, count)
    partition_keys = {"overall": [], "of_host": ["host"], "of_both": ["zone", "host"]}
    windows = {
        name: Window.partitionBy(*by).orderBy("recvd", "msg_id")
        for name, by in partition_keys.items()
    }
    expected_df = df.withColumns(
        {name: row_number().over(window) - 1 for name, window in windows.items()}
    )
    assert_same_rows(
        records(ordering.with_row_numbers(df, **partition_keys)), records(expected_df)
    )


@pytest.mark.parametrize("first", [1, 140, 4321])
def test_aligned_blocks_start_at_multiples(spark, first):
    aligned_df = ordering.partition_into_aligned_blocks(
        create_skewed_df(spark, 1000),
        ordering.ARRIVAL_ORDER,
        "number",
        first,
        multiple=7,
    )
    rows = records(aligned_df, *ordering.ARRIVAL_ORDER)
    assert [row["number"] for row in rows] == list(range(first, first + 1000))
    block_starts = [
        row["number"]
        for prev_row, row in zip(rows, rows[1:])
        if row[ordering.BLOCK_COLUMN] != prev_row[ordering.BLOCK_COLUMN]
    ]
    assert len(block_starts) > 10 and all(start % 7 == 0 for start in block_starts)


@pytest.mark.parametrize("count, copies", [(0, 1), (1, 1), (300, 1), (300, 2)])
def test_aligned_blocks_match_window_with_null_and_duplicate_sort_keys(
    spark, count, copies
):
    df = spark.range(count * copies).selectExpr(f"nullif(id div {copies}, 0) AS msg_id")
    df = df.withColumn(
        "recvd", expr("make_timestamp_ntz(2025, 3, 9, 2, 30, nullif(msg_id % 5, 0))")
    )
    aligned_df = ordering.partition_into_aligned_blocks(
        df, ordering.ARRIVAL_ORDER, "number", first=4, multiple=2
    )
    expected_df = df.withColumn(
        "number", row_number().over(Window.orderBy(*ordering.ARRIVAL_ORDER)) + 3
    )
    assert_same_rows(
        records(aligned_df.drop(ordering.BLOCK_COLUMN)), records(expected_df)
    )


@pytest.mark.parametrize("ascending", [True, False])
def test_top_per_key_matches_window(spark, ascending):
    df = create_skewed_df(spark, 3000)
    host_window = Window.partitionBy("host")
    rank = row_number().over(
        host_window.orderBy(*map(asc if ascending else desc, ordering.ARRIVAL_ORDER))
    )
    expected_df = df.withColumns(
        {"place": rank, "key_size": F.count("*").over(host_window)}
    ).filter("place <= 10")
    top_df = ordering.top_per_key(
        df, ["host"], ordering.ARRIVAL_ORDER, 10, ascending=ascending
    )
    assert_same_rows(records(top_df), records(expected_df))


def test_chained_aggregates_need_no_extra_shuffle(spark):
    scan = OrderedScan(create_skewed_df(spark, 2000), ["host"]).add(number=row_index(1))
    scan.add(triangle=running_sum("number"))
    assert all(
        row["triangle"] == row["number"] * (row["number"] + 1) // 2
        for row in records(scan.rows)
    )
    assert (
        scan.rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize("by", [[], ["host"]])
def test_hot_keys_and_timestamps_are_split_across_window_partitions(spark, by):
    block_sizes_df = (
        OrderedScan(create_skewed_df(spark, 9000), by)
        .blocked.groupBy(*by, "_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 9000 / 10


def test_result_is_independent_of_partitioning(spark):
    df = create_skewed_df(spark, 1000)
    assert values(
        with_running_aggregates(df.coalesce(1), n=row_index()), "n"
    ) == values(with_running_aggregates(df.repartition(13), n=row_index()), "n")


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9])
def test_search_sorted_counts_elements_at_or_below_value(spark, length):
    result_df = ordering.search_sorted(
        spark.range(-1, 20),
        [2 * i for i in range(length)],
        LongType(),
        col("id"),
        "count",
    )
    assert values(result_df, "count", "id") == [
        sum(2 * i <= value for i in range(length)) for value in range(-1, 20)
    ]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        {"msg_id": 1, "recvd": timestamp_at(2), "note": "old"},
        {"msg_id": 2, "recvd": timestamp_at(2)},
        {"msg_id": 3, "recvd": timestamp_at(1)},
    ]
    [latest] = records(
        ordering.latest_per_key(create_df(spark, SCHEMA, rows), ["host"])
    )
    assert (latest["msg_id"], latest["note"]) == (2, None)
