"""Field and key profiling for choosing partition keys, state keys and type hints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
)

from logflow.functions.fields import to_pairs, set_fields
from logflow.functions.numbers import parse_int32
from logflow.operators.ordering import row_count

# 2**14 HLL buckets give a standard error of 0.8%; low-cardinality sketches stay small and nearly exact.
SKETCH_BITS = 14


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count the messages that set each field, along with its integer values and distinct values.

    The distinct count is approximate, so only HLL sketches are shuffled instead of the raw values.
    """
    return (
        messages.select(inline(set_fields()))
        .groupBy("name")
        .agg(
            count("*").alias("messages"),
            count(parse_int32("value")).alias("int_values"),
            hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
    )


def find_frequent_values(
    messages: DataFrame, keys: Mapping[str, Column], min_percent: float = 1
) -> DataFrame:
    """Return each named key's values that occur in at least ``min_percent`` of messages, with exact counts."""
    return (
        messages.select(inline(to_pairs(keys)))
        .groupBy(col("name").alias("key_name"), col("value").alias("key_value"))
        .agg(count("*").alias("messages"))
        .filter(col("messages") * 100 >= row_count(messages) * min_percent)
    )
