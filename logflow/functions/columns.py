"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    from_json,
    inline,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DataType

# Spark's default JSON timestamp format only has millisecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal as a single plan node, regardless of its size."""
    json_text = json.dumps(value, default=lambda timestamp: timestamp.isoformat())
    return from_json(
        lit(json_text), data_type, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of configuration rows without requiring a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal(rows, f"array<struct<{schema}>>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def split_codegen(value: Column) -> Column:
    """Exclude ``value`` from whole-stage codegen so that it compiles into many small methods.

    The JVM does not JIT-compile methods over 8000 bytes, a limit that a few dozen regular expressions
    exceed. A projection containing a lambda is compiled separately from its stage and split up.
    """
    return when(exists(array(lit(True)), lambda x: x), value)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would recompute expensive columns for each reference."""
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def case_when(branches: Iterable[tuple[Column, object]], data_type: str) -> Column:
    """Return the value of the first matching branch, or null if none matches or ``branches`` is empty."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return (lit(None) if case_expr is None else case_expr).cast(data_type)
