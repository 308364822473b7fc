"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from logflow.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 7, 0, 0)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string. Missing columns default to null."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def build_message_rows(rows: list[dict | str | None], first_id: int = 1) -> list[dict]:
    """Build message rows one second apart from message strings or partial row dicts."""
    return [
        {
            "msg_id": msg_id,
            "recvd": timestamp_at(msg_id),
            **(row if isinstance(row, dict) else {"message": row}),
        }
        for msg_id, row in enumerate(rows, start=first_id)
    ]


def create_messages_df(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    return create_df(spark, "log_messages", build_message_rows(rows))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return (
        sorted(rows, key=lambda row: [row[name] for name in sort_cols])
        if sort_cols
        else rows
    )


def values(df: DataFrame, column: Column | str, sort_col: str = "msg_id") -> list:
    return [
        row["v"] for row in records(df.select(sort_col, column).toDF("k", "v"), "k")
    ]


def as_dict(pairs: list[dict]) -> dict:
    """Convert name-value pairs to a dict, keeping the last value for each name."""
    return {pair["name"]: pair["value"] for pair in pairs or () if pair}


def get_fields(message: dict) -> dict:
    return {
        name: value
        for name, value in as_dict(message["pairs"]).items()
        if name and value
    }


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_text_lines(directory: str | Path) -> list[str]:
    """Read lines from all part files under a directory recursively, in path order."""
    text = "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).rglob("part-*"))
    )
    return text.split("\n")[:-1]


def read_parquet_rows(directory: str | Path) -> list[dict]:
    """Read rows from a directory's Parquet part files in filename order."""
    return [
        row
        for path in sorted(Path(directory).glob("part-*"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to 12 significant digits."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:2]}, missing: {list(expected_counts - actual_counts)[:2]}"


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
