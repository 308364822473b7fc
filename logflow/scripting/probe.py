"""Invoke a user-defined probe on every timer tick."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from numbers import Number
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from logflow.errors import ConfigError
from logflow.scripting.api import describe_error
from logflow.scripting.shipping import register_modules_by_value

register_modules_by_value(__name__, describe_error.__module__)

Probe = Callable[[dict[str, Any]], Any]

RESULT_SCHEMA = "kind string, scalar_text string, entries array<struct<name:string,kind:string,value:string>>, error_text string"


def call_probe(ticks: DataFrame, probe: Probe) -> DataFrame:
    """Call ``probe`` with each tick's columns as a dict. Supports batch and streaming DataFrames.

    Appends the result columns used by the ``probe_results`` table. If a call raises, the error is
    recorded in that row's ``error_text`` and other rows are unaffected.
    """
    if not callable(probe):
        raise ConfigError("no probe function given")
    result_schema = DataType.fromDDL(RESULT_SCHEMA)
    process_partition = partial(
        _run_task, probe=probe, result_schema=to_arrow_schema(result_schema)
    )
    return ticks.mapInArrow(
        process_partition, StructType([*ticks.schema.fields, *result_schema.fields])
    )


def _run_task(
    batches: Iterable[pa.RecordBatch], *, probe: Probe, result_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = pa.RecordBatch.from_pylist(
            [_invoke_probe(probe, tick) for tick in batch.to_pylist()], result_schema
        )
        yield pa.record_batch(
            batch.columns + results.columns, batch.schema.names + result_schema.names
        )


def _invoke_probe(probe: Probe, tick: dict[str, Any]) -> dict[str, Any]:
    try:
        result = probe(tick)
    except Exception as error:
        return {"error_text": describe_error(error)}
    kind, text = _kind_and_text(result)
    entries = None
    if isinstance(result, Mapping):
        entries = [
            (str(name), *_kind_and_text(value)) for name, value in result.items()
        ]
    return {"kind": kind, "scalar_text": text, "entries": entries}


def _kind_and_text(value: object) -> tuple[str, str | None]:
    match value:
        case None:
            return "nil", None
        case bool():
            return "boolean", str(value).lower()
        case str():
            return "string", value
        case Number():
            return "number", str(value)
        case _:
            return "table", None
