"""Run user-defined destinations on batch or streaming DataFrames."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, repeat, starmap
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logflow.errors import ConfigError
from logflow.functions.fields import merge_pairs, to_pairs
from logflow.functions.numbers import parse_int32
from logflow.functions.selection import DEFAULT_SCOPES, Selection
from logflow.functions.templates import (
    COLUMN_MACROS,
    DEFAULT_TEMPLATE,
    message_or_time_value,
)
from logflow.functions.text import empty_to_null
from logflow.functions.times import to_epoch_seconds
from logflow.operators.records import Hinted, OnError
from logflow.operators.template_calls import with_rendered_templates
from logflow.scripting.api import Message, Script, Worker, describe_error
from logflow.scripting.shipping import register_modules_by_value

log = logging.getLogger(__name__)
register_modules_by_value(__name__, Script.__module__)

DELIVERED = "delivered"
DROPPED = "dropped"
# Convert in chunks, since records use far more memory as Python objects than in an Arrow batch.
RECORDS_PER_CHUNK = 1000

# Everything a task needs to run a destination: (script, constants, batch processing function).
_ScriptBinding = tuple[
    Script, Mapping[str, Any], Callable[[Worker, pa.RecordBatch], pa.StructArray]
]


@dataclass(frozen=True)
class ScriptDestination:
    """A script and its input configuration.

    ``mode`` sets what the handler receives: the rendered ``template`` (formatted), a
    :class:`Message` (raw), or a dict of the ``selection`` and the non-empty ``params`` (pairs). If
    neither is set, pairs mode uses the default scopes. In pairs mode the handler must return a
    truthy value; other modes ignore the return value. An error drops only the affected record.

    ``params`` are type-hinted templates or Column expressions. ``on_error`` controls how failed
    casts are handled. ``output_type`` is the data type of the values the script emits.
    """

    script: Script
    mode: Literal["formatted", "raw", "pairs"] = "formatted"
    template: str = DEFAULT_TEMPLATE
    params: Mapping[str, Hinted | Column] = field(default_factory=dict)
    constants: Mapping[str, Hinted] = field(default_factory=dict)
    on_error: OnError = OnError.DROP_PROPERTY
    output_type: str = "string"
    selection: Selection | None = None

    def __post_init__(self):
        if self.script is None or not callable(self.script.handle):
            raise ConfigError("the script has no per-record handler")
        if self.mode not in ("formatted", "raw", "pairs"):
            raise ConfigError(f"unknown mode {self.mode!r}")
        for hook in ("start", "stop"):
            if getattr(self.script, hook) is None:
                log.warning("the script has no %s handler", hook)

    @property
    def outcome_schema(self) -> str:
        """DDL schema of the columns that :meth:`run` appends to the ``keep`` columns."""
        return f"status string, error_text string, output {self.output_type}, failed_casts array<string>"

    def try_start(self) -> None:
        """Start and stop the script once in this process to fail fast, before processing any data."""
        with self.script.running(self._constant_values()):
            pass

    def run(self, messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
        """Lazily apply the script to every message. It runs each time the result is evaluated.

        Returns the ``keep`` columns, ``status``, ``error_text``, the script's ``output``, and
        ``failed_casts``, which lists the parameters that could not be cast.
        """
        return self.with_outcome(messages, "_outcome").select(*keep, "_outcome.*")

    def with_outcome(self, messages: DataFrame, output_col: str) -> DataFrame:
        """Add the outcome of :meth:`run` as a struct column. Only the handler's arguments leave the JVM."""
        return with_outcomes(messages, {output_col: self})

    def _feed(self) -> _ScriptBinding:
        process_batch = partial(
            _process_batch,
            script=self.script,
            mode=self.mode,
            param_names=[name for name, _ in self._param_forms()],
            drop_failed_casts=self.on_error == OnError.DROP_MESSAGE,
            output_type=to_arrow_type(DataType.fromDDL(self.output_type)),
        )
        return self.script, self._constant_values(), process_batch

    def _with_arguments(self, messages: DataFrame, output_col: str) -> DataFrame:
        param_cols = (
            expr.alias(f"_param_{i}") for i, (_, expr) in enumerate(self._param_forms())
        )
        args_struct = struct(
            self._failed_casts().alias("failed_casts"), "_record", *param_cols
        )
        return (
            self._with_record(messages)
            .withColumn(output_col, args_struct)
            .drop("_record")
        )

    def _constant_values(self) -> dict[str, int | str]:
        try:
            return {
                name: int(value.text) if value.is_int else value.text
                for name, value in self.constants.items()
            }
        except ValueError as error:
            raise ConfigError(f"a constant is no integer: {error}") from None

    def _with_record(self, messages: DataFrame) -> DataFrame:
        if self.mode == "formatted":
            return with_rendered_templates(
                messages, {"_record": self.template}, message_or_time_value
            )
        if self.mode == "pairs":
            pairs = (
                self.selection or Selection(() if self.params else DEFAULT_SCOPES)
            ).candidates()
        else:
            pairs = merge_pairs(
                "pairs",
                to_pairs({name: col(column) for name, column in COLUMN_MACROS.items()}),
            )
        return messages.withColumn(
            "_record",
            struct(pairs.alias("pairs"), to_epoch_seconds("recvd").alias("timestamp")),
        )

    def _param_forms(self) -> list[tuple[str, Column]]:
        """Return candidate expressions for each parameter. The handler receives the first non-null value."""
        candidates = []
        for name, param in self.params.items():
            if isinstance(param, Column):
                candidates.append((name, param))
                continue
            text = param.rendered()
            if not param.is_int:
                candidates.append((name, text))
                continue
            candidates.append((name, parse_int32(text)))
            if self.on_error == OnError.FALLBACK_TO_STRING:
                candidates.append((name, empty_to_null(text)))
        return candidates

    def _failed_casts(self) -> Column:
        int_params = {
            name: param
            for name, param in self.params.items()
            if isinstance(param, Hinted) and param.is_int
        }
        failures = (
            when(param.fails(), lit([name])) for name, param in int_params.items()
        )
        return merge_pairs(F.array().cast("array<string>"), *failures)


def with_outcomes(
    messages: DataFrame, destinations: Mapping[str, ScriptDestination]
) -> DataFrame:
    """Apply :meth:`ScriptDestination.with_outcome` for multiple destinations, keyed by output column name.

    Each task runs all destinations in one Python process, with a separate worker for each. Adding
    them individually would make Spark start one process per destination.
    """
    temp_cols = {name: f"_script_{i}" for i, name in enumerate(destinations)}
    bindings = [destination._feed() for destination in destinations.values()]
    schema = ", ".join(
        f"{temp_cols[name]} struct<{destination.outcome_schema}>"
        for name, destination in destinations.items()
    )

    def run_scripts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _run_task(batches, bindings)

    # Mark the UDF nondeterministic so the optimizer does not duplicate handler calls for a row.
    script_udf = arrow_udf(run_scripts, schema).asNondeterministic()
    for name, destination in destinations.items():
        messages = destination._with_arguments(messages, temp_cols[name])
    return (
        messages.withColumn("_outcomes", script_udf(struct(*temp_cols.values())))
        .withColumns(
            {name: col("_outcomes")[temp_col] for name, temp_col in temp_cols.items()}
        )
        .drop("_outcomes", *temp_cols.values())
    )


def outcome_metrics() -> list[Column]:
    """Return counters to ``observe`` on the result of :meth:`ScriptDestination.run`."""
    return [
        count("*").alias("processed"),
        count_if(col("status") == DELIVERED).alias(DELIVERED),
        count_if(col("status") == DROPPED).alias(DROPPED),
        count_if(array_size("failed_casts") > 0).alias("failed_casts"),
    ]


def _run_task(
    batches: Iterable[pa.StructArray], bindings: Sequence[_ScriptBinding]
) -> Iterator[pa.StructArray]:
    """Map batches of handler arguments to batches of outcomes, with one struct field per destination."""
    with ExitStack() as stack:
        handlers = [
            partial(process_batch, stack.enter_context(script.running(constants)))
            for script, constants, process_batch in bindings
        ]
        for batch in batches:
            field_names = [struct_field.name for struct_field in batch.type]
            for offset in range(0, len(batch), RECORDS_PER_CHUNK):
                arg_batches = map(
                    pa.RecordBatch.from_struct_array,
                    batch.slice(offset, RECORDS_PER_CHUNK).flatten(),
                )
                yield pa.StructArray.from_arrays(
                    [handler(args) for handler, args in zip(handlers, arg_batches)],
                    field_names,
                )


def _process_batch(
    worker: Worker,
    batch: pa.RecordBatch,
    *,
    script: Script,
    mode: str,
    param_names: Sequence[str],
    drop_failed_casts: bool,
    output_type: pa.DataType,
) -> pa.StructArray:
    errors, outputs = [], []
    failed_casts_by_row = (
        batch["failed_casts"].to_pylist() if drop_failed_casts else repeat(())
    )
    for args, failed_casts in zip(
        _iter_handler_args(batch, mode, param_names), failed_casts_by_row
    ):
        error_text = worker.output = None
        try:
            if failed_casts:
                error_text = f"not an integer: {', '.join(failed_casts)}"
            elif mode != "pairs":
                script.handle(worker, *args)
            elif not script.handle(worker, *args):
                error_text = "declined by the handler"
        except Exception as error:
            error_text = describe_error(error)
        errors.append(error_text)
        outputs.append(worker.output)
    output_array = _output_array(outputs, output_type, errors)
    statuses = pa.array(
        [DELIVERED if error_text is None else DROPPED for error_text in errors],
        pa.string(),
    )
    columns = [
        statuses,
        pa.array(errors, pa.string()),
        output_array,
        batch["failed_casts"],
    ]
    return pa.StructArray.from_arrays(
        columns, ["status", "error_text", "output", "failed_casts"]
    )


def _output_array(
    outputs: list, output_type: pa.DataType, errors: list[str | None]
) -> pa.Array:
    """Convert outputs to an Arrow array. Values that fail conversion become null and are reported in ``errors``."""
    try:
        return pa.array(outputs, output_type)
    except (pa.ArrowException, ValueError, TypeError, OverflowError):
        for i, output in enumerate(outputs):
            try:
                pa.scalar(output, output_type)
            except Exception as error:
                outputs[i], errors[i] = None, errors[i] or describe_error(error)
        return pa.array(outputs, output_type)


def _iter_handler_args(
    batch: pa.RecordBatch, mode: str, param_names: Sequence[str]
) -> Iterable[tuple]:
    """Iterate over each row's handler arguments, excluding the leading worker argument."""
    params = [{} for _ in range(batch.num_rows)]
    for i, name in enumerate(param_names):
        for row_params, value in zip(params, _to_list(batch[f"_param_{i}"])):
            if row_params.get(name) is None:
                row_params[name] = value
    if mode == "pairs":
        merged = (
            selected | row_params
            for (selected, _), row_params in zip(
                _iter_values_and_timestamps(batch["_record"]), params
            )
        )
        return (
            (
                {
                    name: value
                    for name, value in pairs.items()
                    if name and value not in (None, "")
                },
            )
            for pairs in merged
        )
    record_array = batch["_record"]
    records = (
        _to_list(record_array)
        if mode == "formatted"
        else starmap(Message, _iter_values_and_timestamps(record_array))
    )
    return zip(records, params) if param_names else zip(records)


def _iter_values_and_timestamps(records: pa.StructArray) -> Iterator[tuple[dict, int]]:
    pair_lists, timestamps = records.flatten()
    pairs = zip(*map(_to_list, pair_lists.flatten().flatten()))
    for num_pairs, timestamp in zip(
        _to_list(pair_lists.value_lengths()), _to_list(timestamps)
    ):
        yield dict(islice(pairs, num_pairs)), timestamp


def _to_list(array: pa.Array) -> list:
    """Convert to a list, using NumPy when lossless because it is several times faster than ``to_pylist``."""
    if pa.types.is_string(array.type) or (
        pa.types.is_integer(array.type) and not array.null_count
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()
