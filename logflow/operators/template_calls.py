"""Render templates that may call ``state`` and therefore depend on earlier messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from logflow.errors import ConfigError
from logflow.functions.full_templates import FullTemplate
from logflow.functions.templates import MacroResolver, message_value, render
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    last_non_null,
    with_running_aggregates,
)
from logflow.storage.workspace import materialize

_ACCESSES_TYPE = "array<struct<number:int,key:string,value:string>>"


def with_rendered_templates(
    messages: DataFrame,
    templates: Mapping[str, str],
    resolver: MacroResolver = message_value,
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a rendered column per plain or full template, null where its ``only_where`` condition is not met.

    All templates share the same state and are evaluated in order for each message. If none reads
    state, this is a projection and supports streaming. Otherwise, only the keys and values of the
    ``state`` calls are scanned, and the values read are joined back to the messages.
    """
    accesses: list[Column] = []
    reads_state = False

    def render_column(template: str, condition: Column) -> Column:
        def record_access(key: Column, value: Column | None) -> Column:
            nonlocal reads_state
            reads_state |= value is None
            accesses.append(
                struct(lit(len(accesses)), when(condition, key), lit(value))
            )
            return col("_held")[len(accesses) - 1] if value is None else value

        text = (
            template.column(record_access)
            if isinstance(template, FullTemplate)
            else render(template, resolver)
        )
        return when(condition, text)

    columns = {
        name: render_column(template, (only_where or {}).get(name, lit(True)))
        for name, template in templates.items()
    }
    if not reads_state:
        return messages.withColumns(columns)
    if messages.isStreaming:
        raise ConfigError(
            "a template on a stream cannot read state; the job KeyedState keeps it across batches"
        )
    return (
        messages.join(_resolve_state_reads(messages, accesses), "msg_id", "left")
        .withColumns(columns)
        .drop("_held")
    )


def _resolve_state_reads(messages: DataFrame, accesses: list[Column]) -> DataFrame:
    """Resolve each message's state reads into a map from call index to value."""
    calls = messages.select(
        *ARRIVAL_ORDER, inline(array(*accesses).cast(_ACCESSES_TYPE))
    ).filter("key IS NOT NULL")
    return (
        with_running_aggregates(
            materialize(calls),
            ["key"],
            [*ARRIVAL_ORDER, "number"],
            held=last_non_null("value"),
        )
        .filter("value IS NULL AND held IS NOT NULL")
        .groupBy("msg_id")
        .agg(map_from_entries(collect_list(struct("number", "held"))).alias("_held"))
    )
