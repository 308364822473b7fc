"""Jobs that render or cast every message and store the results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, inline, lit

from logflow.errors import ConfigError
from logflow.functions.fields import field, to_pairs
from logflow.functions.full_templates import FullTemplate
from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.records import (
    Hinted,
    OnError,
    cast_field,
    is_invalid_int32,
    to_typed_json,
)
from logflow.operators.template_calls import with_rendered_templates
from logflow.sinks.files import output_folder, concurrent_writers, write_table


def write_rendered(
    messages: DataFrame, templates: Mapping[str, str], output: str
) -> JobResult:
    """Write every message's ``payload`` for each destination to ``output/payloads/destination=<name>``.

    ``templates`` has each destination's template, in the full language.
    """
    folder = output_folder(messages.sparkSession, output)
    if not templates:
        raise ConfigError("no destination given")
    columns = {name: f"_payload_{i}" for i, name in enumerate(templates)}
    rendered_df = with_rendered_templates(
        messages,
        {columns[name]: FullTemplate(text) for name, text in templates.items()},
    )
    payloads = inline(to_pairs({name: col(column) for name, column in columns.items()}))
    metrics = Observation()
    exploded_df = rendered_df.select("msg_id", payloads.alias("destination", "payload"))
    output_df = write_table(
        exploded_df.observe(metrics, count("*").alias("payloads")),
        folder / "payloads",
        by=["destination"],
    )
    return finalize_job(folder, output_df, **metrics.get)


def write_casts(
    messages: DataFrame, field_name: str, policies: Sequence[OnError], output: str
) -> JobResult:
    """Write a field as a 32-bit integer to ``output/casts/policy=<policy>``, and report the failed casts."""
    folder = output_folder(messages.sparkSession, output)
    metrics = Observation()
    cast_df = cast_field(
        _observe_cast_failures(
            messages, is_invalid_int32(field(field_name)).cast("int"), metrics
        ),
        field_name,
        policies,
    )
    output_df = write_table(
        cast_df.select("msg_id", "policy", "as_int", "as_text"),
        folder / "casts",
        by=["policy"],
    )
    return finalize_job(
        folder, output_df, **_summarize_failures_by_policy(metrics, policies)
    )


def write_typed_json(
    messages: DataFrame,
    pairs: Mapping[str, Hinted],
    policies: Sequence[OnError],
    output: str,
) -> JobResult:
    """Write typed JSON payloads to ``output/payloads/policy=<policy>``, and report the failed casts."""
    folder = output_folder(messages.sparkSession, output)
    metrics = Observation()
    failure_count = sum((value.fails().cast("int") for value in pairs.values()), lit(0))
    payloads = to_typed_json(
        _observe_cast_failures(messages, failure_count, metrics), pairs, policies
    )
    with concurrent_writers(messages.sparkSession, len(policies)):
        output_df = write_table(payloads, folder / "payloads", by=["policy"])
    return finalize_job(
        folder, output_df, **_summarize_failures_by_policy(metrics, policies)
    )


def _observe_cast_failures(
    messages: DataFrame, failure_count: Column, metrics: Observation
) -> DataFrame:
    total_failures = coalesce(F.sum(failure_count), lit(0))
    return messages.observe(
        metrics,
        total_failures.alias("casts"),
        count_if(failure_count > 0).alias("messages"),
    )


def _summarize_failures_by_policy(
    metrics: Observation, policies: Sequence[OnError]
) -> dict[str, dict[str, int]]:
    failed_casts = metrics.get["casts"]
    failed_messages = metrics.get["messages"]
    return {
        str(policy): {
            "failed_casts": failed_casts,
            "dropped_messages": (
                failed_messages if policy == OnError.DROP_MESSAGE else 0
            ),
        }
        for policy in policies
    }
