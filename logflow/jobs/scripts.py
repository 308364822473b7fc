"""Jobs that send messages to user-defined script destinations and store each record's outcome."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, inline, lit, struct, when

from logflow.errors import ConfigError
from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.ordering import row_index, with_running_aggregates
from logflow.scripting.destination import (
    DROPPED,
    ScriptDestination,
    outcome_metrics,
    with_outcomes,
)
from logflow.sinks.files import (
    output_folder,
    concurrent_writers,
    write_lines,
    write_table,
)


def run_script(
    messages: DataFrame, destination: ScriptDestination, output: str
) -> JobResult:
    """Run the script on every message and write the outcomes to ``output/outcomes``.

    Dropped messages are also written in full, with their error, to ``output/dead_letters`` so that they
    can be replayed.
    """
    folder = output_folder(messages.sparkSession, output)
    destination.try_start()
    metrics = Observation()
    is_dropped = col("status") == DROPPED
    processed_df = destination.run(
        messages.withColumn("record", struct(*messages.columns)),
        keep=["msg_id", "record"],
    )
    pruned_df = processed_df.withColumn("record", when(is_dropped, col("record")))
    outcomes = write_table(
        pruned_df.observe(metrics, *outcome_metrics()), folder / "outcomes"
    )
    write_table(
        outcomes.filter(is_dropped).select("record.*", "error_text"),
        folder / "dead_letters",
    )
    return finalize_job(folder, outcomes.drop("record"), **metrics.get)


def run_scripts(
    messages: DataFrame,
    destinations: Mapping[str, ScriptDestination],
    output: str,
    keep: Sequence[str] = ("msg_id",),
) -> JobResult:
    """Run each named script on every message in a single pass. All scripts must have the same output type.

    The outcomes and the ``keep`` columns are written to ``output/outcomes/destination=<name>``.
    """
    folder = output_folder(messages.sparkSession, output)
    if not destinations:
        raise ConfigError("no script given")
    for destination in destinations.values():
        destination.try_start()
    columns = {name: f"_outcome_{i}" for i, name in enumerate(destinations)}
    processed_df = with_outcomes(
        messages, {columns[name]: dest for name, dest in destinations.items()}
    )
    outcomes = [
        col(column).withField("destination", lit(name))
        for name, column in columns.items()
    ]
    metrics = Observation()
    exploded_df = processed_df.select(*keep, inline(array(*outcomes))).observe(
        metrics, *outcome_metrics()
    )
    with concurrent_writers(messages.sparkSession, len(destinations)):
        output_df = write_table(exploded_df, folder / "outcomes", by=["destination"])
    return finalize_job(folder, output_df, **metrics.get)


def run_counting_scripts(
    messages: DataFrame, destinations: Mapping[str, ScriptDestination], output: str
) -> JobResult:
    """Like :func:`run_scripts`, but pass each message's global row number as the ``counter`` parameter.

    Script state is local to each task, so Spark computes the counter. Lines emitted by a
    script are written to ``output/lines/destination=<name>``.
    """
    folder = output_folder(messages.sparkSession, output)
    counter_param = {"counter": col("counter")}
    dests_with_counter = {
        name: replace(dest, params={**dest.params, **counter_param})
        for name, dest in destinations.items()
    }
    result = run_scripts(
        with_running_aggregates(messages, counter=row_index(1)),
        dests_with_counter,
        output,
        keep=["msg_id", "counter"],
    )
    write_lines(
        result.records.filter(col("output").isNotNull()),
        "output",
        folder / "lines",
        by=["destination"],
    )
    return result
