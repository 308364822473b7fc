"""Jobs that convert timer and probe output into log records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from logflow.jobs.result import JobResult, finalize_job
from logflow.sinks.files import output_folder, write_lines, write_table
from logflow.sources.probes import failed_polls, to_records
from logflow.sources.processes import to_listing_records
from logflow.sources.timers import to_heartbeat_records, generate_ticks
from logflow.storage.workspace import materialize


def write_heartbeats(runs: DataFrame, output: str) -> JobResult:
    """Write one JSON line per tick of every timer run to ``output/lines``."""
    folder = output_folder(runs.sparkSession, output)
    records = to_heartbeat_records(generate_ticks(runs))
    metrics = Observation()
    write_lines(
        records.observe(metrics, count("*").alias("ticks")), "json", folder / "lines"
    )
    return finalize_job(folder, records, **metrics.get)


def write_process_records(listings: DataFrame, output: str) -> JobResult:
    """Write one JSON line per process listing to ``output/lines``, and the failed polls to ``output/failed``."""
    folder = output_folder(listings.sparkSession, output)
    metrics = Observation()
    polls = materialize(
        to_listing_records(listings).observe(
            metrics, count("*").alias("polls"), count("error_text").alias("failed")
        )
    )
    has_error = col("error_text").isNotNull()
    write_table(
        polls.filter(has_error).select("sample_id", "polled", "host", "error_text"),
        folder / "failed",
    )
    records = polls.filter(~has_error).drop("error_text")
    write_lines(records, "json", folder / "lines")
    return finalize_job(folder, records, **metrics.get)


def write_probe_records(polls: DataFrame, output: str) -> JobResult:
    """Write one record per successful poll to ``output/records``, and the failed polls to ``output/failed``."""
    folder = output_folder(polls.sparkSession, output)
    metrics = Observation()
    write_table(
        failed_polls(polls).observe(metrics, count("*").alias("failed")),
        folder / "failed",
    )
    records = write_table(to_records(polls).distinct(), folder / "records")
    return finalize_job(folder, records, **metrics.get)
