"""Streaming queries that start all configured timers immediately and run them for a fixed wall-clock duration."""

from pyspark.sql import DataFrame, SparkSession

from logflow.scripting.examples import uptime_probe
from logflow.sources.tables import read_table
from logflow.sources.timers import DEFAULT_PERIOD_S
from logflow.storage.workspace import new_folder
from logflow.streaming.timers import Heartbeats, Monitor, start_timer_runs


def stream_ticks(
    spark: SparkSession, data_dir: str, seconds: float = DEFAULT_PERIOD_S
) -> DataFrame:
    """Run the timers for ``seconds`` and return the heartbeat records they emit."""
    timers = start_timer_runs(read_table(spark, data_dir, "timer_runs"))
    return Heartbeats(spark, new_folder(spark, "ticks"), timers).run_for(seconds)


def stream_probe(
    spark: SparkSession, data_dir: str, seconds: float = DEFAULT_PERIOD_S
) -> DataFrame:
    """Run the timers for ``seconds``, call the uptime probe on each tick, and return its log records."""
    timers = start_timer_runs(read_table(spark, data_dir, "timer_runs"))
    return Monitor(spark, new_folder(spark, "monitor"), timers, uptime_probe).run_for(
        seconds
    )
