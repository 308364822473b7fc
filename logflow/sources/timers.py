"""Timer sources that emit one record per period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from logflow.functions.fields import merge_tags
from logflow.functions.times import format_iso_date, add_seconds

# Defaults for timers with no configured period or message.
DEFAULT_PERIOD_S = 10
DEFAULT_MESSAGE = "Trigger source is trigger happy."

TICKS_PER_CHUNK = 4096
MIN_TICKS_PER_TASK = 256
MAX_TICKS_PER_TASK = 2_000_000


def period_seconds() -> Column:
    """Return the ``freq_s`` column, or the default period if it is null or not positive."""
    return (
        when(col("freq_s") > 0, col("freq_s"))
        .otherwise(DEFAULT_PERIOD_S)
        .cast("bigint")
    )


def count_ticks_until(end_time: Column) -> Column:
    """Count a timer's ticks at or before ``end_time``; 0 if it is null."""
    elapsed_seconds = (end_time - col("started")).cast("bigint")
    return greatest(floor(elapsed_seconds / period_seconds()), lit(0))


def tick_time() -> Column:
    """Return the scheduled time of a timer's tick ``tick_no``."""
    return add_seconds("started", col("tick_no") * period_seconds())


def generate_ticks(runs: DataFrame) -> DataFrame:
    """Generate one row per tick of each finished run, with a 1-based ``tick_no`` and ``tick_at``.

    The first tick is one period after ``started`` and the last at or before ``stopped``. Runs are split
    into chunks and repartitioned before exploding, so a very long run is spread across many tasks.
    """
    runs_with_ticks = runs.withColumn(
        "_last", count_ticks_until(col("stopped"))
    ).filter("_last > 0")
    chunk_end = least(col("_chunk_start") + TICKS_PER_CHUNK - 1, "_last")
    return (
        runs_with_ticks.withColumn(
            "_chunk_start", explode(sequence(lit(1), "_last", lit(TICKS_PER_CHUNK)))
        )
        .repartition(_estimate_task_count(runs_with_ticks), "run_id", "_chunk_start")
        .withColumn("tick_no", explode(sequence("_chunk_start", chunk_end)))
        .select(*runs.columns, "tick_no", tick_time().alias("tick_at"))
    )


def _estimate_task_count(runs: DataFrame) -> int:
    """Estimate the task count from the total ticks, since AQE would only see the tiny unexploded chunks."""
    total_ticks = runs.agg(F.sum("_last")).collect()[0][0] or 0
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(parallelism, total_ticks // MIN_TICKS_PER_TASK),
        total_ticks // MAX_TICKS_PER_TASK,
    )


def to_heartbeat_records(timer_ticks: DataFrame) -> DataFrame:
    """Build one record per tick with the timer's overrides and tags, plus a serialized JSON line."""
    records = timer_ticks.select(
        "run_id",
        "tick_no",
        "tick_at",
        coalesce("host_override", "host").alias("host"),
        col("program_override").alias("program"),
        lit("info").alias("severity"),
        coalesce("message", lit(DEFAULT_MESSAGE)).alias("message"),
        merge_tags("tags").alias("tags"),
    )
    json_members = struct(
        col("host").alias("HOST"),
        col("program").alias("PROGRAM"),
        col("message").alias("MESSAGE"),
        col("severity").alias("PRIORITY"),
        format_iso_date("tick_at").alias("DATE"),
    )
    return records.withColumn(
        "json", to_json(json_members, {"ignoreNullFields": "true"})
    )
