"""Timers and probes driven by a clock stream.

A clock is any stream with a ``now`` column. Each batch processes the ticks that became due since the
previous batch, unless they have expired. There is no backfill: ticks that expired while the job was
stopped or lagging are counted as missed.
"""

import logging
import time
from abc import abstractmethod
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    greatest,
    least,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from logflow.functions.times import from_epoch_seconds, time_literal
from logflow.scripting.probe import RESULT_SCHEMA, Probe, call_probe
from logflow.sources.probes import to_records
from logflow.sources.timers import to_heartbeat_records, tick_time, count_ticks_until
from logflow.storage.batch_log import BatchLog
from logflow.streaming.job import StreamJob

log = logging.getLogger(__name__)

_TICK_SCHEMA = "run_id bigint, tick_no bigint, tick_at timestamp_ntz, host string"


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a clock stream that emits each batch's wall-clock start time, truncated to the second."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_stream.select(
        from_epoch_seconds(unix_seconds(current_timestamp())).alias("now")
    )


def start_timer_runs(timers: DataFrame) -> DataFrame:
    """Convert timers to open-ended runs that start at the current second, keeping their options."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    return timers.withColumns(
        {"started": time_literal(now), "stopped": time_literal(None)}
    )


class TimerJob(StreamJob):
    """Runs ``timers``, which follows the ``timer_runs`` schema. A timer with a null ``stopped`` runs indefinitely.

    A batch without ticks stores no records. If ``keep_batches`` is set, a run deletes its own batches
    beyond that retention limit.
    """

    OUTPUT_SCHEMA: str

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        timers: DataFrame,
        keep_batches: int | None = None,
    ):
        super().__init__(spark, output)
        self._timers = timers
        self._clock = BatchLog(
            self.folder / "clock", "before timestamp_ntz, now timestamp_ntz", keep=2
        )
        self._output = BatchLog(
            self.folder / "records", self.OUTPUT_SCHEMA, keep_batches
        )
        self._missed = BatchLog(
            self.folder / "missed",
            "run_id bigint, from_tick bigint, ticks bigint",
            keep_batches,
        )

    def run_for(self, seconds: float) -> DataFrame:
        """Run on the wall clock until a batch covers the time ``seconds`` from now, and return the records.

        The job is started for one batch at a time, so no batch has to be interrupted.
        """
        deadline, batch_start = time.time() + seconds, 0.0
        while batch_start < deadline:
            time.sleep(max(0.0, batch_start + 1 - time.time()))
            batch_start = time.time()
            self.start(wall_clock(self.spark)).awaitTermination()
        return self.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("now").writeStream.foreachBatch(self.process)

    def process(self, clock_df: DataFrame, batch_id: int) -> None:
        previous_time, now = self._advance(clock_df, batch_id)
        if now is None or now == previous_time:
            return
        first_tick = count_ticks_until(time_literal(previous_time)) + 1
        last_tick = count_ticks_until(least("stopped", time_literal(now)))
        first_unexpired = least(
            greatest(first_tick, self._oldest_fresh_tick(now)), last_tick + 1
        )
        due_timers = self._timers.filter(first_tick <= last_tick)
        unexpired_count, missed_count = due_timers.agg(
            F.sum(last_tick + 1 - first_unexpired), F.sum(first_unexpired - first_tick)
        ).first()
        if unexpired_count:
            ticks = due_timers.filter(first_unexpired <= last_tick).withColumn(
                "tick_no", explode(sequence(first_unexpired, last_tick))
            )
            self._output.append(
                self._on_ticks(ticks.withColumn("tick_at", tick_time()), now), batch_id
            )
        if missed_count:
            log.warning("batch %s came too late for %s ticks", batch_id, missed_count)
            gaps = due_timers.select(
                "run_id",
                first_tick.alias("from_tick"),
                (first_unexpired - first_tick).alias("ticks"),
            )
            self._missed.append(gaps.filter("ticks > 0"), batch_id)

    def missed(self) -> DataFrame:
        """Return the ranges of missed ticks, each with its ``run_id``, start (``from_tick``) and length (``ticks``)."""
        return self._missed.read()

    def _advance(
        self, clock_df: DataFrame, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        """Store and return the time interval that the batch covers. The clock never moves backwards."""
        previous_df = self._clock.latest(before=batch_id).select(
            col("now").alias("before"), "now"
        )
        interval_df = clock_df.unionByName(previous_df, allowMissingColumns=True).agg(
            F.max("before").alias("before"), F.max("now").alias("now")
        )
        return tuple(self._clock.append(interval_df, batch_id).collect()[0])

    @abstractmethod
    def _oldest_fresh_tick(self, now: datetime) -> Column:
        """Return the tick number of a timer's oldest unexpired tick."""

    @abstractmethod
    def _on_ticks(self, due_ticks: DataFrame, now: datetime) -> DataFrame:
        """Build the output records for the ticks being processed."""


class Heartbeats(TimerJob):
    """Writes one record per timer tick to ``output/records``, skipping ticks at least one period plus ``GRACE`` late."""

    OUTPUT_SCHEMA = f"{_TICK_SCHEMA}, program string, severity string, message string, tags array<string>, json string"
    GRACE = timedelta(seconds=30)

    def _oldest_fresh_tick(self, now: datetime) -> Column:
        return count_ticks_until(time_literal(now - self.GRACE))

    def _on_ticks(self, due_ticks: DataFrame, now: datetime) -> DataFrame:
        return to_heartbeat_records(due_ticks)

    def read(self) -> DataFrame:
        return self._output.read()


class Monitor(TimerJob):
    """Calls ``probe`` on the ticks of every timer and stores the raw results in ``output/records``.

    A probe can only report the current state, so each batch calls it once per timer, for the latest
    tick, and records the batch time as ``polled``.
    """

    OUTPUT_SCHEMA = f"{_TICK_SCHEMA}, polled timestamp_ntz, {RESULT_SCHEMA}"
    _CALL = ("run_id", "tick_no", "tick_at", "polled", "host")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        timers: DataFrame,
        probe: Probe,
        keep_batches: int | None = None,
    ):
        super().__init__(spark, output, timers, keep_batches)
        self._probe = probe

    def _oldest_fresh_tick(self, now: datetime) -> Column:
        return count_ticks_until(time_literal(now))

    def _on_ticks(self, due_ticks: DataFrame, now: datetime) -> DataFrame:
        calls = due_ticks.withColumns(
            {"host": coalesce("host_override", "host"), "polled": time_literal(now)}
        )
        return call_probe(calls.select(*self._CALL, "started"), self._probe)

    def read(self) -> DataFrame:
        """Return a log record for each successful probe call."""
        return to_records(self._output.read(), keep=self._CALL)

    def failures(self) -> DataFrame:
        return (
            self._output.read()
            .filter(col("error_text").isNotNull())
            .select(*self._CALL, "error_text")
        )
