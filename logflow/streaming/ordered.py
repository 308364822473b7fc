"""Stateful streaming jobs whose output for a record depends on the preceding records.

Results match the equivalent batch jobs as long as batches follow arrival order. Row order within a
batch does not matter.
"""

import json
import logging
from abc import abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from logflow.functions.text import null_to_empty
from logflow.operators.bulk import REQUEST_SCHEMA, BulkSettings, build_bulk_requests
from logflow.operators.failover import assign_failover_partitions
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    key_total,
    last_non_null,
    running_sum,
    with_running_aggregates,
)
from logflow.operators.topics import Topic, build_keyed_records
from logflow.scripting.sender import Sender
from logflow.scripting.shipping import register_modules_by_value
from logflow.sinks.slices import MAX_SLICE_RECORDS, iter_slices
from logflow.sources.sockets import CARRY_SCHEMA, LINE_SCHEMA, assemble_lines
from logflow.storage.batch_log import BatchLog, batch_folder_name
from logflow.storage.folders import Folder, read_folders
from logflow.storage.workspace import materialize, temporary_tables
from logflow.streaming.job import StreamJob

log = logging.getLogger(__name__)
register_modules_by_value(__name__)


class _KeyedScanJob(StreamJob):
    """Computes running aggregates per ``state_key``, starting from a *seed* row that carries state across batches.

    Seeds come from Spark's state store, which looks up only the keys in the current batch, each
    pre-aggregated to a few rows. Messages bypass the store, so a hot key can still be split across tasks.
    """

    OUTPUT_SCHEMA: str

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._output = BatchLog(self.folder / "records", self.OUTPUT_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        keyed_df = self._prepare(stream)
        seeded_df = keyed_df.unionByName(
            self._seeds(keyed_df), allowMissingColumns=True
        )
        return seeded_df.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, seeded_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            # Evaluating a batch commits its state, so materialize it exactly once, even when it is replayed.
            materialized_df = materialize(seeded_df)
            if not self._output.has(batch_id):
                self._output.append(
                    self._answer(materialized_df).where(col("msg_id").isNotNull()),
                    batch_id,
                )

    def read(self) -> DataFrame:
        return self._output.read()

    @abstractmethod
    def _prepare(self, messages: DataFrame) -> DataFrame:
        """Select the arrival order columns, ``state_key`` and any other columns the job needs."""

    @abstractmethod
    def _seeds(self, keyed_df: DataFrame) -> DataFrame:
        """Build one seed row per key in the batch (the stateful step). Seeds have a null arrival order and sort first."""

    @abstractmethod
    def _answer(self, seeded_df: DataFrame) -> DataFrame:
        """Compute the output columns."""


class KeyedState(_KeyedScanJob):
    """Tracks the last non-null ``value`` per ``key`` and emits it for each message with a non-null key."""

    OUTPUT_SCHEMA = "msg_id bigint, state_key string, state_value string"

    def __init__(self, spark: SparkSession, output: str, key: Column, value: Column):
        super().__init__(spark, output)
        self._key = key.cast("string")
        self._value = value.cast("string")

    def _prepare(self, messages: DataFrame) -> DataFrame:
        keyed_df = messages.select(
            *ARRIVAL_ORDER, self._key.alias("state_key"), self._value.alias("value")
        )
        return keyed_df.where(col("state_key").isNotNull())

    def _seeds(self, keyed_df: DataFrame) -> DataFrame:
        by_key = keyed_df.mapInArrow(_last_setter_per_key, keyed_df.schema).groupBy(
            "state_key"
        )
        state_schema = "value string"
        return by_key.applyInPandasWithState(
            _exchange_key_state,
            f"state_key string, {state_schema}",
            state_schema,
            "update",
            "NoTimeout",
        )

    def _answer(self, seeded_df: DataFrame) -> DataFrame:
        filled_df = with_running_aggregates(
            seeded_df, ["state_key"], held=last_non_null("value")
        )
        return filled_df.select(
            "msg_id", "state_key", null_to_empty("held").alias("state_value")
        )


def _last_setter_per_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by key, preferring the latest row with a non-null value."""
    for batch in batches:
        flagged_batch = batch.append_column("sets", pc.is_valid(batch["value"]))
        latest_first = batch.take(
            pc.sort_indices(
                flagged_batch,
                [(name, "descending") for name in ("sets", *ARRIVAL_ORDER)],
            )
        )
        yield latest_first.take(
            pc.index_in(pc.unique(batch["state_key"]), latest_first["state_key"])
        )


def _exchange_key_state(
    key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the key's previous state, if any, then update it with the batch's latest non-null value."""
    if state.exists:
        yield pd.DataFrame({"state_key": key, "value": state.get})
    rows = (
        row
        for pdf in parts
        for row in zip(*(pdf[name] for name in (*ARRIVAL_ORDER, "value")))
    )
    if latest := max((row for row in rows if isinstance(row[-1], str)), default=None):
        state.update(latest[-1:])


class KeyedCounter(_KeyedScanJob):
    """Keeps a running count per ``key``, starting at 1, and writes each message's text followed by its count."""

    OUTPUT_SCHEMA = "msg_id bigint, state_key string, counter bigint, line string"

    def __init__(self, spark: SparkSession, output: str, key: Column):
        super().__init__(spark, output)
        self._key = null_to_empty(key.cast("string"))

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*ARRIVAL_ORDER, "message", self._key.alias("state_key"))

    def _seeds(self, keyed_df: DataFrame) -> DataFrame:
        return keyed_df.groupBy("state_key").agg(count("*").alias("total"))

    def _answer(self, seeded_df: DataFrame) -> DataFrame:
        # The seed's total already includes this batch, so subtract the batch's messages to avoid double counting.
        is_message = col("total").isNull().cast("int")
        counted_df = with_running_aggregates(
            seeded_df,
            ["state_key"],
            too_high=running_sum(coalesce("total", is_message)),
            in_batch=key_total(is_message),
        )
        counter = col("too_high") - col("in_batch")
        line = concat_ws(" ", null_to_empty("message"), counter.cast("string"))
        return counted_df.select(
            "msg_id", "state_key", counter.alias("counter"), line.alias("line")
        )


class OrderedTopicSend(StreamJob):
    """Sends every message through a user-defined ``sender``, preserving arrival order within each partition.

    If ``outages`` shows a record's partition as down at its receive time, the record fails over to the
    next available partition. Each slice's outcomes are stored in ``output/outcomes`` before the next
    slice is sent, so only an incomplete slice is resent after a restart.
    """

    _COUNTS = "_acknowledged.json"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: Topic,
        sender: Sender,
        outages: DataFrame,
        slice_records: int = MAX_SLICE_RECORDS,
    ):
        super().__init__(spark, output)
        self._topic = topic
        self._sender = sender
        self._outages = outages
        self._slice_records = slice_records
        self._outcomes = self.folder / "outcomes"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            build_keyed_records(stream, self._topic, keep=ARRIVAL_ORDER)
            .drop("key_text")
            .writeStream.foreachBatch(self.process)
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        preferred_df = records.withColumnRenamed("partition_no", "wanted")
        routed_df = assign_failover_partitions(
            preferred_df, self._outages, self._topic.name, self._topic.width
        ).select(records.columns)
        with temporary_tables():
            for slice_index, slice_df in enumerate(
                iter_slices(routed_df, self._slice_records)
            ):
                (
                    self._outcomes / f"{batch_folder_name(batch_id)}-{slice_index:010d}"
                ).write_once(partial(self._send, slice_df))

    def _send(self, slice_df: DataFrame, path: str) -> None:
        """Send a slice and store its outcomes with the cumulative count of acknowledged records per partition."""
        ack_counts = Counter()
        for latest_slice in self._outcomes.names()[-1:]:
            ack_counts.update(
                dict(
                    json.loads(
                        (self._outcomes / latest_slice / self._COUNTS).read_text()
                    )
                )
            )
        self._sender.send(slice_df, ack_counts).write.parquet(path)

        staging_folder = Folder(self.spark, path)
        counts = (
            self._read([staging_folder])
            .groupBy("partition_no")
            .agg(count("*"), count("error_text"))
        )
        for partition_no, record_count, rejected_count in counts.collect():
            ack_counts[partition_no] += record_count - rejected_count
            if rejected_count:
                log.warning(
                    "partition %s of %s refused %s records",
                    partition_no,
                    self._topic.name,
                    rejected_count,
                )
        (staging_folder / self._COUNTS).write_text(json.dumps(list(ack_counts.items())))

    def read(self) -> DataFrame:
        """Return the acknowledged records, each with the sender's ``receipt``."""
        return self._all_outcomes().where(col("error_text").isNull()).drop("error_text")

    def refused(self) -> DataFrame:
        return self._all_outcomes().where(col("error_text").isNotNull()).drop("receipt")

    def _all_outcomes(self) -> DataFrame:
        return self._read([self._outcomes] if self._outcomes.exists() else [])

    def _read(self, folders: list[Folder]) -> DataFrame:
        return read_folders(self.spark, self._sender.outcome_schema, folders)


class BulkPacker(StreamJob):
    """Packs a stream into bulk requests in ``output/requests``.

    Each batch stores its partial request alongside the completed ones, as state for the next batch.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: BulkSettings = BulkSettings()
    ):
        super().__init__(spark, output)
        self._settings = settings
        self._requests = BatchLog(self.folder / "requests", REQUEST_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        # Skip empty batches so that the previous batch's counter is preserved.
        if not self._requests.has(batch_id) and not messages.isEmpty():
            previous_requests = self._requests.latest(before=batch_id)
            self._requests.append(
                build_bulk_requests(messages, self._settings, previous_requests),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the completed requests, without duplicates."""
        return self._requests.read().where("is_full")


class SocketIngest(StreamJob):
    """Reassembles socket frames into lines in ``output/messages``, buffering partial lines across batches."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._messages = BatchLog(self.folder / "messages", LINE_SCHEMA)
        self._carry = BatchLog(self.folder / "carry", CARRY_SCHEMA, keep=2)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, frames: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            assembly = assemble_lines(frames, self._carry.latest(before=batch_id))
            self._messages.append(assembly.lines, batch_id)
            self._carry.append(assembly.carry, batch_id)

    def read(self) -> DataFrame:
        return self._messages.read()
