"""Publish topic records through a user-defined sender, such as a message queue client wrapper."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from logflow.scripting.api import describe_error
from logflow.scripting.shipping import register_modules_by_value

register_modules_by_value(__name__, describe_error.__module__)

MAX_IN_FLIGHT = 4096


class Record(NamedTuple):
    msg_id: int
    topic: str
    partition_no: int
    key: bytes
    value: str


class Channel(NamedTuple):
    """Context passed to a sender when it is opened for a topic partition."""

    topic: str
    partition_no: int
    acknowledged: int
    """Number of records already acknowledged for this partition."""
    properties: Mapping[str, str]
    topic_properties: Mapping[str, str]


Send = Callable[[Record], Future]


@dataclass(frozen=True)
class Sender:
    """A user-defined sender and its configuration.

    ``open(channel)`` is a context manager that yields a ``send(record)`` function. Each send returns a
    future that resolves to the acknowledgement, a receipt of ``receipt_type``. An exception from ``send``
    or its future fails only that record. With ``sync``, each send must complete before the partition's
    next record is sent. A retried task resends its records.
    """

    open: Callable[[Channel], AbstractContextManager[Send]]
    properties: Mapping[str, str] = field(default_factory=dict)
    topic_properties: Mapping[str, str] = field(default_factory=dict)
    sync: bool = False
    receipt_type: str = "string"

    @property
    def outcome_schema(self) -> str:
        return f"msg_id bigint, topic string, partition_no int, receipt {self.receipt_type}, error_text string"

    def send(self, records: DataFrame, ack_counts: Mapping[int, int]) -> DataFrame:
        """Send a slice from :func:`~logflow.sinks.slices.iter_slices` each time the returned outcomes are evaluated.

        All records must share one topic. ``ack_counts`` maps its partitions to their acknowledged record counts.
        """
        schema = to_arrow_schema(DataType.fromDDL(self.outcome_schema))

        def send_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                Record(*row)
                for batch in batches
                for row in zip(*batch.to_pydict().values())
            )
            for (topic, partition_no), partition_records in groupby(
                rows, lambda record: (record.topic, record.partition_no)
            ):
                channel = Channel(
                    topic,
                    partition_no,
                    ack_counts.get(partition_no, 0),
                    self.properties,
                    self.topic_properties,
                )
                with self.open(channel) as send:
                    for chunk in batched(partition_records, MAX_IN_FLIGHT):
                        # Sync mode consumes this generator lazily, so each send waits for the previous one.
                        futures = (_try_send(send, record) for record in chunk)
                        outcomes = map(
                            _outcome, chunk, futures if self.sync else list(futures)
                        )
                        yield pa.RecordBatch.from_pylist(list(outcomes), schema)

        return records.select(*Record._fields).mapInArrow(
            send_batches, self.outcome_schema
        )


def _try_send(send: Send, record: Record) -> Future:
    try:
        return send(record)
    except Exception as error:
        failed_future = Future()
        failed_future.set_exception(error)
        return failed_future


def _outcome(record: Record, answer: Future) -> dict:
    try:
        return {**record._asdict(), "receipt": answer.result()}
    except Exception as error:
        return {**record._asdict(), "error_text": describe_error(error)}
