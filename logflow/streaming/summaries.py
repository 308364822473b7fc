"""Streaming jobs that maintain incremental summaries. Input may arrive out of order; late data is always accepted."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from logflow.operators.delivery import (
    STATUS_PART_SCHEMA,
    get_current_status,
    merge_status_parts,
    partial_status_aggregates,
)
from logflow.operators.feed import (
    BACKLOG_SIZE,
    Feed,
    render_atom_feed,
    extend_backlog,
    with_entry_texts,
)
from logflow.patterns.coverage import hourly_coverage
from logflow.patterns.parser import Parser
from logflow.sinks.files import write_document
from logflow.sources.probes import latest_values, reported_values
from logflow.sources.sockets import TOTALS_SCHEMA, socket_totals
from logflow.sources.tables import SCHEMAS
from logflow.storage.batch_log import BatchLog
from logflow.storage.keyed_table import KeyedTable
from logflow.streaming.job import StreamJob

log = logging.getLogger(__name__)


class _UpsertJob(StreamJob):
    """Base class for jobs that upsert every batch into ``table``."""

    table: KeyedTable

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyCoverage(_UpsertJob):
    """Maintains message counts per hour and matched rule in ``output/counts``."""

    def __init__(self, spark: SparkSession, output: str, parser: Parser):
        super().__init__(spark, output)
        self._parser = parser
        key_columns = ["hour_start", "rule_id"]
        self.table = KeyedTable(
            self.folder / "counts",
            "hour_start timestamp_ntz, rule_id bigint, messages bigint",
            key_columns,
            lambda counts: counts.groupBy(*key_columns).agg(
                F.sum("messages").alias("messages")
            ),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("recvd", "message").writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            hourly_coverage(batch_df, self._parser), batch_id, unique=True
        )


class ProbeGauges(_UpsertJob):
    """Maintains the latest value of each metric per monitor in ``output/gauges``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "monitor_id bigint, name string, value string, poll_id bigint, polled timestamp_ntz"
        self.table = KeyedTable(
            self.folder / "gauges", schema, ["monitor_id", "name"], latest_values
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return reported_values(stream).writeStream.foreachBatch(self.process)


class DeliveryStatus(_UpsertJob):
    """Maintains the current delivery status per message and destination in ``output/status``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_columns = ["msg_id", "dest_id", "word"]
        self.table = KeyedTable(
            self.folder / "status", STATUS_PART_SCHEMA, key_columns, merge_status_parts
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return partial_status_aggregates(stream).writeStream.foreachBatch(self.process)

    def read(self) -> DataFrame:
        return get_current_status(self.table.read())


class FeedBacklog(StreamJob):
    """Publishes the latest messages to ``output/backlog`` after each batch, and as an Atom feed if ``feed`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: int = BACKLOG_SIZE,
        feed: Feed | None = None,
    ):
        super().__init__(spark, output)
        self._size, self._feed = size, feed
        self._backlogs = BatchLog(
            self.folder / "backlog",
            f"entry_id bigint, {SCHEMAS['log_messages']}",
            keep=3,
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._feed:
            # Fail fast on stateful templates, which cannot be evaluated from the backlog alone.
            with_entry_texts(stream, self._feed)
        return stream.writeStream.foreachBatch(self.process)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        updated_backlog = extend_backlog(
            self._backlogs.latest(before=batch_id), messages, self._size
        )
        entries = self._backlogs.append(updated_backlog, batch_id)
        if self._feed:
            document = render_atom_feed(
                with_entry_texts(entries, self._feed), self._feed
            )
            write_document(document, "feed", self.folder / "feed", "feed.xml")

    def read(self) -> DataFrame:
        return self._backlogs.latest()


class SocketIntake(StreamJob):
    """Records each batch's ingestion totals per socket in ``output/intake``.

    On a rate-limited stream (see ``read_stream_with_schema``), this shows how a backlog is drained.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._intake = BatchLog(
            self.folder / "intake", f"batch_id bigint, {TOTALS_SCHEMA}"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, frames: DataFrame, batch_id: int) -> None:
        if self._intake.has(batch_id):
            return
        observation = Observation()
        totals = socket_totals(frames).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        observed_df = totals.observe(
            observation, F.sum("frames").alias("frames"), F.sum("bytes").alias("bytes")
        )
        self._intake.append(observed_df, batch_id)
        log.info("batch %s took in %s", batch_id, observation.get)

    def read(self, by: str = "socket") -> DataFrame:
        """Return the totals grouped by ``socket`` or ``batch_id``."""
        sums = (F.sum(name).alias(name) for name in ("frames", "line_count", "bytes"))
        return (
            self._intake.read()
            .groupBy(by)
            .agg(*sums, F.max("last_recvd").alias("last_recvd"))
        )
