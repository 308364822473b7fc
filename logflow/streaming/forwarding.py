"""Stateless streaming jobs that process each message independently, so batch order does not matter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logflow.errors import require_non_empty
from logflow.functions.columns import LOSSLESS_JSON_OPTIONS
from logflow.functions.full_templates import FullTemplate
from logflow.functions.templates import extract_macro_names, message_or_time_value
from logflow.operators.history import LIVE_FORMAT, HistoryFormat
from logflow.operators.routing import Destination, validate_destinations, route
from logflow.operators.topics import (
    RECORD_SCHEMA,
    Topic,
    build_keyed_records,
    build_topic_records,
)
from logflow.patterns.parser import Parser
from logflow.scripting.destination import ScriptDestination, outcome_metrics
from logflow.sinks.queue import Producer
from logflow.sources.tables import SCHEMAS
from logflow.storage.batch_log import BatchLog, batch_folder_name
from logflow.storage.folders import read_folders
from logflow.streaming.job import StreamJob


class JsonArchive(StreamJob):
    """Archives messages as JSON lines in ``output/<name>/lines``.

    The name identifies the job across restarts. ``columns`` may change between restarts; columns that
    were not archived are read back as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        columns: Sequence[str] = ("*",),
    ):
        require_non_empty(name=name)
        super().__init__(spark, output)
        self.folder /= name
        self._columns = columns

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines_folder = self.folder / "lines"
        return (
            stream.select(*self._columns)
            .writeStream.format("json")
            .options(path=lines_folder.path, **LOSSLESS_JSON_OPTIONS)
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS["log_messages"]).options(
            mode="FAILFAST", **LOSSLESS_JSON_OPTIONS
        )
        return reader.json((self.folder / "lines").path).select(*self._columns)


class LiveHistory(StreamJob):
    """Appends one visualiser line per message to ``output/lines``, indexed by message ID in ``output/index``."""

    def __init__(
        self, spark: SparkSession, output: str, line_format: HistoryFormat = LIVE_FORMAT
    ):
        super().__init__(spark, output)
        self._line = line_format.line(message_or_time_value)
        self._index = BatchLog(self.folder / "index", "msg_id bigint, line string")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            "msg_id", self._line.alias("line")
        ).writeStream.foreachBatch(self.process)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        stored_df = self._index.append(lines, batch_id)
        (self.folder / "lines" / batch_folder_name(batch_id)).write_once(
            stored_df.select("line").write.text
        )

    def read(self) -> DataFrame:
        return self._index.read()


class ParseToTopic(StreamJob):
    """Parses messages and writes them as keyed topic records to ``output/records``.

    Templates can reference the fields captured by the matched rule.
    """

    SCHEMA = "msg_id bigint, rule_id bigint, topic string, key_text string, key binary, partition_no int, value string"

    def __init__(self, spark: SparkSession, output: str, parser: Parser, topic: Topic):
        super().__init__(spark, output)
        self._parser, self._topic = parser, topic

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        templates = (self._topic.key_template, self._topic.template)
        required_fields = (
            None
            if any(isinstance(template, FullTemplate) for template in templates)
            else extract_macro_names(*templates)
        )
        records = build_keyed_records(
            self._parser.parse(stream, only=required_fields),
            self._topic,
            keep=["msg_id", "rule_id"],
        )
        return records.writeStream.format("parquet").option(
            "path", (self.folder / "records").path
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(
            (self.folder / "records").path
        )


class TopicDelivery(StreamJob):
    """Sends a stream to the topic destinations and stores a copy of each acknowledged batch in ``output/sent``.

    Delivery is at-least-once: a batch that is interrupted while sending is resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        destinations: Sequence[Destination],
        producer: Producer,
    ):
        super().__init__(spark, output)
        self._topics, _ = validate_destinations(
            dest for dest in destinations if dest.driver == "topic"
        )
        self._producer = producer
        self._sent = BatchLog(self.folder / "sent", RECORD_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return build_topic_records(stream, self._topics).writeStream.foreachBatch(
            self.process
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        if not self._sent.has(batch_id):
            self._producer.send(records)
            self._sent.append(records, batch_id)

    def read(self) -> DataFrame:
        return self._sent.read()


class ScriptStream(StreamJob):
    """Sends messages to a user-defined destination and records each outcome once in ``output/outcomes``."""

    def __init__(
        self, spark: SparkSession, output: str, destination: ScriptDestination
    ):
        super().__init__(spark, output)
        self._destination = destination

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._destination.try_start()
        outcomes = self._destination.run(stream).observe("outcomes", *outcome_metrics())
        return outcomes.writeStream.format("parquet").option(
            "path", (self.folder / "outcomes").path
        )

    def read(self) -> DataFrame:
        schema = f"msg_id bigint, {self._destination.outcome_schema}"
        return self.spark.read.schema(schema).parquet((self.folder / "outcomes").path)


class FanOut(StreamJob):
    """Copies each message to ``output/outputs/dest_id=<id>`` for every destination subscribed to its source.

    Each batch is staged in one pass, partitioned by destination, and each partition is then committed
    by a rename. If the job stops partway, exactly the uncommitted partitions remain in staging.
    """

    def __init__(
        self, spark: SparkSession, output: str, destinations: Sequence[Destination]
    ):
        super().__init__(spark, output)
        self._destinations = destinations
        self._outputs = self.folder / "outputs"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        routed_df = route(stream, self._destinations).select(*stream.columns, "dest_id")
        return routed_df.writeStream.foreachBatch(self.process)

    def process(self, routed_df: DataFrame, batch_id: int) -> None:
        batch_name = batch_folder_name(batch_id)
        staging_folder = self.folder / "waiting" / batch_name
        staging_folder.write_once(routed_df.write.partitionBy("dest_id").parquet)
        for partition_name in staging_folder.names():
            (staging_folder / partition_name).move_to(
                self._outputs / partition_name / batch_name
            )

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['log_messages']}, dest_id bigint, batch bigint"
        if not self._outputs.exists():
            return read_folders(self.spark, schema, []).drop("batch")
        return self.spark.read.schema(schema).parquet(self._outputs.path).drop("batch")
