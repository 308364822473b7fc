"""Publish topic records to Kafka using Spark's ``spark-sql-kafka`` connector."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logflow.errors import require_non_empty
from logflow.sinks.slices import MAX_SLICE_RECORDS, iter_slices
from logflow.storage.workspace import temporary_tables

BROKERS_SETTING = "spark.logflow.brokers"
SYNC_SETTING = "spark.logflow.sync"
PROPERTY_PREFIX = "spark.logflow.property."


@dataclass(frozen=True)
class Producer:
    """A Kafka producer and its delivery settings.

    ``properties`` are passed to the Kafka producer unchanged, and ``topic_properties`` override them
    per topic. With ``sync``, each record must be acknowledged by all replicas, only one request is in
    flight at a time, and each partition receives its records in arrival order. Otherwise, tasks send
    in parallel with no ordering guarantee. A rejected record fails its task, which Spark then
    retries, so delivery is at least once.
    """

    brokers: str
    properties: Mapping[str, str] = field(default_factory=dict)
    topic_properties: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    sync: bool = False
    connector: str = "kafka"
    slice_records: int = MAX_SLICE_RECORDS

    def __post_init__(self):
        require_non_empty(brokers=self.brokers)

    @classmethod
    def of_scoped(
        cls, brokers: str, scoped_properties: Iterable[tuple[str, str]], sync: bool
    ) -> "Producer":
        """Create a producer from properties keyed as ``NAME`` (all topics) or ``TOPIC:NAME`` (one topic)."""
        properties_by_topic: dict[str, dict[str, str]] = {}
        for scoped_name, value in scoped_properties:
            topic, _, name = scoped_name.rpartition(":")
            properties_by_topic.setdefault(topic, {})[name] = value
        return cls(brokers, properties_by_topic.pop("", {}), properties_by_topic, sync)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Producer | None":
        """Create a producer from the session settings, or return ``None`` if no brokers are configured."""
        settings = spark.conf.getAll
        if not settings.get(BROKERS_SETTING):
            return None
        property_keys = [key for key in settings if key.startswith(PROPERTY_PREFIX)]
        properties = [
            (key.removeprefix(PROPERTY_PREFIX), settings[key]) for key in property_keys
        ]
        return cls.of_scoped(
            settings[BROKERS_SETTING],
            properties,
            settings.get(SYNC_SETTING, "true") == "true",
        )

    def options(self, topic: str | None = None) -> dict[str, str]:
        """Return the Kafka connector options for a topic."""
        sync_properties = (
            {"acks": "all", "max.in.flight.requests.per.connection": "1"}
            if self.sync
            else {}
        )
        merged = {
            **self.properties,
            **self.topic_properties.get(topic, {}),
            **sync_properties,
            "bootstrap.servers": self.brokers,
        }
        return {f"kafka.{name}": value for name, value in merged.items()}

    def send(self, records: DataFrame) -> None:
        """Send records with columns ``topic``, ``partition_no``, ``key``, ``value``, ``recvd`` and ``msg_id``."""
        with temporary_tables():
            for slice_df in (
                iter_slices(records, self.slice_records) if self.sync else [records]
            ):
                self._write(slice_df)

    def _write(self, records: DataFrame) -> None:
        """Run one write per topic with property overrides, plus one for all remaining topics."""
        kafka_df = records.select(
            "topic", col("partition_no").alias("partition"), "key", "value"
        )
        topic_filters = {
            topic: col("topic") == topic for topic in self.topic_properties
        }
        topic_filters[None] = ~col("topic").isin(list(self.topic_properties))
        for topic, condition in topic_filters.items():
            kafka_df.filter(condition).write.format(self.connector).options(
                **self.options(topic)
            ).mode("append").save()
