"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logflow.errors import ConfigError
from logflow.sinks.files import output_folder


class StreamJob(ABC):
    """A streaming job that keeps its output, state and checkpoint under one folder.

    Restarting a job on the same folder resumes from its checkpoint, without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = output_folder(spark, output)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running with trigger interval ``every`` (e.g. ``"10 seconds"``)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = self.folder / "_checkpoint"
        if not checkpoint.exists() and self.folder.names():
            # Batch IDs would restart from zero, so new input would be mistaken for batches already stored.
            raise ConfigError(
                f"{self.folder.path} holds data but no checkpoint; use a new folder"
            )
        return (
            self._writer(stream)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its stored output."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""
