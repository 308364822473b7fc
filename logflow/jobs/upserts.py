"""Tables maintained by idempotent upserts. Loads may overlap, arrive late or be rerun."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logflow.operators.state import (
    FIELD_STATE_SCHEMA,
    explode_field_updates,
    latest_settings,
)
from logflow.sinks.files import output_folder
from logflow.sources.documents import MESSAGE_MEMBERS, to_typed_messages
from logflow.storage.keyed_table import KeyedTable
from logflow.storage.workspace import materialize, temporary_tables

_DOCUMENT_SCHEMA = "object_id string, stamp timestamp_ntz, " + ", ".join(
    f"{name} string" for name in MESSAGE_MEMBERS
)


class DocumentTable(KeyedTable):
    """Typed messages from dumps of a document collection, deduplicated by ``object_id``."""

    def __init__(self, spark: SparkSession, output: str):
        folder = output_folder(spark, output)
        key = ["object_id"]
        super().__init__(
            folder / "messages",
            _DOCUMENT_SCHEMA,
            key,
            lambda df: df.dropDuplicates(key),
        )
        self._unreadable = folder / "unreadable"

    def merge(self, dump: DataFrame, load_id: str) -> None:
        """Upsert a dump, quarantining the ids of unreadable documents in ``unreadable/load=<load_id>``."""
        if self.has(load_id):
            return
        is_readable = col("is_readable")
        quarantine_folder = self._unreadable / f"load={quote(load_id, safe='')}"
        with temporary_tables():
            documents = materialize(to_typed_messages(dump))
            quarantine_folder.write_once(
                documents.filter(~is_readable).select("object_id").write.parquet
            )
            self.upsert(
                documents.filter(is_readable).drop(is_readable), load_id, unique=True
            )


class FieldStateTable(KeyedTable):
    """The latest value of each field per host. An older message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            output_folder(spark, output) / "state",
            FIELD_STATE_SCHEMA,
            ["host", "name"],
            latest_settings,
        )

    def merge(self, messages: DataFrame, load_id: str) -> None:
        self.upsert(explode_field_updates(messages), load_id)
