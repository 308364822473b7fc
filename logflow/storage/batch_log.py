"""An append-only table with one folder per micro-batch."""

from pyspark.sql import DataFrame

from logflow.storage.folders import Folder, Retention, read_folders


def batch_folder_name(batch_id: int) -> str:
    """Return a partition folder name that sorts in batch order."""
    return f"batch={batch_id:010d}"


class BatchLog:
    """Storage for the output or cross-batch state of a ``foreachBatch`` job.

    Spark may replay a batch after a restart. Writes are idempotent per batch, so rows are
    neither lost nor duplicated. If ``keep`` is set, only the latest ``keep`` batches written by
    this instance are retained; batches from earlier runs are never deleted.
    """

    def __init__(self, folder: Folder, schema: str, keep: int | None = None):
        self.folder = folder
        self._schema = schema
        self._retention = Retention(keep)

    def has(self, batch_id: int) -> bool:
        return (self.folder / batch_folder_name(batch_id)).exists()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        target = self.folder / batch_folder_name(batch_id)
        if written_folder := target.write_once(df.write.parquet):
            self._retention.add(written_folder)
        return self._read([target])

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read([self.folder] if self.folder.exists() else [])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, considering only batch IDs below ``before`` if given."""
        if before is not None and self.has(before - 1):
            return self._read([self.folder / batch_folder_name(before - 1)])
        names = [
            name
            for name in self.folder.names()
            if before is None or name < batch_folder_name(before)
        ]
        return self._read([self.folder / name for name in names[-1:]])

    def _read(self, folders: list[Folder]) -> DataFrame:
        return read_folders(self.folder.spark, self._schema, folders)
