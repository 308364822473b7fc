"""Manage intermediate data in the cluster's shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from logflow.errors import ConfigError
from logflow.storage.folders import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LISTENER_TIMEOUT_MS = 2000

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local sessions fall back to a temporary directory that is deleted on process exit. Clusters
    must configure one, because nodes cannot access each other's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="logflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a Parquet table in shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Later reads benefit from column
    pruning and partition pruning on ``by``, and joins are planned from the table's actual size.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.partitionBy(*by).parquet(path)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(OwnFolder(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed steps.

    Spark only removes them once the JVM garbage-collects their plans, which can take half an hour.
    The plans remain referenced while their final events are queued on the listener bus.
    """
    with suppress(Py4JJavaError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(_LISTENER_TIMEOUT_MS)
    spark._jvm.System.gc()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in this context. Write all results first."""
    temp_folders: list[OwnFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.discard()
