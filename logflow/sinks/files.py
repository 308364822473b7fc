"""File sinks for batch jobs. Each output is written atomically and overwritten on rerun."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logflow.errors import require_non_empty
from logflow.functions.text import remove_suffix
from logflow.session import setting
from logflow.storage.folders import Folder


def output_folder(spark: SparkSession, output_path: str) -> Folder:
    """Return a job's root output folder. Every job requires a non-empty output path."""
    require_non_empty(output=output_path)
    return Folder(spark, output_path)


def concurrent_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write ``num_partitions`` output partitions concurrently, avoiding a sort."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", num_partitions + 1
    )


def write_table(
    df: DataFrame, target: Folder, *, by: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet partitioned by the ``by`` columns and return a DataFrame that reads it back.

    If ``order`` is set, each partition's rows are in that order when its files are read in file name
    order. The sort uses range partitioning, so multiple tasks can write a large output partition.
    """
    target.replace(_sort_for_write(df, by, order).write.partitionBy(*by).parquet)
    return (
        df.sparkSession.read.schema(df.schema).parquet(target.path).select(df.columns)
    )


def write_lines(
    df: DataFrame,
    line_col: Column | str,
    target: Folder,
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = ()
) -> None:
    """Write ``line_col`` to text files, one line per row. See :func:`write_table` for ``by`` and ``order``."""
    target.replace(
        _sort_for_write(df, by, order).select(*by, line_col).write.partitionBy(*by).text
    )


def write_document(
    df: DataFrame, text_col: str, target: Folder, file_name: str
) -> None:
    """Write ``text_col`` of a single-row DataFrame to ``target/file_name``, adding a trailing newline if missing."""

    def write_single_file(path: str) -> None:
        df.select(remove_suffix(col(text_col), "\n")).coalesce(1).write.text(path)
        staging_dir = Folder(df.sparkSession, path)
        (staging_dir / staging_dir.names()[0]).move_to(staging_dir / file_name)

    target.replace(write_single_file)


def _sort_for_write(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.orderBy(*by, *order) if order else df
