"""Tests for fault-tolerant, idempotent writes and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from logflow import ConfigError
from logflow.sinks.files import write_table
from logflow.sources.tables import MAX_SETTINGS_ROWS, collect_settings
from logflow.storage.batch_log import BatchLog
from logflow.storage.folders import Folder
from logflow.storage.keyed_table import KeyedTable
from logflow.storage.workspace import materialize, shared_root, temporary_tables
from tests.support import read_parquet_rows, values


def inject_failure(df):
    return df.filter(when(col("id") == 1, raise_error("stopped")).otherwise(True))


def ids(df):
    return values(df, "id", "id")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        scoped_paths = [
            Path(path.removeprefix("file:"))
            for path in materialize(spark.range(3)).inputFiles()
        ]
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.parent.exists() for path in scoped_paths)
    assert ids(outer_df) == [0, 1, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_collect_settings_rejects_table_over_row_limit(spark):
    with pytest.raises(ConfigError, match="rules"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1), "rules")


def test_overwrite_preserves_output_on_failure_and_backs_it_up_on_success(
    spark, output
):
    target = Folder(spark, output) / "table"
    write_table(spark.range(2), target)
    with pytest.raises(Exception, match="stopped"):
        write_table(inject_failure(spark.range(5)), target)
    assert read_parquet_rows(target.path) == [{"id": 0}, {"id": 1}]

    assert ids(write_table(spark.range(7, 8), target)) == [7]
    [backup] = Path(output, "_replaced").iterdir()
    assert read_parquet_rows(backup) == [{"id": 0}, {"id": 1}]


def test_batch_log_append_is_idempotent(spark, output):
    log = BatchLog(Folder(spark, output), "id bigint")
    assert ids(log.read()) == ids(log.latest(before=0)) == []
    with pytest.raises(Exception, match="stopped"):
        log.append(inject_failure(spark.range(3)), 2)
    for batch_id, first_id in ((2, 0), (2, 50), (10, 100)):
        log.append(spark.range(first_id, first_id + 2), batch_id)

    assert ids(log.read()) == [0, 1, 100, 101]
    assert ids(log.latest(before=3)) == ids(log.latest(before=10)) == [0, 1]
    assert ids(log.latest()) == [100, 101]


def test_retention_expires_only_data_written_by_current_run(spark, output):
    target = Folder(spark, output) / "table"
    spark.range(1).write.parquet(target.path)
    for i in range(1, 7):
        if i == 2:
            Path(target.path, "notes.txt").write_text("added by someone else")
        write_table(spark.range(i, i + 1), target)
    backups = Path(output, "_replaced").iterdir()
    assert sorted(
        row["id"] for backup in backups for row in read_parquet_rows(backup)
    ) == [0, 1, 3, 4, 5]

    BatchLog(target / "log", "id bigint").append(spark.range(1), 0)
    log = BatchLog(target / "log", "id bigint", keep=2)
    for i in range(5):
        log.append(spark.range(i, i + 1), i)
    assert ids(log.read()) == [0, 3, 4]


def create_sum_table(spark, output):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return KeyedTable(
        Folder(spark, output),
        "id bigint, n bigint",
        ["id"],
        sum_by_id,
        loads_per_snapshot=2,
    )


def test_upserts_are_idempotent_across_failures_and_snapshots(spark, output):
    def reopen_table():
        return create_sum_table(spark, output)

    def create_load_df(size):
        return spark.range(size).withColumn("n", lit(1))

    with pytest.raises(Exception, match="stopped"):
        reopen_table().upsert(inject_failure(create_load_df(3)), "a/b-3")
    for size in (3, 1, 3, 2, 5, 4, 1):
        reopen_table().upsert(create_load_df(size), f"a/b-{size}")

    assert values(reopen_table().read(), "n", "id") == [5, 4, 3, 2, 1]
    assert any("snapshots" in path for path in reopen_table().read().inputFiles())
    reopen_table().upsert(create_load_df(1), "last")
    for _ in range(2):
        snapshot_df = reopen_table().snapshot()
        assert values(snapshot_df, "n", "id") == [6, 4, 3, 2, 1]
        assert all("snapshots/0000000005" in path for path in snapshot_df.inputFiles())

    reopen_table().upsert(create_load_df(1), "after the snapshot")
    reopen_table().snapshot()
    reopen_table().upsert(create_load_df(3), "a/b-3")
    assert len(Folder(spark, f"{output}/loads").names()) == 1
    assert values(reopen_table().read(), "n", "id") == [7, 4, 3, 2, 1]


def test_large_table_compacts_one_bucket_at_a_time_after_size_threshold(spark, output):
    table = KeyedTable(
        Folder(spark, output),
        "id bigint",
        ["id"],
        lambda df: df.distinct(),
        loads_per_snapshot=2,
    )
    for load_id, size in enumerate([50_000, 1, 1, 1]):
        table.upsert(spark.range(size), load_id)
    assert not Path(output, "snapshots").exists()
    table.upsert(spark.range(30_000, 60_000), "large")
    [compacted_bucket] = Path(output).glob("snapshots/*/bucket=*")
    assert len(read_parquet_rows(compacted_bucket)) < 10_000
    assert table.read().count() == 60_000


def test_read_shuffles_only_keys_in_pending_loads(spark, output, work_of):
    table = create_sum_table(spark, output)
    table.upsert(
        spark.range(100_000).selectExpr("nullif(id, 0) AS id", "1L AS n"), "large"
    )
    table.snapshot()
    table.upsert(spark.range(3).selectExpr("nullif(id, 0) AS id", "1L AS n"), "small")
    assert sum(work_of(table.read).shuffled_bytes) < 2000
    assert dict(table.read().groupBy("n").count().collect()) == {1: 99_997, 2: 3}


def test_upsert_sorts_load_in_small_input_splits(
    spark, output, tmp_path, work_of, monkeypatch
):
    monkeypatch.setattr(
        "logflow.storage.keyed_table.SPLIT_BYTES", 200_000, raising=False
    )
    df = spark.range(20_000).selectExpr("-id AS id", "sha2(string(id), 256) AS text")
    pq.write_table(df.toArrow(), tmp_path / "load", row_group_size=1000)
    table = KeyedTable(
        Folder(spark, output),
        "id bigint, text string",
        ["id"],
        lambda df: df.distinct(),
    )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    rows_per_task = work_of(
        lambda: table.upsert(spark.read.parquet(str(tmp_path / "load")), 1, unique=True)
    ).sorted_rows
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) <= 4000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
    keys_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in Path(output).glob("loads/*/bucket=*/part-*")
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)
