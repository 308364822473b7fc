"""Merge-on-read upserts for plain Parquet: each key bucket has a snapshot plus subsequent incremental loads."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct

from logflow.session import limit_split_size
from logflow.storage.folders import Folder, read_folders

BUCKETS = 8
LOADS_PER_SNAPSHOT = 16
MAX_LOADS_PER_SNAPSHOT = 256
# Each write task sorts its entire input, and rows take many times their compressed size in memory.
SPLIT_BYTES = 32 * 2**20


class KeyedTable:
    """A persistent table with one row per ``key``. Supports only one writer at a time.

    ``merge`` reduces any rows with the table's schema to one per key, and must not depend on how
    they were grouped into loads. Upserts are idempotent per ``load_id``, so an interrupted load
    can safely be retried.

    Rows are bucketed and sorted by key. Each load writes only its own rows, then checks one bucket
    in round-robin order. Only that bucket is compacted, if it has ``loads_per_snapshot`` pending loads
    that total a quarter of its size. Reads merge only the keys found in pending loads.

    Superseded snapshots and loads are archived to ``history`` one compaction later. This keeps the
    folder listings of each load small and gives active readers time to finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        loads_per_snapshot: int = LOADS_PER_SNAPSHOT,
    ):
        self._loads = folder / "loads"
        self._snapshots = folder / "snapshots"
        self._history = folder / "history"
        self._read = partial(read_folders, folder.spark, schema)
        self._key, self._merge = key, merge
        self._loads_per_snapshot = loads_per_snapshot

    def has(self, load_id: str | int) -> bool:
        return self._load_folder(load_id).exists()

    def upsert(
        self, df: DataFrame, load_id: str | int, *, unique: bool = False
    ) -> DataFrame:
        """Merge a load into the table and return the rows stored for that load.

        Set ``unique`` to skip a shuffle when ``df`` is guaranteed to have no duplicate keys.
        """
        load_folder = self._load_folder(load_id)
        if not load_folder.exists():
            self._write(df if unique else self._merge(df), load_folder, range(BUCKETS))
            candidate_bucket = int(_parse_sequence(load_folder.name)) % BUCKETS
            if self._is_due(candidate_bucket):
                self._compact([candidate_bucket])
        return self._read([self._load_folder(load_id)])

    def snapshot(self) -> DataFrame:
        """Compact all existing loads into one folder under ``snapshots``, which any Parquet reader can use."""
        if self._live_parts(range(BUCKETS))[1]:
            self._compact(range(BUCKETS))
        return self.read()

    def read(self, buckets: Iterable[int] = range(BUCKETS)) -> DataFrame:
        """Read the current rows of the given buckets."""
        snapshots, loads = self._live_parts(buckets)
        snapshot_df = self._read(snapshots)
        updates_df = self._read(loads)
        if not loads:
            return snapshot_df
        if not snapshots:
            return (
                self._merge(updates_df)
                if len({load.parent for load in loads}) > 1
                else updates_df
            )

        def filter_snapshot(join_type: str) -> DataFrame:
            updated_keys = updates_df.select(struct(*self._key).alias("_key"))
            return snapshot_df.join(
                updated_keys, struct(*self._key) == col("_key"), join_type
            )

        return filter_snapshot("left_anti").unionByName(
            self._merge(filter_snapshot("left_semi").unionByName(updates_df))
        )

    def _write(self, df: DataFrame, target: Folder, buckets: Iterable[int]) -> None:
        bucketed_df = df.withColumn("bucket", pmod(F.hash(*self._key), BUCKETS))

        def write_buckets(path: str) -> None:
            with limit_split_size(df.sparkSession, SPLIT_BYTES):
                bucketed_df.sortWithinPartitions(
                    "bucket", *self._key
                ).write.partitionBy("bucket").parquet(path)
            for bucket in buckets:
                (Folder(target.spark, path) / f"bucket={bucket}").create()

        target.write_once(write_buckets)

    def _compact(self, buckets: Sequence[int]) -> None:
        """Compact ``buckets`` into a snapshot named ``<last load's sequence number>-<bucket, or "all">``."""
        self._move_superseded_to_history()
        snapshot_name = f"{_parse_sequence(self._loads.names()[-1])}-{'all' if len(buckets) > 1 else buckets[0]}"
        self._write(self.read(buckets), self._snapshots / snapshot_name, buckets)

    def _load_folder(self, load_id: str | int) -> Folder:
        """Return the load's existing folder, or a new path named ``<sequence number>-<load id>``."""
        label = quote(str(load_id), safe="")
        load_names = self._loads.names()
        for name in load_names:
            if _parse_label(name) == label:
                return self._loads / name
        if (archived_folder := self._history / f"load-{label}").exists():
            return archived_folder
        sequence = int(_parse_sequence(load_names[-1])) + 1 if load_names else 0
        return self._loads / f"{sequence:010d}-{label}"

    def _is_due(self, bucket: int) -> bool:
        snapshots, loads = self._live_parts([bucket])
        base, *loads = snapshots + loads
        if len(loads) < self._loads_per_snapshot:
            return False
        return (
            len(loads) >= MAX_LOADS_PER_SNAPSHOT
            or 4 * sum(load.size() for load in loads) >= base.size()
        )

    def _move_superseded_to_history(self) -> None:
        live_folders = {
            partition.parent
            for partitions in self._live_parts(range(BUCKETS))
            for partition in partitions
        }
        for name in self._snapshots.names():
            if self._snapshots / name not in live_folders:
                (self._snapshots / name).move_to(self._history / f"snapshot-{name}")
        for name in self._loads.names():
            if self._loads / name not in live_folders:
                (self._loads / name).move_to(
                    self._history / f"load-{_parse_label(name)}"
                )

    def _live_parts(self, buckets: Iterable[int]) -> tuple[list[Folder], list[Folder]]:
        """Return the buckets' partition folders in their latest snapshots and in subsequent loads."""
        snapshot_names = self._snapshots.names()
        load_names = self._loads.names()
        snapshots, loads = [], []
        for bucket in buckets:
            partition = f"bucket={bucket}"
            latest_snapshot = max(
                (
                    name
                    for name in snapshot_names
                    if _parse_label(name) in ("all", str(bucket))
                ),
                default="",
            )
            snapshots += (
                [self._snapshots / latest_snapshot / partition]
                if latest_snapshot
                else []
            )
            loads += [
                self._loads / name / partition
                for name in load_names
                if _parse_sequence(name) > _parse_sequence(latest_snapshot)
            ]
        return snapshots, loads


def _parse_sequence(name: str) -> str:
    return name.partition("-")[0]


def _parse_label(name: str) -> str:
    return name.partition("-")[2]
