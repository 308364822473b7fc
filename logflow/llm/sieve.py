"""Prefilter LSH buckets with compact sketches, so that vectors are fetched only for likely near-duplicates.

A sketch holds the signs of 128 random projections. Each bit differs between two vectors with probability
``angle / pi`` (Charikar, 2002). Each bucket is split into connected components of similar sketches, and
singletons are dropped. This allows coarse buckets, so few hash tables are needed.

To avoid skew and unbounded buckets, the most central members of an oversized bucket form a *cluster*, kept
together without pairwise comparison. One *leader* represents the other members (*followers*), with the centroid
as its sketch and the radius as its ``reach``, so any entry that matches a member also matches the leader.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from logflow.llm.arrays import run_offsets, mix64
from logflow.llm.components import build_star_edges

SKETCH_BITS = 128
ENTRY_SCHEMA = (
    "bucket bigint, table bigint, node bigint, high bigint, low bigint, reach bigint"
)

_SLOT_COLUMNS = ["bucket", "table", "node"]
# Value of the reach column for cluster members other than the leader.
_FOLLOWER_SENTINEL = -1
# Maximum number of bucket members outside the cluster: per batch of vectors, and in total.
_MAX_OUTLIERS_PER_BATCH = 16
_MAX_OUTLIERS_PER_BUCKET = 2048
# Target maximum number of false positives per vector in a bucket, before and after filtering.
_FALSE_POSITIVES_BEFORE_FILTER = 32
_FALSE_POSITIVES_AFTER_FILTER = 0.25


@dataclass(frozen=True)
class Sieve:
    """Candidate filter that treats sketches within Hamming distance ``max_bits`` as similar."""

    max_bits: int
    seed: int

    @classmethod
    def keeping(cls, min_cosine: float, recall: float, seed: int) -> "Sieve":
        """Create the strictest filter that retains a pair at exactly ``min_cosine`` with probability ``recall``."""
        return cls(
            int(np.searchsorted(_hamming_distance_cdf(min_cosine)[:-1], recall)), seed
        )

    def bearable_strangers(self, mean_cosine: float) -> float:
        """Return the false positive budget per bucket member, assuming unrelated vectors at ``mean_cosine``."""
        false_positive_rate = _hamming_distance_cdf(mean_cosine)[self.max_bits]
        return _FALSE_POSITIVES_AFTER_FILTER / max(
            false_positive_rate,
            _FALSE_POSITIVES_AFTER_FILTER / _FALSE_POSITIVES_BEFORE_FILTER,
        )

    def entries(
        self, nodes: np.ndarray, unit_vectors: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Build ``ENTRY_SCHEMA`` rows for :meth:`sift` from unit vectors and their ``buckets`` in each hash table."""
        shape = unit_vectors.shape[1], SKETCH_BITS
        signs = (
            unit_vectors
            @ np.random.default_rng([self.seed, *shape]).standard_normal(shape)
            > 0
        )
        rows, tables = np.unravel_index(
            np.argsort(buckets, axis=None, kind="stable"), buckets.shape
        )
        slots = pa.record_batch(
            [buckets[rows, tables], tables, nodes[rows]], names=_SLOT_COLUMNS
        )
        sketches = np.packbits(signs, axis=1).view(np.uint64)[rows].T
        return _cluster_bucket_entries(
            _build_entry_batch(slots, sketches, np.zeros(len(rows), np.int64)),
            _MAX_OUTLIERS_PER_BATCH,
        )

    def sift(self, entries: DataFrame) -> DataFrame:
        """Drop singletons and return each remaining ``table`` and ``node``, with its component key as ``bucket``."""
        partition_key = when(col("reach") == _FOLLOWER_SENTINEL, col("node")).otherwise(
            col("bucket")
        )
        sorted_entries = entries.repartition(partition_key).sortWithinPartitions(
            "bucket", "node"
        )
        return sorted_entries.mapInArrow(
            lambda batches: self.sift_sorted(batches),
            entries.select(_SLOT_COLUMNS).schema,
        )

    def sift_sorted(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run :meth:`sift` on one sorted partition. When a bucket spans batches, only non-followers are buffered."""
        pending = []
        for batch in batches:
            entries = _cluster_bucket_entries(
                pa.concat_batches([*pending, batch]), _MAX_OUTLIERS_PER_BUCKET
            )
            buckets = entries["bucket"].to_numpy()
            is_follower = entries["reach"].to_numpy() == _FOLLOWER_SENTINEL
            pending = [entries.filter(~is_follower & (buckets == buckets[-1]))]
            yield entries.filter(is_follower).select(_SLOT_COLUMNS)
            yield self._in_parts(
                entries.filter(~is_follower & (buckets != buckets[-1]))
            )
        yield from map(self._in_parts, pending)

    def _in_parts(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Split buckets into components. Those with a leader keep the followers' bucket key; others get new keys."""
        buckets, nodes, radii = (
            entries[name].to_numpy() for name in ("bucket", "node", "reach")
        )
        roots = self._first_connected(
            run_offsets(buckets), _extract_sketches(entries), radii
        )
        has_leader = np.bincount(roots, radii)[roots] > 0
        component_keys = mix64(
            buckets.view(np.uint64) + mix64(nodes[roots].view(np.uint64))
        ).view(np.int64)
        slots = pa.record_batch(
            [np.where(has_leader, buckets, component_keys), entries["table"], nodes],
            names=_SLOT_COLUMNS,
        )
        return slots.filter(has_leader | (np.bincount(roots)[roots] > 1))

    def _first_connected(
        self, bucket_offsets: np.ndarray, sketches: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the lowest row index in each row's component. Each pass compares rows ``step`` apart in all buckets."""
        bucket_sizes = np.diff(bucket_offsets)
        bucket_ends = np.repeat(bucket_offsets[1:], bucket_sizes)
        roots = np.arange(bucket_offsets[-1])
        rows = np.arange(bucket_offsets[-1])
        for step in range(1, bucket_sizes.max(initial=0)):
            rows = rows[rows + step < bucket_ends[rows]]
            distances = _hamming_distance(
                sketches.take(rows, axis=1), sketches.take(rows + step, axis=1)
            )
            matches = rows[
                distances <= self.max_bits + radii[rows] + radii[rows + step]
            ]
            if len(to_merge := matches[roots[matches] != roots[matches + step]]):
                old_roots, new_roots = build_star_edges(
                    roots[to_merge], roots[to_merge + step]
                )
                roots[old_roots] = new_roots
                roots = roots[roots]
        return roots


def _cluster_bucket_entries(
    entries: pa.RecordBatch, max_outliers: int
) -> pa.RecordBatch:
    """In each bucket of sorted entries, cluster all but the ``max_outliers`` entries farthest from the centroid."""
    sketches = _extract_sketches(entries)
    radii = entries["reach"].to_numpy().copy()
    non_followers = np.flatnonzero(radii != _FOLLOWER_SENTINEL)
    bucket_offsets = run_offsets(entries["bucket"].to_numpy()[non_followers])
    for bucket_index in np.flatnonzero(np.diff(bucket_offsets) > max_outliers + 1):
        rows = non_followers[
            bucket_offsets[bucket_index] : bucket_offsets[bucket_index + 1]
        ]
        bits = np.unpackbits(sketches[:, rows].T.copy().view(np.uint8), axis=1)
        centroid = np.packbits(bits.mean(axis=0) > 0.5).view(np.uint64)
        covering_radii = (
            _hamming_distance(sketches[:, rows], centroid[:, None]) + radii[rows]
        )
        cluster = np.argsort(covering_radii, kind="stable")[:-max_outliers]
        leader = rows[cluster[0]]
        followers = rows[cluster[1:]]
        sketches[:, leader], radii[leader], radii[followers] = (
            centroid,
            max(covering_radii[cluster[-1]], 1),
            _FOLLOWER_SENTINEL,
        )
    return _build_entry_batch(entries.select(_SLOT_COLUMNS), sketches, radii)


def _build_entry_batch(
    slots: pa.RecordBatch, sketches: np.ndarray, radii: np.ndarray
) -> pa.RecordBatch:
    columns = [*slots.columns, *sketches.view(np.int64), radii]
    return pa.record_batch(columns, names=[*_SLOT_COLUMNS, "high", "low", "reach"])


def _extract_sketches(entries: pa.RecordBatch) -> np.ndarray:
    return np.stack([entries["high"].to_numpy(), entries["low"].to_numpy()]).view(
        np.uint64
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint8)


def _hamming_distance_cdf(cosine: float) -> np.ndarray:
    """Return the CDF of the Hamming distance between the sketches of two vectors with this cosine similarity."""
    mismatch_prob = math.acos(min(cosine, 1)) / math.pi
    distances = range(SKETCH_BITS + 1)
    return np.cumsum(
        [
            math.comb(SKETCH_BITS, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (SKETCH_BITS - n)
            for n in distances
        ]
    )
