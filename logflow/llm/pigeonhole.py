"""Connect all 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions, and assign them any thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold in at least one
partition (Qin et al., 2018). Each fingerprint can therefore use the thresholds that minimise its
candidate count, and skip a partition in which its value is very common. Grouping correlated bits
makes the partitions differ in selectivity, which is what makes this optimisation effective.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logflow.llm.arrays import run_offsets, rebatch_by_group
from logflow.llm.components import EDGE_SCHEMA, build_star_edges
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

BITS = 64
# Minimum bit partition width, so that there are enough buckets to distribute evenly across tasks.
_MIN_PART_BITS = 16
# Histograms are exact over pieces of at most this many bits, which bounds their size.
_PIECE_BITS = 11
# Hot buckets are hashed into this many slots, which bounds the broadcast size.
_SLOTS = 1 << 16
_ENTRY_SCHEMA = "bucket bigint, is_member boolean, is_probe boolean, node bigint, fingerprint bigint"
_BATCH_ENTRIES = 1 << 17


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits and the distribution of their values in the corpus."""

    pieces: list[np.ndarray]
    """Bit positions in each piece."""
    shares: list[np.ndarray]
    """Per piece, indexed by distance and value: the fraction of the corpus at exactly that distance from that value."""

    @property
    def bits(self) -> np.ndarray:
        return np.concatenate(self.pieces)

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate probes plus candidates per threshold (from -1) and fingerprint, assuming independent pieces."""
        distance_pmf, *other_pmfs = (
            frequencies[:, _extract_bits(fingerprints, bits)]
            for bits, frequencies in zip(self.pieces, self.shares)
        )
        for other_pmf in other_pmfs:
            distance_pmf = np.array(
                [
                    sum(
                        distance_pmf[d] * other_pmf[total - d] for d in range(total + 1)
                    )
                    for total in range(len(distance_pmf))
                ]
            )
        probe_counts = np.array(
            [
                [math.comb(len(self.bits), distance)]
                for distance in range(len(distance_pmf))
            ]
        )
        return np.cumulative_sum(
            corpus_size * distance_pmf + probe_counts, axis=0, include_initial=True
        )


def find_hamming_edges(
    points: DataFrame, max_distance: int, tile_rows: int = 512
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    ``points`` must be a materialized table of distinct ``fingerprint`` values, each with a unique ``node``.
    Buckets of any size are verified in tiles of about ``tile_rows`` members by ``tile_rows`` probes.
    """
    size = points.count()
    num_partitions = choose_num_bit_partitions(size, max_distance, tile_rows)
    partitions = _build_bit_partitions(
        points,
        group_correlated_bits(_compute_bit_correlations(points, size), num_partitions),
        max_distance,
        size,
    )
    entries = points.mapInArrow(
        lambda batches: _emit_members_and_probes(batches, partitions, size),
        _ENTRY_SCHEMA,
    )
    return _assign_tiles(entries, tile_rows).mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), EDGE_SCHEMA
    )


def choose_num_bit_partitions(size: int, max_distance: int, tile_rows: int) -> int:
    """Return the largest bit partition count at which the average bucket fits in a tile, given ``size`` fingerprints.

    Fewer partitions need higher thresholds, and every probe is a shuffled row, which costs far more than a
    comparison. Partitions are therefore widened only as needed to bound the comparisons per probe.
    """
    width = max(_MIN_PART_BITS, (size // tile_rows).bit_length())
    return min(max_distance + 1, max(2, BITS // width))


def group_correlated_bits(correlations: np.ndarray, count: int) -> list[np.ndarray]:
    """Split the bits into ``count`` evenly sized groups, greedily adding the most correlated unassigned bit."""
    abs_correlations = np.abs(correlations)
    unassigned = list(range(len(correlations)))
    groups = []
    for group_slots in np.array_split(unassigned, count):
        group = []
        for _ in group_slots:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the thresholds, per partition and fingerprint, that minimise :meth:`BitPartition.costs` at full recall.

    A threshold t uses t + 1 units, and exactly ``distance + 1`` units must be allocated. The dynamic
    programming table holds the minimum cost of allocating each number of units to the partitions so far.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(len(cost))
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(min_costs.shape[1], len(min_costs) - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(len(remaining))])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _compute_bit_correlations(points: DataFrame, size: int) -> np.ndarray:
    """Compute the pairwise bit correlation matrix over all fingerprints."""

    def count_cooccurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(counts.size), "together": counts.ravel()}
        )

    partial_counts = points.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell bigint, together double"
    )
    joint_probs = np.zeros((BITS, BITS))
    for cell, count in partial_counts.groupBy("cell").sum("together").collect():
        joint_probs.flat[cell] = count / max(size, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return covariance / np.outer(std_devs, std_devs)


def _build_bit_partitions(
    points: DataFrame, bit_groups: list[np.ndarray], max_distance: int, size: int
) -> list[BitPartition]:
    """Build a partition for each bit group from per-piece value histograms over all fingerprints."""

    def build_mask(bits: np.ndarray) -> int:
        return int(np.bitwise_or.reduce(np.int64(1) << bits))

    pieces_by_group = [
        np.array_split(group, math.ceil(len(group) / _PIECE_BITS))
        for group in bit_groups
    ]
    masks = array(
        *(
            lit(build_mask(bits)).cast("bigint")
            for pieces in pieces_by_group
            for bits in pieces
        )
    )
    masked = points.withColumn("mask", explode(masks)).selectExpr(
        "mask", "fingerprint & mask AS value"
    )
    mask, value, count = (
        np.array(masked.groupBy("mask", "value").count().collect(), np.int64)
        .reshape(-1, 3)
        .T
    )

    def compute_distance_frequencies(bits: np.ndarray) -> np.ndarray:
        in_piece = mask == build_mask(bits)
        all_values = np.arange(1 << len(bits))
        histogram = np.bincount(
            _extract_bits(value[in_piece], bits), count[in_piece], len(all_values)
        ) / max(size, 1)
        masks_by_distance = (
            _bit_flip_masks(len(bits), distance) for distance in range(max_distance + 1)
        )
        return np.array(
            [
                histogram[all_values[:, None] ^ flip_masks].sum(axis=1)
                for flip_masks in masks_by_distance
            ]
        )

    return [
        BitPartition(pieces, [compute_distance_frequencies(bits) for bits in pieces])
        for pieces in pieces_by_group
    ]


def _emit_members_and_probes(
    batches: Iterable[pa.RecordBatch], partitions: list[BitPartition], size: int
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and bit partition, emit a member entry and a probe for each bucket within the threshold.

    In the fingerprint's own bucket, a single entry serves as both member and probe.
    """
    for batch in batches:
        nodes, fingerprints = batch["node"].to_numpy(), batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(
            [partition.costs(fingerprints, size) for partition in partitions]
        )
        for partition_index, (partition, threshold) in enumerate(
            zip(partitions, thresholds)
        ):
            values = _extract_bits(fingerprints, partition.bits)
            probe_radii = threshold.clip(0, len(partition.bits))
            for distance in range(probe_radii.max() + 1):
                rows = np.flatnonzero(probe_radii >= distance)
                flip_masks = _bit_flip_masks(len(partition.bits), distance)
                for chunk in np.array_split(
                    rows, math.ceil(len(rows) * len(flip_masks) / _BATCH_ENTRIES)
                ):
                    source_rows = np.repeat(chunk, len(flip_masks))
                    columns = {
                        "bucket": (values[chunk, None] ^ flip_masks).ravel()
                        * len(partitions)
                        + partition_index,
                        "is_member": np.full(len(source_rows), distance == 0),
                        "is_probe": threshold[source_rows] >= 0,
                        "node": nodes[source_rows],
                        "fingerprint": fingerprints[source_rows],
                    }
                    yield pa.record_batch(columns)


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign a ``tile`` to each combination of a probe block and a member block within a bucket.

    Most buckets fit in a single tile, and their entries are shuffled once. Only entries that share a
    hash slot with a hot bucket are first joined to the bucket sizes.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        ceil(count_if("is_probe") / tile_rows).alias("across"),
        ceil(count_if("is_member") / tile_rows).alias("down"),
    )
    hot_buckets = materialize(bucket_sizes.filter("across > 1 OR down > 1"))

    slot = pmod(xxhash64("bucket"), _SLOTS)
    hot_slots = broadcast(hot_buckets.select(slot.alias("marked")).distinct())
    hot_slot_entries, other_entries = (
        entries.join(hot_slots, slot == col("marked"), how) for how in ("semi", "anti")
    )
    entries_with_sizes = salted_join(
        hot_slot_entries, hot_buckets, "bucket", "node", how="left", counted_in="size"
    )
    tiled = _replicate_to_tiles(
        entries_with_sizes.fillna(1, ["across", "down"])
    ).select(*entries.columns, "tile")
    tiled = tiled.unionByName(other_entries.withColumn("tile", lit(0)))
    return tiled.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each probe to a column and each member to a row of its bucket's ``across`` by ``down`` tile grid."""
    is_member, is_probe, num_cols, num_rows, tile = map(
        col, ("is_member", "is_probe", "across", "down", "tile")
    )
    grid_col = pmod(xxhash64("node"), num_cols)
    grid_row = pmod(xxhash64("node"), num_rows)
    probe_tiles = when(
        is_probe, sequence(grid_col * num_rows, (grid_col + 1) * num_rows - 1)
    ).otherwise(array())
    member_tiles = when(
        is_member, sequence(grid_row, num_cols * num_rows - 1, num_rows)
    ).otherwise(array())
    roles = {
        "is_member": is_member & (tile % num_rows == grid_row),
        "is_probe": is_probe & (floor(tile / num_rows) == grid_col),
    }
    return (
        entries.filter((num_cols > 0) & (num_rows > 0))
        .withColumn("tile", explode(array_union(probe_tiles, member_tiles)))
        .withColumns(roles)
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["bucket", "tile"], _BATCH_ENTRIES):
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        tile_offsets = run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
        member_rows = np.flatnonzero(batch["is_member"].to_numpy(zero_copy_only=False))
        probe_rows = np.flatnonzero(batch["is_probe"].to_numpy(zero_copy_only=False))
        member_fingerprints = fingerprints[member_rows, None]
        probe_fingerprints = fingerprints[probe_rows]
        tiles = zip(
            pairwise(member_rows.searchsorted(tile_offsets).tolist()),
            pairwise(probe_rows.searchsorted(tile_offsets).tolist()),
        )
        edges = [(nodes[:0], nodes[:0])]
        for (member_start, member_end), (probe_start, probe_end) in compress(
            tiles, np.diff(tile_offsets) > 1
        ):
            distances = np.bitwise_count(
                member_fingerprints[member_start:member_end]
                ^ probe_fingerprints[probe_start:probe_end]
            )
            matched_members, matched_probes = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(matched_members):
                edges.append(
                    build_star_edges(
                        nodes[member_rows[member_start + matched_members]],
                        nodes[probe_rows[probe_start + matched_probes]],
                    )
                )
        yield pa.record_batch(
            list(build_star_edges(*map(np.concatenate, zip(*edges)))),
            names=["node", "root"],
        )


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bit positions from each fingerprint and pack them into the low bits."""
    return np.bitwise_or.reduce(
        (fingerprints[:, None] >> bits & 1) << np.arange(len(bits)), axis=1
    )


def _bit_flip_masks(width: int, count: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``count`` bits set."""
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), count)
    ]
    return np.array(masks, np.uint64).view(np.int64)
