"""Compact encoding for shuffling per-word entries without the overhead of one row per word.

An entry is a position in a document, with an optional key. All entries from one batch for one bucket
are packed into a single row, called a *packet*. Positions are delta-encoded as varints, taking about
two bytes each compared with roughly thirty for a row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logflow.llm.arrays import (
    counts_to_offsets,
    buffer_to_array,
    run_offsets,
    is_run_start,
)

PACKET_SCHEMA = (
    "bucket int, kind int, entries int, documents binary, steps binary, keys binary"
)


class Places(NamedTuple):
    """Parallel arrays of document ids and word positions."""

    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, indexer: np.ndarray) -> "Places":
        return Places(self.doc_ids[indexer], self.positions[indexer])

    def in_order(self) -> "Places":
        return self.take(np.lexsort((self.positions, self.doc_ids)))


def encode_packets(
    entries: Places, buckets: np.ndarray, keys: np.ndarray | None = None, kind: int = 0
) -> pa.RecordBatch:
    """Encode entries into one packet per bucket. Each document's entries must be contiguous and sorted by position."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, (doc_ids, positions) = buckets[order], entries.take(order)
    packet_offsets = run_offsets(buckets)

    # A document's first entry in a packet stores its absolute position and is flagged in the lowest bit.
    is_doc_start = is_run_start(buckets, doc_ids)
    position_deltas = (
        np.where(is_doc_start, positions, np.diff(positions, prepend=0)) << 1
        | is_doc_start
    )
    doc_starts = np.flatnonzero(is_doc_start)
    doc_deltas = np.where(
        is_run_start(buckets[doc_starts]),
        doc_ids[doc_starts],
        np.diff(doc_ids[doc_starts], prepend=0),
    )
    key_bytes, key_size = (
        (np.empty(0, np.uint8), 0)
        if keys is None
        else (keys[order].view(np.uint8), keys.itemsize)
    )
    columns = {
        "bucket": buckets[packet_offsets[:-1]].astype(np.int32),
        "kind": np.full(len(packet_offsets) - 1, kind, np.int32),
        "entries": np.diff(packet_offsets).astype(np.int32),
        "documents": _encode_varints(
            doc_deltas << 1 ^ doc_deltas >> 63,
            np.searchsorted(doc_starts, packet_offsets),
        ),
        "steps": _encode_varints(position_deltas, packet_offsets),
        "keys": buffer_to_array(key_bytes, packet_offsets * key_size, pa.binary()),
    }
    return pa.record_batch(columns)


def decode_positions(packets: pa.Table) -> Places:
    """Decode the document id and word position of every entry, in packet order."""
    position_deltas = _decode_varints(packets["steps"]).view(np.int64)
    zigzag_doc_deltas = _decode_varints(packets["documents"])
    doc_offsets = np.append(np.flatnonzero(position_deltas & 1), len(position_deltas))
    packet_offsets = np.searchsorted(
        doc_offsets, counts_to_offsets(packets["entries"].to_numpy())
    )
    doc_ids = _segmented_cumsum(
        (zigzag_doc_deltas >> 1 ^ -(zigzag_doc_deltas & 1)).view(np.int64),
        packet_offsets,
    )
    return Places(
        np.repeat(doc_ids, np.diff(doc_offsets)),
        _segmented_cumsum(position_deltas >> 1, doc_offsets),
    )


def decode_keys(packets: pa.Table, key_type: np.dtype) -> np.ndarray:
    """Decode the keys of all keyed entries, in the same order as :func:`decode_positions`."""
    return np.frombuffer(b"".join(packets["keys"].to_pylist()), key_type)


def decode_kinds(packets: pa.Table) -> np.ndarray:
    """Return the packet ``kind`` for each entry."""
    return np.repeat(
        packets["kind"].to_numpy().astype(np.int8), packets["entries"].to_numpy()
    )


def _segmented_cumsum(values: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at the start of each segment."""
    prefix_sums = counts_to_offsets(values)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[segment_offsets[:-1]], np.diff(segment_offsets)
    )


def _encode_varints(values: np.ndarray, segment_offsets: np.ndarray) -> pa.Array:
    """Encode each segment of values as LEB128 varints: seven data bits per byte, plus a high continuation bit."""
    values = values.view(np.uint64)
    byte_counts = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    byte_offsets = counts_to_offsets(byte_counts)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    write_offsets = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[write_offsets] = (
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        write_offsets = write_offsets[pending] + 1
    return buffer_to_array(encoded, byte_offsets[segment_offsets], pa.binary())


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    encoded = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    starts = np.append(0, np.flatnonzero(encoded < 128) + 1)[:-1]
    first_bytes = encoded[starts]
    values = (first_bytes & 127).astype(np.uint64)
    pending = np.flatnonzero(first_bytes > 127)
    byte_index = 1
    while len(pending):
        next_bytes = encoded[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.uint64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return values
