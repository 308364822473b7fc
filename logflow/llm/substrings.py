"""Corpus-wide substring deduplication using fixed-block anchors.

A duplicate of ``window`` words always contains a full block of half that length, however its first
occurrence is aligned with its document's block boundaries. The algorithm has two stages:

1. *Index and probe.* The non-overlapping blocks of every document are the anchors. Block-length
   rolling windows at all remaining word positions probe them. Both are keyed by a short hash, since
   a false positive only adds a little work to the next stage.
2. *Extend.* Both sides of a hit are extended over the neighbouring words to the full windows around
   them. Windows are grouped by a hash of more than 96 bits, and all but the earliest in each group
   are duplicates. Overlapping duplicates are merged into maximal spans.

Hits are never expanded into pairs, so the cost is linear rather than quadratic in the number of
occurrences. Each batch resolves its own duplicates before the shuffle and emits one entry per key,
which avoids hot keys.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    lit,
    octet_length,
)

from logflow.errors import require_positive
from logflow.llm.arrays import (
    counts_to_offsets,
    buffer_to_array,
    hash_isin,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
    is_run_start,
    iter_text_slices,
)
from logflow.llm.packets import (
    PACKET_SCHEMA,
    Places,
    decode_keys,
    decode_kinds,
    encode_packets,
    decode_positions,
)
from logflow.llm.tables import (
    join_results,
    deduplicate_by_id,
    select_texts,
    with_struct_fields,
)
from logflow.llm.words import Words
from logflow.storage.workspace import materialize, release_shuffles

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

# Bytes of input text per bucket. Bounds task memory while avoiding tiny packets.
_BUCKET_TEXT_BYTES = 4 << 20
_BATCH_LIMITS = {"max_bytes": 4 << 20, "max_rows": 1 << 16}
_SETTLED, _ANCHOR, _PROBE, _WINDOW = range(4)
_WINDOW_KEY_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4")])

Batches = Iterable[pa.RecordBatch]


def remove_duplicate_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document. Words
    are split on ASCII whitespace and compared without normalization. Adds ``n_words`` (before removal),
    ``n_removed``, and ``removed``: the maximal spans as zero-based, end-exclusive word indices.

    Each span is removed with its trailing whitespace; the rest of the text is preserved. Null and empty
    texts are unchanged and have no words, and a document keeps its row even if all its words are removed.
    Null and duplicate ids are handled by :func:`~logflow.llm.tables.deduplicate_by_id`. Other columns
    pass through, unless they share a name with an output column.
    """
    require_positive(window=window)
    documents = deduplicate_by_id(documents)
    texts = select_texts(documents)
    with_spans = join_results(
        documents, texts.join(_find_duplicate_spans(texts, window), "doc_id", "left")
    )
    with_spans = with_spans.withColumn(
        "removed", coalesce("removed", array().cast(SPANS_TYPE))
    )
    cleaned = arrow_udf(_remove_spans, "text string, n_words bigint")("text", "removed")
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_struct_fields(with_spans, cleaned, ["text", "n_words"]).withColumn(
        "n_removed", n_removed
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    block_size = (window + 1) // 2
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // _BUCKET_TEXT_BYTES + 1

    def map_to_packets(df: DataFrame, emit: Callable[[Batches], Batches]) -> DataFrame:
        # A batch's output depends on which rows it contains. Sort so that a retried task gets the same batches.
        return df.sortWithinPartitions("doc_id").mapInArrow(emit, PACKET_SCHEMA)

    entries = map_to_packets(
        texts,
        lambda batches: _emit_anchors_and_probes(batches, block_size, num_buckets),
    )
    hits = materialize(_select_spans(entries, _is_hit, block_size, num_buckets))
    release_shuffles(texts.sparkSession)
    windows = map_to_packets(
        texts.join(hits, "doc_id"),
        lambda batches: _extend_hits(batches, block_size, window, num_buckets),
    )
    return _select_spans(windows, _is_duplicate, window, num_buckets).withColumnRenamed(
        "spans", "removed"
    )


def _select_spans(
    entries: DataFrame, predicate: Callable, length: int, num_buckets: int
) -> DataFrame:
    """Filter each bucket's entries by ``predicate`` and merge them into per-document ``spans``.

    Each entry covers ``length`` words. Entries already resolved within their batch are always selected.
    """

    def filter_and_rebucket(packets: pa.Table) -> pa.Table:
        places = decode_positions(packets)
        kinds = decode_kinds(packets)
        is_selected = kinds == _SETTLED
        unresolved = np.flatnonzero(~is_selected)
        is_selected[unresolved] = predicate(
            packets, places.take(unresolved), kinds[unresolved]
        )
        selected = places.take(is_selected).in_order()
        return pa.Table.from_batches(
            [encode_packets(selected, _bucket_by_doc_id(selected, num_buckets))]
        )

    def merge_spans(packets: pa.Table) -> pa.Table:
        doc_ids, starts = decode_positions(packets).in_order()
        span_offsets = run_offsets(
            doc_ids, np.cumsum(np.diff(starts, prepend=0) > length)
        )
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        spans = pa.StructArray.from_arrays(
            [starts[first], starts[last] + length], ["start", "end"]
        )
        doc_offsets = run_offsets(doc_ids[first])
        span_lists = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), spans)
        return pa.table(
            {"doc_id": doc_ids[first[doc_offsets[:-1]]], "spans": span_lists}
        )

    bucketed_by_doc = entries.groupBy("bucket").applyInArrow(
        filter_and_rebucket, PACKET_SCHEMA
    )
    return bucketed_by_doc.groupBy("bucket").applyInArrow(
        merge_spans, f"doc_id bigint, spans {SPANS_TYPE}"
    )


def _emit_anchors_and_probes(
    batches: Batches, block_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, **_BATCH_LIMITS):
        words = Words(batch["text"])
        counts = np.maximum(words.counts - block_size + 1, 0)
        places = Places(
            np.repeat(batch["doc_id"].to_numpy(), counts), concat_ranges(0, counts)
        )
        hashes = _rolling_hashes(
            words.hashes(), block_size, concat_ranges(words.bounds[:-1], counts)
        )

        # Treat hashes duplicated within the batch as hits, and emit a single anchor for each of them.
        kinds = np.where(
            places.positions % block_size == 0, np.int8(_ANCHOR), np.int8(_PROBE)
        )
        duplicates = np.flatnonzero(hash_isin(hashes, _find_duplicate_values(hashes)))
        kinds[duplicates] = _SETTLED
        kinds[duplicates[np.unique(hashes[duplicates], return_index=True)[1]]] = _ANCHOR
        yield _encode_resolved_packets(places.take(duplicates), num_buckets)
        for kind in (_ANCHOR, _PROBE):
            indices = np.flatnonzero(kinds == kind)
            high = (hashes[indices] >> 32).astype(np.uint32)
            low = hashes[indices].astype(np.uint32)
            yield encode_packets(places.take(indices), high % num_buckets, low, kind)


def _is_hit(packets: pa.Table, _: Places, kinds: np.ndarray) -> np.ndarray:
    """Return a mask of the probes that match an anchor and the anchors that match any other entry."""
    keys = decode_keys(packets, np.uint32)
    anchors = keys[kinds == _ANCHOR]
    return hash_isin(keys, anchors[hash_isin(anchors, _find_duplicate_values(keys))])


def _extend_hits(
    batches: Batches, block_size: int, window: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, **_BATCH_LIMITS):
        words = Words(batch["text"])
        row_indices, starts, ends = _flatten_spans(batch["spans"])
        # A window's first full block starts within its first block_size words.
        first_starts = np.maximum(starts - block_size + 1, 0)
        counts = np.maximum(
            np.minimum(ends - block_size, words.counts[row_indices] - window)
            + 1
            - first_starts,
            0,
        )
        places = Places(
            np.repeat(batch["doc_id"].to_numpy()[row_indices], counts),
            concat_ranges(first_starts, counts),
        )

        word_hashes = words.hashes()
        window_starts = concat_ranges(words.bounds[row_indices] + first_starts, counts)
        secondary_hashes = _rolling_hashes(mix64(word_hashes), window, window_starts)
        keys = np.empty(len(window_starts), _WINDOW_KEY_DTYPE)
        keys["high"], keys["low"] = _rolling_hashes(
            word_hashes, window, window_starts
        ), secondary_hashes.astype(np.uint32)

        is_duplicate = _has_earlier_occurrence(keys, places)
        yield _encode_resolved_packets(places.take(is_duplicate), num_buckets)
        unresolved = np.flatnonzero(~is_duplicate)
        yield encode_packets(
            places.take(unresolved),
            (secondary_hashes[unresolved] >> 32) % num_buckets,
            keys[unresolved],
            _WINDOW,
        )


def _is_duplicate(packets: pa.Table, places: Places, _: np.ndarray) -> np.ndarray:
    return _has_earlier_occurrence(decode_keys(packets, _WINDOW_KEY_DTYPE), places)


def _has_earlier_occurrence(keys: np.ndarray, places: Places) -> np.ndarray:
    """Return a mask of the entries whose key also occurs at an earlier (doc_id, position)."""
    high, low = keys["high"].copy(), keys["low"]
    candidates = np.flatnonzero(hash_isin(high, _find_duplicate_values(high)))
    order = candidates[
        np.lexsort(
            (
                places.positions[candidates],
                places.doc_ids[candidates],
                low[candidates],
                high[candidates],
            )
        )
    ]
    has_earlier = np.zeros(len(keys), bool)
    has_earlier[order] = ~is_run_start(high[order], low[order])
    return has_earlier


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], spans[rows])
            for rows in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    row_indices, starts, ends = _flatten_spans(spans)
    text_ends = words.text_bounds[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    first_words = words.bounds[row_indices]
    byte_starts = word_starts[first_words + starts]
    byte_lengths = (
        np.minimum(word_starts[first_words + ends], text_ends[row_indices])
        - byte_starts
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[concat_ranges(byte_starts, byte_lengths)] = False
    sizes = (
        np.diff(words.text_bounds)
        - 1
        - np.bincount(row_indices, byte_lengths, len(texts)).astype(np.int64)
    )
    cleaned = buffer_to_array(
        words.data[keep_mask], counts_to_offsets(sizes), pa.string()
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays(
        [cleaned.take(nullable_indices), words.counts], ["text", "n_words"]
    )


def _rolling_hashes(
    word_hashes: np.ndarray, length: int, starts: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of the ``length`` words at each index in ``starts``, using prefix sums."""
    powers = np.cumprod(np.full(len(word_hashes), 0x9E3779B97F4A7C15, np.uint64))
    prefix_sums = np.cumulative_sum(word_hashes * powers[::-1], include_initial=True)
    # Rescale so that a window's hash is independent of its position and of the batch size.
    scale = np.uint64(pow(0x9E3779B97F4A7C15, -len(word_hashes), 1 << 64))
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * powers[starts] * scale
    )


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[~is_run_start(sorted_values)]


def _flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = span_lists.flatten().flatten()
    return (
        np.repeat(np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def _encode_resolved_packets(places: Places, num_buckets: int) -> pa.RecordBatch:
    return encode_packets(places, _bucket_by_doc_id(places, num_buckets), kind=_SETTLED)


def _bucket_by_doc_id(places: Places, num_buckets: int) -> np.ndarray:
    return mix64(places.doc_ids.view(np.uint64)) % num_buckets
