"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from logflow.errors import ConfigError, require_positive
from logflow.llm.arrays import counts_to_offsets, concat_ranges, iter_text_slices
from logflow.llm.components import with_components
from logflow.llm.pigeonhole import BITS, find_hamming_edges
from logflow.llm.tables import join_results, deduplicate_by_id
from logflow.llm.words import Words
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_SHINGLES_PER_BATCH = 1 << 16


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; the search
    is exact. ``component_id`` is the smallest id in the connected component. Fingerprints are
    deduplicated before the search, so each is searched once however many documents share it.

    Null and empty texts get fingerprint 0, which is matched like any other. Null and duplicate ids are
    handled by :func:`~logflow.llm.tables.deduplicate_by_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_groups(deduplicate_by_id(documents), shingle_words, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` group, with all its columns."""
    documents = deduplicate_by_id(documents)
    groups = _compute_groups(documents, shingle_words, max_distance)
    return join_results(
        documents, groups.filter("doc_id = component_id").select("doc_id")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by a space; every occurrence counts. A
    text with fewer than ``shingle_words`` words is a single shingle, and a text with no words returns 0.
    """
    require_positive(shingle_words=shingle_words)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[rows], shingle_words)
                    for rows in iter_text_slices(texts)
                ]
            )
        )

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("string"))


def _compute_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance < BITS:
        raise ConfigError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    fingerprints = materialize(
        documents.select(
            "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    nodes = materialize(nodes)
    components = materialize(
        with_components(nodes, find_hamming_edges(nodes.drop("copies"), max_distance))
    )
    members = salted_join(
        fingerprints, components, "fingerprint", "doc_id", counted_in="copies"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    # Normalize to a single space after each word so every shingle is a contiguous range of the buffer.
    sizes = words.ends - words.starts + 1
    normalized = words.data[concat_ranges(words.starts, sizes)]
    offsets = counts_to_offsets(sizes)
    normalized[offsets[1:] - 1] = ord(" ")

    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[row_indices + 1])
    hash_bytes = (
        _hash_ranges(normalized.tobytes(), offsets[starts], offsets[ends] - 1)
        .view(np.uint8)
        .reshape(-1, 8)
    )

    # A histogram of byte values takes an eighth of the operations needed to count individual bits.
    histograms = (
        np.bincount(row_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        hashes[batch] = [
            digest(data[start:end], SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
    return hashes
