"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class k, and any k
pieces of that class fill a sequence, so placement does not depend on the lengths of other pieces.
Pieces are hash-partitioned into *lanes* of bounded size, and each lane is packed independently.
The shortest pieces form the last size class, whose sequences are filled sequentially.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    dense_rank,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logflow.errors import ConfigError, require_positive
from logflow.llm.arrays import counts_to_offsets, buffer_to_array, split_batches
from logflow.llm.permutation import int_div
from logflow.llm.tables import select_texts
from logflow.llm.tokenization import (
    BATCH_LIMITS,
    TextEncoder,
    cache_per_worker,
    read_tokenizer_json,
)

_PIECE_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class HarmonicPackingSettings:
    """Configuration for harmonic bin packing."""

    capacity: int = 2048
    """Maximum number of tokens per sequence."""
    classes: int = 16
    """Number of size classes. Pieces of at most ``capacity / classes`` tokens form the last class."""
    max_slack: float = 0.1
    """Maximum unused fraction of a piece's slot. Above it, the piece is split to fill a slot of the next class.

    When set to 1, only documents exceeding the capacity are split, and about 1/7 of all tokens are padding.
    """
    lane_documents: int = 8192
    """Target number of documents per lane. Each lane leaves one partially filled sequence per class."""

    def piece_lengths(self, num_tokens: int) -> list[int]:
        """Return the lengths of the pieces that a document of ``num_tokens`` tokens is split into."""
        num_full_pieces, remaining = divmod(num_tokens, self.capacity)
        lengths = [self.capacity] * num_full_pieces
        while remaining:
            size_class = self.capacity // remaining
            exceeds_slack = size_class < self.classes and remaining < (
                1 - self.max_slack
            ) * (self.capacity // size_class)
            lengths.append(
                self.capacity // (size_class + 1) if exceeds_slack else remaining
            )
            remaining -= lengths[-1]
        return lengths


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    plan: HarmonicPackingSettings = HarmonicPackingSettings(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, split it into pieces, and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` in the document, its ``length``,
    its ``ids`` as little-endian 32-bit integers and their ``ids_crc32``, its ``size_class``, ``sequence_id``
    and ``offset``. Pieces are contiguous within a sequence. Sequence ids are unique but not consecutive.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are also packed,
    because source mixing intentionally repeats documents; duplicates are spread apart when their size
    class has other pieces. Other columns are ignored, and empty input produces empty output.
    """
    require_positive(
        capacity=plan.capacity, classes=plan.classes, lane_documents=plan.lane_documents
    )
    if not 0 <= plan.max_slack <= 1:
        raise ConfigError(f"max_slack must be from 0 to 1, not {plan.max_slack}")
    get_encoder = cache_per_worker(
        documents.sparkSession, TextEncoder, read_tokenizer_json(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, **BATCH_LIMITS):
            pieces = _pieces(
                batch["doc_id"], *get_encoder().encode(batch["text"]), end_id, plan
            )
            yield from pieces.to_batches(_PIECES_PER_BATCH)

    pieces = (
        select_texts(documents)
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("ids_crc32", crc32("ids"))
    )
    return _assign_sequences(
        pieces, plan, lanes=max(1, math.ceil(documents.count() / plan.lane_documents))
    )


def build_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id``, padded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    end_id: int,
    plan: HarmonicPackingSettings,
) -> pa.Table:
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    token_counts = np.diff(doc_offsets) + 1
    lengths_by_doc = [plan.piece_lengths(count) for count in token_counts.tolist()]
    doc_indices = np.repeat(
        np.arange(len(lengths_by_doc)), [len(lengths) for lengths in lengths_by_doc]
    )
    piece_offsets = counts_to_offsets(
        np.array([length for lengths in lengths_by_doc for length in lengths])
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "doc_tokens": token_counts[doc_indices],
        "start": piece_offsets[:-1] - counts_to_offsets(token_counts)[doc_indices],
        "length": np.diff(piece_offsets),
        "ids": buffer_to_array(
            token_ids.view(np.uint8),
            piece_offsets * _TOKEN_ID_DTYPE.itemsize,
            pa.binary(),
        ),
    }
    return pa.table(columns)


def _assign_sequences(
    pieces: DataFrame, plan: HarmonicPackingSettings, lanes: int
) -> DataFrame:
    """Assign each piece a sequence and offset. All windows are partitioned by lane, so they share one shuffle."""
    key_columns = ["doc_id", "start", "length", "ids_crc32"]
    length = col("length")
    size_class = least(int_div(lit(plan.capacity), length), lit(plan.classes)).cast(
        "int"
    )
    pieces_with_lane = pieces.withColumns(
        {"size_class": size_class, "lane": pmod(xxhash64(*key_columns), lanes)}
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("lane", *key_columns).orderBy("doc_tokens")
    )

    # A piece of class k uses one of its sequence's k slots. In the last class it uses one slot per token,
    # and the slot count is reduced so that the longest piece of that class still fits if it starts in the last slot.
    is_last_class = col("size_class") == plan.classes
    slots_used = when(is_last_class, length).otherwise(1)
    slots_per_sequence = when(
        is_last_class, plan.capacity - plan.capacity // plan.classes + 1
    ).otherwise(col("size_class"))
    sort_keys = ["repeat", xxhash64("repeat", *key_columns), *key_columns]
    class_window = (
        Window.partitionBy("lane", "size_class")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_in_class = int_div(
        F.sum(slots_used).over(class_window) - slots_used, slots_per_sequence
    )

    index_in_lane = (
        dense_rank().over(
            Window.partitionBy("lane").orderBy("nth_of_class", "size_class")
        )
        - 1
    )
    sequence_window = (
        Window.partitionBy("lane", "sequence_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        pieces_with_lane.repartition("lane")
        .withColumn("repeat", duplicate_rank)
        .withColumn("nth_of_class", index_in_class)
        .withColumn("sequence_id", index_in_lane.cast("bigint") * lanes + col("lane"))
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .drop("lane", "repeat", "nth_of_class")
    )
