"""Vectorized word splitting and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from logflow.llm.arrays import mix64, texts_to_buffer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\x0b\x0c\r"

# Lookup tables from byte to character class. A word is a run of bytes of the same non-zero class.
WHITESPACE_SPLIT_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else char_class
    for byte, char_class in enumerate(WHITESPACE_SPLIT_TABLE)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


class Words:
    """The words of a batch of texts, indexed consecutively and stored as buffer offsets. A null text has no words."""

    def __init__(self, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE):
        # Append a space to each text so its last word does not merge with the next text.
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_bounds = texts_to_buffer(terminated)
        char_classes = np.frombuffer(
            self.data.tobytes().translate(split_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(char_classes[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its ``max_bytes`` prefix. Short words are read eight bytes at a time."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = mix64(lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes


def tokenize_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms for the classifiers, treating each run of punctuation as a separate term."""
    return Words(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
