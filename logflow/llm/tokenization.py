"""Batch tokenization with caching, so that repeated words are tokenized only once.

Texts are split into *chunks*: a word with its leading whitespace, or the period or comma after a
word. For tokenizers that split at these boundaries, a text's tokens are the concatenation of its
chunks' tokens. Chunks are deduplicated within each batch, and only those missing from the worker's
cache are tokenized.
"""

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logflow.errors import ConfigError
from logflow.llm.arrays import counts_to_offsets, buffer_to_array, texts_to_buffer
from logflow.llm.words import WHITESPACE

BATCH_LIMITS = {"max_bytes": 4 << 20, "max_rows": 1 << 20}

_REMEMBERED_BYTES = 10 << 20
_CHUNKS_PER_CALL = 256
# Per-byte flags: bits 0-1 hold the chunk type the byte starts, bits 2-3 the types that may start after it.
_SPACE, _STOP = 1, 2
_ROLES = dict.fromkeys(WHITESPACE, _SPACE) | dict.fromkeys(b".,", _STOP | _SPACE << 2)
_ROLES |= dict.fromkeys(string.ascii_letters.encode(), (_SPACE | _STOP) << 2)
_ROLES_OF_BYTE = bytes(_ROLES.get(byte, _SPACE << 2) for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_INSIDE_WIDE_SPACE = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_TRIAL_TEXT = " It's  a\ttrial,\r\n\n of 12 345 a.m. WORDS\u00a0  caf\u00e9 \u0301 ... "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file as a string. Raise ``ConfigError`` if its tokens cross chunk boundaries."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    sample_text = "  ".join([_TRIAL_TEXT, *get_added_tokens(tokenizer), _TRIAL_TEXT])
    ids, _ = TextEncoder(tokenizer_json).encode(pa.array([sample_text]))
    splits_words = (
        tokenizer.pre_tokenizer
        and len(tokenizer.pre_tokenizer.pre_tokenize_str("of the")) == 2
    )
    if (
        not splits_words
        or ids.tolist() != tokenizer.encode(sample_text, add_special_tokens=False).ids
    ):
        raise ConfigError(f"{path} does not split texts at white space")
    return tokenizer_json


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, such as the end-of-text token, which always encode as a single token."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily evaluates ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be of bounded size. The result is cached in the broadcast
    value, which a worker reuses across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


class ChunkCache:
    """Applies ``compute`` to text chunks, caching the results for the first 10 MB of distinct chunks."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)

    def results(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and each text's offsets into them. A null text has no chunks."""
        pa.default_memory_pool().release_unused()
        data, text_offsets = texts_to_buffer(texts)
        is_boundary = _chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = buffer_to_array(data, chunk_offsets, pa.string()).dictionary_encode()
        return self._of_distinct(chunks.dictionary).take(
            chunks.indices
        ), np.searchsorted(chunk_offsets, text_offsets)

    def _of_distinct(self, distinct_chunks: pa.Array) -> pa.Array:
        matches = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        chunks = pa.concat_arrays([self._chunks, misses])
        results = pa.concat_arrays([self._results, self._compute(misses)])
        num_cached = np.searchsorted(texts_to_buffer(chunks)[1], _REMEMBERED_BYTES) - 1
        self._chunks, self._results = chunks[:num_cached], results[:num_cached]
        return results.take(cache_indices)


class TextEncoder:
    """Encodes texts to the same token ids as the given tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._memory = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        ids, text_offsets = self._memory.results(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for text, chunk_offsets in concat_chunks(chunks):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], chunk_offsets
            )
            token_offsets[-1] = len(encoding)
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(token_offsets[1:] - token_offsets[:-1])
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.concatenate(counts)).astype(np.int32),
            np.concatenate(ids),
        )


def concat_chunks(chunks: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Concatenate consecutive chunks where doing so does not change their tokens.

    Yields each string with the character offsets of its chunks. This amortizes the tokenizer's
    per-call overhead, which exceeds the cost of tokenizing a word.
    """
    data, byte_offsets = texts_to_buffer(chunks)
    must_split = ~_chunk_boundary_mask(data)[byte_offsets]
    must_split[::_CHUNKS_PER_CALL] = must_split[-1] = True
    splits = np.flatnonzero(must_split)
    char_offsets = counts_to_offsets(pc.utf8_length(chunks).to_numpy())
    for text, start, stop in zip(
        buffer_to_array(data, byte_offsets[splits], pa.string()), splits, splits[1:]
    ):
        yield text.as_py(), char_offsets[start : stop + 1] - char_offsets[start]


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)`` inclusive, marking where a chunk may start."""
    flags = np.frombuffer(data.tobytes().translate(_ROLES_OF_BYTE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(flags[:-1] >> 2 & flags[1:], 0, out=is_boundary[1:-1])
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _INSIDE_WIDE_SPACE)]
    ] = False
    return is_boundary
