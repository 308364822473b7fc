"""Exact token counting that skips BPE merges for words known to be a single token.

A string in a BPE vocabulary does not necessarily encode to one token, because the merge order may
never produce it. Every vocabulary entry is therefore encoded once before the job runs. Pre-tokens
verified to be a single token count as one, and only the rest go through the merges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from logflow.llm.arrays import counts_to_offsets, iter_text_slices
from logflow.llm.tables import sanitize_utf8
from logflow.llm.tokenization import (
    BATCH_LIMITS,
    ChunkCache,
    get_added_tokens,
    concat_chunks,
    load_tokenizer,
    cache_per_worker,
    read_tokenizer_json,
)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without adding BOS/EOS tokens.

    A special token that appears in the text counts as one token. Null and empty texts have zero tokens.
    Rows are processed independently, so null and duplicate ids are allowed, and empty input returns no
    rows. Other columns pass through; an existing ``n_tokens`` column is replaced.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_counter = cache_per_worker(
        documents.sparkSession,
        _TokenCounter,
        tokenizer_json,
        find_single_token_pretokens(load_tokenizer(tokenizer_json)),
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    get_counter().count(texts[rows])
                    for rows in iter_text_slices(texts, **BATCH_LIMITS)
                ]
            )
        )

    return documents.withColumn(
        "n_tokens", arrow_udf(count_batch, "bigint")(sanitize_utf8())
    )


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the model is verified to encode as a single token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokenize = tokenizer.model.tokenize
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        candidate for candidate in candidates if len(tokenize(candidate)) == 1
    )


class _TokenCounter:
    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._whole = whole
        self._memory = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        counts, text_offsets = self._memory.results(texts)
        return np.diff(counts_to_offsets(counts.to_numpy())[text_offsets])

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        counts = self._count_as_plain_text(chunks)
        # The tokenizer extracts added tokens by its own rules before pre-tokenizing, so fully encode these chunks.
        for added_token in get_added_tokens(self._tokenizer):
            for index in pc.indices_nonzero(
                pc.match_substring(chunks, added_token)
            ).to_pylist():
                counts[index] = len(
                    self._tokenizer.encode(
                        chunks[index].as_py(), add_special_tokens=False
                    )
                )
        return pa.array(counts, pa.int32())

    def _count_as_plain_text(self, chunks: pa.Array) -> np.ndarray:
        if normalizer := self._tokenizer.normalizer:
            chunks = pa.array(
                map(normalizer.normalize_str, chunks.to_pylist()), pa.string()
            )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        counts = [np.empty(0, np.int64)]
        for text, chunk_offsets in concat_chunks(chunks):
            pre_tokens = pre_tokenize(text)
            cumulative_counts = np.cumsum(
                [
                    0,
                    *(
                        1 if word in self._whole else len(tokenize(word))
                        for word, _ in pre_tokens
                    ),
                ]
            )
            token_offsets = cumulative_counts[
                np.searchsorted([start for _, (start, _) in pre_tokens], chunk_offsets)
            ]
            counts.append(token_offsets[1:] - token_offsets[:-1])
        return np.concatenate(counts)
