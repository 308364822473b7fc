"""Score document quality using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), whose L1 term leaves most weights at
exactly zero. Examples are partitioned across learners of bounded size, each trained independently
within a task, and the resulting weights are averaged. Scoring is one sparse dot product per document.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod

from logflow.errors import require_positive
from logflow.llm.arrays import run_offsets, mix64, sigmoid, iter_text_slices
from logflow.llm.labelled import MAX_EXAMPLES, JsonModelMixin, sample_labelled_documents
from logflow.llm.tables import sanitize_utf8
from logflow.llm.words import tokenize_terms

HASH_BITS = 20
# Feature 0 is the intercept, present in every text. N-grams consisting of one repeated word share
# feature 1, because repetition is the same quality defect regardless of the word.
_INTERCEPT, _STAMMER = 0, 1


@dataclass(frozen=True)
class Ftrl:
    """Hyperparameters for the FTRL-Proximal learners."""

    alpha: float = 8.0
    """Scale of the per-feature learning rates."""
    beta: float = 1.0
    """Smoothing term that keeps early updates to rare features small."""
    l1: float = 0.02
    l2: float = 0.01
    updates: int = 15_000
    """Minimum updates per learner. Full epochs repeat until it is reached, so small samples are not underfitted."""
    learner_bytes: int = 16 << 20
    """Target bytes of text held in memory per learner."""

    def weights(
        self, adjusted_grad_sums: np.ndarray, squared_grad_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the FTRL weights from each feature's adjusted gradient sum and sum of squared gradients."""
        soft_thresholded = np.sign(adjusted_grad_sums) * np.maximum(
            np.abs(adjusted_grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel(JsonModelMixin):
    """Sparse linear model holding at most ``2 ** HASH_BITS`` feature indices and their weights."""

    features: np.ndarray
    weights: np.ndarray
    max_words: int


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    *,
    max_words: int = 2,
    settings: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a 0/1 classifier on n-grams of up to ``max_words`` words from at most ``max_examples`` full documents.

    Features are derived only from the text. With no training examples, every score is 0.5.
    """
    require_positive(
        max_words=max_words,
        updates=settings.updates,
        learner_bytes=settings.learner_bytes,
    )
    examples = sample_labelled_documents(documents, labels, column, max_examples)
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
    assigned_examples = examples.withColumn(
        "learner", pmod("lot", lit(math.ceil(total_bytes / settings.learner_bytes)))
    )
    local_weights = assigned_examples.groupBy("learner").applyInArrow(
        lambda group: _train_local_model(group, max_words, settings),
        "feature bigint, weight double",
    )
    # Decimal sums are order-independent, which keeps reruns deterministic.
    mean_weight = F.sum(col("weight").cast("decimal(28,12)")).cast("double") / max(
        examples.count(), 1
    )
    model = local_weights.groupBy("feature").agg(mean_weight.alias("weight")).toArrow()
    return QualityModel(
        model["feature"].to_numpy(), model["weight"].to_numpy(), max_words
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full ``text``.

    A null or empty text is scored by the intercept alone. Rows are scored independently, so null and
    duplicate ids have no effect, and empty input produces empty output. Other columns pass through,
    but an existing ``score`` column is overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    max_words = model.max_words

    def score(texts: pa.Array) -> pa.Array:
        weights = np.bincount(*broadcast_model.value, 1 << HASH_BITS)
        margins = []
        for text_slice in iter_text_slices(texts):
            offsets, features, values = hash_ngrams(texts[text_slice], max_words)
            margins.append(np.add.reduceat(weights[features] * values, offsets[:-1]))
        return pa.array(sigmoid(np.concatenate(margins)))

    return documents.withColumn("score", arrow_udf(score, "double")(sanitize_utf8()))


def hash_ngrams(
    texts: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR format, one row per text: row offsets, feature indices and values.

    Each value is ``sqrt(n-gram count / word count)``, which normalises for text length.
    """
    words = tokenize_terms(texts)
    word_hashes = words.hashes()
    text_indices = words.owners()
    packed_keys = [np.arange(len(texts)) << HASH_BITS | _INTERCEPT]
    ngram_hashes = word_hashes
    all_words_equal = np.ones(len(word_hashes), bool)
    for shift in range(max_words):
        if shift:
            ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[shift:]
            all_words_equal = all_words_equal[:-1] & (
                word_hashes[shift:] == word_hashes[:-shift]
            )
        features = np.maximum(ngram_hashes >> 64 - HASH_BITS, _STAMMER + 1).view(
            np.int64
        )
        features[all_words_equal & (shift > 0)] = _STAMMER
        packed_keys.append(
            (text_indices[shift:] << HASH_BITS | features)[
                text_indices[shift:] == text_indices[: len(ngram_hashes)]
            ]
        )

    packed_keys = np.sort(np.concatenate(packed_keys))
    key_offsets = run_offsets(packed_keys)
    text_indices = packed_keys[key_offsets[:-1]] >> HASH_BITS
    features = packed_keys[key_offsets[:-1]] & (1 << HASH_BITS) - 1
    values = np.sqrt(np.diff(key_offsets) / np.maximum(words.counts, 1)[text_indices])
    offsets = run_offsets(text_indices)
    values[offsets[:-1]] = 1
    return offsets, features, values


def _train_local_model(examples: pa.Table, max_words: int, settings: Ftrl) -> pa.Table:
    """Train one learner and return its nonzero weights, multiplied by its example count."""
    examples = examples.sort_by([("lot", "ascending"), ("text", "ascending")])
    texts = examples["text"].combine_chunks()
    feature_rows = []
    for text_slice in iter_text_slices(texts):
        offsets, features, values = hash_ngrams(texts[text_slice], max_words)
        feature_rows += [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]

    adjusted_grad_sums = np.zeros(1 << HASH_BITS)
    squared_grad_sums = np.zeros(1 << HASH_BITS)
    for _ in range(math.ceil(settings.updates / len(feature_rows))):
        for (features, values), is_positive in zip(
            feature_rows, examples["label"].to_numpy() > 0
        ):
            prev_adjusted = adjusted_grad_sums[features]
            prev_squared = squared_grad_sums[features]
            weights = settings.weights(prev_adjusted, prev_squared)
            gradient = (sigmoid(weights @ values) - is_positive) * values
            squared_grad_sums[features] = new_squared = prev_squared + gradient**2
            adjusted_grad_sums[features] = (
                prev_adjusted
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(prev_squared))
                / settings.alpha
                * weights
            )
    weights = settings.weights(adjusted_grad_sums, squared_grad_sums)
    return pa.table(
        {
            "feature": np.flatnonzero(weights),
            "weight": weights[weights != 0] * len(feature_rows),
        }
    )
