"""Grading toxicity with a cumulative-link ordinal regression on sparse text features.

A text's *linear score* is the sum of the weights of its words and word stems, with sublinear term
frequency scaling: a term that occurs n times counts ``1 + ln(n)`` times. All grades share these
weights and differ only in their threshold: ``P(grade > k) = sigmoid(linear_score - threshold[k])``.
Weights are non-negative, so surrounding toxic content with benign text cannot lower its score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, log, when

from logflow.errors import require_positive
from logflow.llm.arrays import (
    SLICE_ROWS,
    counts_to_offsets,
    run_offsets,
    sigmoid,
    split_batches,
    iter_text_slices,
)
from logflow.llm.labelled import MAX_EXAMPLES, JsonModelMixin, sample_labelled_documents
from logflow.llm.tables import sanitize_utf8, with_struct_fields
from logflow.llm.words import tokenize_terms

STEM_BYTES = (4, 6)

# Low bits reserved for the row index within a slice when it is packed with a term hash.
_OWNER_BITS = (SLICE_ROWS - 1).bit_length()
# A term is selected as a feature only if it is at least this many times more likely in toxic
# examples, and its G statistic is significant at p = 0.001.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 10.83
_TRAINING_STEPS = 500


@dataclass(frozen=True)
class SeverityModel(JsonModelMixin):
    """Term hashes with their weights, and the ascending thresholds between the grades. Grade 0 is clean."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def train_severity(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    *,
    split_flags_into: int = 3,
    penalty: float = 0.15,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 8192,
) -> SeverityModel:
    """Fit the model to the grades in ``labels``, on a sample of at most ``max_examples`` full documents.

    Binary labels (0 = clean, 1 = toxic) are first converted to grades: a binary model scores the toxic
    examples, which are then binned into ``split_flags_into`` quantiles. Pass 1 to keep the labels binary.
    ``penalty`` is the L2 regularization strength relative to the summed loss. Unlike L1, it does not
    zero out a toxic term that only ever co-occurs with others.

    Spark counts all terms in the sample and selects the ``max_terms`` most discriminative. Only their
    per-example frequencies are collected to the driver. Identical texts are deduplicated. If there are
    no toxic examples, the model predicts every text as clean.
    """
    require_positive(split_flags_into=split_flags_into, max_terms=max_terms)
    examples = sample_labelled_documents(documents, labels, column, max_examples)
    terms = _select_toxic_terms(examples, max_terms)
    grades, row_indices, feature_indices, values = _build_design_matrix(examples, terms)
    if not grades.any():
        return SeverityModel(terms, np.zeros(len(terms)), np.array([np.inf]))

    if grades.max() == 1 and split_flags_into > 1:
        weights, _ = fit_cumulative_logit(
            grades, row_indices, feature_indices, len(terms), penalty, values
        )
        linear_scores = np.bincount(
            row_indices, weights[feature_indices] * values, len(grades)
        )
        quantiles = np.quantile(
            linear_scores[grades == 1],
            np.arange(1, split_flags_into) / split_flags_into,
        )
        grades = grades * (1 + np.searchsorted(quantiles, linear_scores))
    return SeverityModel(
        terms,
        *fit_cumulative_logit(
            grades, row_indices, feature_indices, len(terms), penalty, values
        ),
    )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each full ``text``, adding ``severity`` (expected grade), ``grade`` (median grade) and ``p_toxic``.

    ``p_toxic`` is the probability of any grade above 0. Null and empty texts have no features and get the
    minimum score. Rows are processed independently, so null and duplicate ids are allowed, and empty
    input returns no rows. Other columns pass through, unless they share a name with an output column.
    """
    return with_struct_fields(
        documents, _build_score_column(model), ["severity", "grade", "p_toxic"]
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_grade: int = 0
) -> DataFrame:
    """Keep the rows whose :func:`score_severity` ``grade`` is at most ``max_grade``, leaving them unchanged."""
    return documents.filter(_build_score_column(model)["grade"] <= max_grade)


def fit_cumulative_logit(
    grades: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    size: int,
    penalty: float,
    values: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by maximum penalised likelihood, using projected Adam.

    The design matrix has ``size`` features and is given in COO format: ``values[i]`` is the entry at
    ``(row_indices[i], feature_indices[i])``. Thresholds are parameterized as the first threshold plus
    increments, so per-parameter lower bounds keep them ordered.
    """
    max_grade = grades.max()
    lower_bounds = np.concatenate(
        [np.zeros(size), [-np.inf], np.full(max_grade - 1, 0.01)]
    )
    parameters = np.concatenate([np.zeros(size), np.ones(max_grade)])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        linear_scores = np.bincount(
            row_indices, parameters[feature_indices] * values, len(grades)
        )
        thresholds = np.concatenate([[-np.inf], np.cumsum(parameters[size:]), [np.inf]])
        cdf_lower = sigmoid(thresholds[grades] - linear_scores)
        cdf_upper = sigmoid(thresholds[grades + 1] - linear_scores)
        # Loss gradients w.r.t. each example's two thresholds, in a stable form that avoids dividing by a tiny likelihood.
        gap_term = (1 / np.expm1(np.diff(thresholds)))[grades]
        grad_lower = cdf_lower + gap_term
        grad_upper = cdf_upper - 1 - gap_term
        grad_thresholds = np.bincount(grades, grad_lower, max_grade + 2) + np.bincount(
            grades + 1, grad_upper, max_grade + 2
        )
        grad_weights = penalty * parameters[:size] - np.bincount(
            feature_indices, (grad_lower + grad_upper)[row_indices] * values, size
        )
        gradient = np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[max_grade:0:-1])[::-1]]
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - 0.3 * (1 - step / _TRAINING_STEPS) * direction, lower_bounds
        )
    return parameters[:size], np.cumsum(parameters[size:])


def _build_score_column(model: SeverityModel) -> Column:
    # Capture only the arrays in the closure. Pickling the model would require this library on the executors.
    terms = model.terms
    weights = model.weights
    thresholds = model.thresholds

    def predict_exceedance(texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and threshold k."""
        row_indices, feature_indices, values = _extract_features(texts, terms)
        return sigmoid(
            np.bincount(row_indices, weights[feature_indices] * values, len(texts))[
                :, None
            ]
            - thresholds
        )

    def score(texts: pa.Array) -> pa.Array:
        exceedance = np.concatenate(
            [predict_exceedance(texts[rows]) for rows in iter_text_slices(texts)]
        )
        columns = [
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            exceedance[:, 0],
        ]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])

    return arrow_udf(score, "severity double, grade int, p_toxic double")(
        sanitize_utf8()
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with toxic examples, ranked by G statistic."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, terms, _ = _count_term_frequencies(
                *_extract_terms(batch["text"])
            )
            offsets = run_offsets(terms)
            toxic_counts = np.diff(
                counts_to_offsets(batch["label"].to_numpy()[row_indices] > 0)[offsets]
            )
            yield pa.record_batch(
                {
                    "term": terms[offsets[:-1]],
                    "toxic": toxic_counts,
                    "clean": np.diff(offsets) - toxic_counts,
                }
            )

    total_toxic, total_clean = examples.agg(
        count_if(col("label") > 0), count_if(col("label") == 0)
    ).first()
    if not total_toxic:
        return np.empty(0, np.int64)

    def compute_g_contribution(observed: Column, class_size: int) -> Column:
        expected = (col("toxic") + col("clean")) * (
            class_size / (total_toxic + total_clean)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    counts = examples.mapInArrow(
        count_document_frequencies, "term bigint, toxic bigint, clean bigint"
    ).groupBy("term")
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        compute_g_contribution(toxic, total_toxic)
        + compute_g_contribution(clean, total_clean)
    )
    ranked_terms = (
        counts.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (g_statistic >= _MIN_G_STATISTIC)
            & (toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
        )
        .orderBy(g_statistic.desc(), "term")
    )
    return np.array(
        [row["term"] for row in ranked_terms.limit(max_terms).collect()], np.int64
    )


def _build_design_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the examples' grades, followed by their features in the COO format of :func:`_extract_features`."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, feature_indices, values = _extract_features(
                batch["text"], terms
            )
            offsets = counts_to_offsets(
                np.bincount(row_indices, minlength=len(batch))
            ).astype(np.int32)
            entries = pa.StructArray.from_arrays(
                [feature_indices.astype(np.int32), values], ["number", "value"]
            )
            feature_lists = pa.ListArray.from_arrays(
                offsets, entries.take(np.argsort(row_indices, kind="stable"))
            )
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "label": batch["label"],
                    "features": feature_lists,
                }
            )

    schema = "lot bigint, label int, features array<struct<number:int,value:double>>"
    table = examples.mapInArrow(featurize, schema).toArrow().sort_by("lot")
    feature_lists = table["features"].combine_chunks()
    feature_indices, values = feature_lists.flatten().flatten()
    return (
        table["label"].to_numpy(),
        feature_lists.value_parent_indices().to_numpy(),
        feature_indices.to_numpy(),
        values.to_numpy(),
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, and of each stem (fixed-length prefix) shorter than the word."""
    words = tokenize_terms(texts)
    row_indices = [words.owners()]
    hashes = [words.hashes()]
    for stem_bytes in STEM_BYTES:
        has_stem = words.ends - words.starts > stem_bytes
        row_indices.append(row_indices[0][has_stem])
        hashes.append(~words.hashes(stem_bytes)[has_stem])
    return np.concatenate(row_indices), (
        np.concatenate(hashes) >> _OWNER_BITS + 1
    ).view(np.int64)


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every distinct in-vocabulary term in each text."""
    row_indices, terms = _extract_terms(texts)
    vocab_indices = (
        pc.index_in(pa.array(terms), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocab = np.flatnonzero(vocab_indices >= 0)
    row_indices, feature_indices, counts = _count_term_frequencies(
        row_indices[in_vocab], vocab_indices[in_vocab].astype(np.int64)
    )
    return row_indices, feature_indices, 1 + np.log(counts)


def _count_term_frequencies(
    row_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, term) pairs and their counts, sorted by term."""
    pairs = np.sort(terms << _OWNER_BITS | row_indices)
    offsets = run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs & (1 << _OWNER_BITS) - 1, pairs >> _OWNER_BITS, np.diff(offsets)
