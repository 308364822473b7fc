"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from logflow.llm.labelled import sample_labelled_documents
from logflow.llm.quality import Ftrl, hash_ngrams, score_quality, train_quality
from logflow.llm.queries import quality_scores, toxicity_grades
from logflow.llm.tables import SCHEMAS, read_corpus
from logflow.llm.toxicity import (
    drop_toxic,
    fit_cumulative_logit,
    score_severity,
    train_severity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_edge_case_documents,
)
from tests.support import create_df, records, read_table_rows, values

# Made-up insults indexed by severity grade, from non-toxic to most severe.
INSULTS = ["", "grumpus", "snarkwit", "blatherfang"]


def create_labels_df(spark, label_col: str, labels: list[int | None]):
    return create_df(
        spark,
        SCHEMAS["labels"],
        [{"doc_id": doc_id, label_col: label} for doc_id, label in enumerate(labels)],
    )


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def graded_model(spark):
    grades = [n % 7 % 4 if n % 2 else 0 for n in range(800)]
    texts = [
        f"{generate_text(n, 20, 300)} {INSULTS[grade]} {generate_text(-n, 20, 300)}"
        for n, grade in enumerate(grades)
    ]
    return train_severity(
        documents(spark, texts), create_labels_df(spark, "toxic", grades)
    )


def test_cumulative_logit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.5, 4.0])
    thresholds = np.array([1.0, 3.0, 4.5])
    has_feature = rng.random((8000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, has_feature @ weights + rng.logistic(size=8000)
    )
    fitted = fit_cumulative_logit(grades, *np.nonzero(has_feature), size=4, penalty=0.0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.2)


def test_severity_matches_grade_regardless_of_word_position(spark, graded_model):
    texts = [
        f"{generate_text(1, 150_000, 300)} {insult.upper()}!" for insult in INSULTS
    ] + EDGE_CASE_TEXTS
    rows = records(score_severity(documents(spark, texts), graded_model), "doc_id")
    expected = [0, 1, 2, 3] + [0] * len(EDGE_CASE_TEXTS)
    assert [row["grade"] for row in rows] == expected
    assert [row["severity"] for row in rows] == pytest.approx(expected, abs=0.2)
    assert values(
        drop_toxic(documents(spark, texts[:4]), graded_model, max_grade=1),
        "doc_id",
        "doc_id",
    ) == [0, 1]


def test_repeated_insults_increase_severity(spark, graded_model):
    texts = [
        f"{generate_text(1, 40, 300)} {INSULTS[1]} " * repeats for repeats in (1, 2, 30)
    ]
    severity_1x, severity_2x, severity_30x = values(
        score_severity(documents(spark, texts), graded_model), "severity", "doc_id"
    )
    assert severity_1x + 0.1 < severity_2x < severity_30x - 0.1


def test_detects_toxic_documents_from_binary_labels(spark, large_dir):
    docs_df = read_corpus(spark, large_dir, "documents")
    labels_df = read_corpus(spark, large_dir, "labels")
    model = train_severity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    scored_df = score_severity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(avg((col("grade") > 0).cast("int"))).collect()
    )
    assert (
        len(model.thresholds) == 3
        and positive_rates[1] > 0.85
        and positive_rates[0] < 0.01
    )


def test_toxicity_query_grades_every_document(spark, small_dir):
    rows = records(toxicity_grades(spark, small_dir))
    assert len(rows) == len(read_table_rows(small_dir, "documents"))
    assert all(
        row["toxic"] == (row["p_toxic"] > 0.5) and 0 <= row["severity"] <= 3
        for row in rows
    )


def test_predicts_quality_of_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_dir, "labels")
    }
    rows = [
        row
        for row in records(quality_scores(spark, large_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if true_labels[row["doc_id"]] == label
                ]
            )
            > min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    scores_df = quality_scores(spark, small_dir)
    labels_df = read_corpus(spark, small_dir, "labels").join(
        scores_df.select("doc_id", "held_out"), "doc_id"
    )
    flipped_df = labels_df.withColumn(
        "quality", expr("if(held_out, 1 - quality, quality)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus(spark, small_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert records(quality_scores(spark, str(tmp_path)), "doc_id") == records(
        scores_df, "doc_id"
    )


def test_learns_word_order_with_multiple_learners(spark):
    labels = random.Random(0).choices([0, 1], k=700)
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 8)} {['down up', 'up down'][label]}"
            for n, label in enumerate(labels)
        ],
    )
    model = train_quality(
        docs_df,
        create_labels_df(spark, "quality", labels[:600]),
        settings=Ftrl(learner_bytes=12_000),
    )
    assert [
        round(score)
        for score in values(score_quality(docs_df, model), "score", "doc_id")[600:]
    ] == labels[600:]


@pytest.mark.parametrize("labelled", [0, 40])
def test_model_save_and_load_preserves_scores(spark, output, labelled):
    docs_df = documents(
        spark, [f"{generate_text(n, 9)} {INSULTS[n % 2]}" for n in range(40)]
    )
    labels_df = create_labels_df(spark, "toxic", [n % 2 for n in range(labelled)])
    for train, score in (
        (train_severity, score_severity),
        (train_quality, score_quality),
    ):
        model = train(docs_df, labels_df, "toxic")
        path = f"{output}/{train.__name__}.json"
        model.save(spark, path)
        assert records(score(docs_df, type(model).load(spark, path))) == records(
            score(docs_df, model)
        )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b c", None, "c", "b a", "a a a"]
    offsets, features, _ = hash_ngrams(pa.array(texts), 3)
    assert np.diff(offsets).tolist() == [7, 1, 2, 4, 3]
    assert features.tolist() == [
        feature
        for text in texts
        for feature in hash_ngrams(pa.array([text or ""]), 3)[1]
    ]


def test_sample_respects_max_examples_and_skips_null_labels(spark):
    docs_df = documents(spark, [f"text {n}" for n in range(100)])
    labels_df = create_labels_df(spark, "toxic", [None, 1] * 500)
    assert [
        row["label"]
        for row in sample_labelled_documents(
            docs_df, labels_df, "toxic", max_examples=30
        ).collect()
    ] == [1] * 30


def test_handles_edge_case_and_empty_inputs(spark, graded_model):
    docs_df = create_edge_case_documents(spark)
    empty_df = documents(spark, [])
    labels_df = create_labels_df(spark, "toxic", [1, 1, 0, None]).withColumn(
        "quality", col("toxic")
    )
    labels_df = labels_df.union(labels_df).union(
        labels_df.withColumn("doc_id", lit(None))
    )
    scored = records(
        score_quality(
            score_severity(docs_df, train_severity(docs_df, labels_df)),
            train_quality(docs_df, labels_df),
        )
    )
    assert len(scored) == 7 and all(
        0 <= row["score"] <= 1 and 0 <= row["p_toxic"] <= 1 for row in scored
    )
    assert records(drop_toxic(docs_df, graded_model)) == records(docs_df)

    default_scores_df = score_quality(
        score_severity(docs_df, train_severity(empty_df, labels_df)),
        train_quality(empty_df, labels_df),
    )
    assert set(default_scores_df.select("severity", "score").collect()) == {(0, 0.5)}
    assert (
        score_quality(
            score_severity(empty_df, graded_model), train_quality(docs_df, labels_df)
        ).collect()
        == []
    )
