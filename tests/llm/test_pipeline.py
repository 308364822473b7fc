"""Stage-by-stage tests of the corpus pipeline on synthetic data with known toxic and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from logflow.llm.tables import SCHEMAS, read_corpus
from logflow.storage.workspace import materialize
from tests.llm.corpus import documents, generate_text, create_edge_case_documents
from tests.support import create_df, read_parquet_rows, records

TOXIC = 200
COPY = 201
NEAR_COPY = 202
QUOTING = 203


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    # "blatherfang" is a made-up insult that marks a document as toxic.
    texts = [
        generate_text(n, 300, 400) + " blatherfang" * (n % 10 == 0) for n in range(201)
    ]
    texts += [
        texts[1],
        texts[2].upper().replace(" ", "\n"),
        f"{generate_text(900, 300, 400)} {texts[3][:400]}",
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"text": text, "source": f"s{n % 3}", "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [{"doc_id": n, "toxic": int(n % 10 == 0)} for n in range(200)]
    create_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_stages(spark, docs_df, corpus_dir: str) -> list[list[dict]]:
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results.append(records(docs_df))
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, output):
    non_toxic, deduplicated, trimmed, mixed, chunks = run_stages(
        spark, read_corpus(spark, corpus_dir, "documents"), corpus_dir
    )

    def count_ids(rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in rows)

    assert set(range(204)) - set(count_ids(non_toxic)) == set(range(0, TOXIC + 1, 10))
    assert count_ids(non_toxic) - count_ids(deduplicated) == {COPY: 1, NEAR_COPY: 1}
    assert count_ids(trimmed) == count_ids(deduplicated)
    (changed,) = [row for row in trimmed if row not in deduplicated]
    assert (
        changed["doc_id"] == QUOTING
        and changed["text"].split()[:300] == generate_text(900, 300, 400).split()
    )
    assert (
        changed["n_chars"] == len(changed["text"])
        and len(changed["text"].split()) <= 301
    )

    source_counts = Counter(row["source"] for row in mixed)
    assert [source_counts[f"s{n}"] for n in range(3)] == pytest.approx(
        [len(trimmed) * w / 8 for w in (5, 2, 1)], abs=1
    )
    assert count_ids([chunk for chunk in chunks if chunk["start"] == 0]) == count_ids(
        mixed
    )

    corpus_pipeline.main([corpus_dir, output])
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in read_parquet_rows(f"{output}/sequences")
    }
    assert sequences.keys() == {chunk["sequence_id"] for chunk in chunks}
    assert all(
        sequences[chunk["sequence_id"]].startswith(chunk["ids"], 4 * chunk["offset"])
        for chunk in chunks
    )


def test_pipeline_handles_edge_cases_and_preserves_input_columns(spark, corpus_dir):
    *stage_outputs, chunks = run_stages(
        spark, create_edge_case_documents(spark), corpus_dir
    )
    assert [len(rows) for rows in (*stage_outputs, chunks)] == [7, 3, 3, 4, 4]
    assert {
        row[name]
        for row in stage_outputs[-1]
        for name in ("n_words", "removed", "shard", "grade", "a.b")
    } == {"theirs"}


def test_pipeline_handles_empty_input(spark, corpus_dir):
    assert run_stages(spark, documents(spark, []), corpus_dir) == [[]] * 5
