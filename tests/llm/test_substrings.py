"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logflow.llm.packets import Places, decode_keys, encode_packets, decode_positions
from logflow.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from logflow.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_edge_case_documents,
    words_of,
)
from tests.support import assert_same_rows, records


def compute_expected_removals(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def generate_overlapping_texts() -> list[str]:
    """Generate texts with excerpts of a shared passage at every alignment and lengths near the window size."""
    rng = random.Random(0)
    passage = generate_text(0, 300).split()

    def sample_excerpt() -> str:
        start = rng.randrange(280)
        return rng.choice([" ", "\n", " \t "]).join(
            passage[start : start + rng.randrange(17, 24)]
        )

    return [
        f"{generate_text(n, n % 13)} {sample_excerpt()} {generate_text(-n, n % 3)} {sample_excerpt()}"
        for n in range(1, 150)
    ]


@pytest.mark.parametrize("window", [20, 5])
def test_removes_exactly_the_words_in_duplicate_windows(spark, window):
    long_text = generate_text(7, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(),
        "la " * 100,
        generate_text(1, 3000, 2),
        long_text,
        f"{long_text[999:]} end",
    ]
    texts += [generate_text(9, 45)] * 80
    rows = records(
        remove_duplicate_substrings(documents(spark, texts).repartition(5), window),
        "doc_id",
    )

    for row, text, removed in zip(
        rows, texts, compute_expected_removals(texts, window), strict=True
    ):
        words, spans = words_of(text), row["removed"]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {
            position for span in spans for position in range(span["start"], span["end"])
        } == removed
        assert all(
            prev_span["end"] < next_span["start"]
            for prev_span, next_span in zip(spans, spans[1:])
        )
        assert words_of(row["text"]) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert removed or row["text"] == text


def test_keeps_passage_in_lowest_doc_id_and_preserves_remaining_whitespace(spark):
    rows = [
        {"doc_id": 2**63 - 1, "text": "Start\n\na b  c\tthen\nend "},
        {"doc_id": -(2**63), "text": "a b c"},
    ]
    deduplicated = records(
        remove_duplicate_substrings(documents(spark, rows), window=3), "doc_id"
    )
    assert [row["text"] for row in deduplicated] == ["a b c", "Start\n\nthen\nend "]


def test_handles_edge_case_and_empty_tables(spark):
    rows = records(
        remove_duplicate_substrings(create_edge_case_documents(spark)), "doc_id"
    )
    assert [(row["doc_id"], row["n_words"], row["n_removed"]) for row in rows] == [
        (1, 30, 0),
        (2, 2, 0),
        (3, 0, 0),
    ]
    assert rows[0]["spans"] == rows[0]["a.b"] == "theirs"
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(REPEATED_PASSAGES_SQL).to_arrow_table().to_pylist()
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(records(repeated_passages(spark, small_dir)), expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**31),
            st.sampled_from([0, 1, 70_000]),
        )
    )
)
def test_packet_encoding_round_trips(entries):
    doc_ids, positions, buckets = np.array(sorted(entries), np.int64).reshape(-1, 3).T
    packets = pa.Table.from_batches(
        [encode_packets(Places(doc_ids, positions), buckets, buckets.astype(np.uint32))]
    )
    assert sorted(
        zip(*decode_positions(packets), decode_keys(packets, np.uint32))
    ) == sorted(entries)
