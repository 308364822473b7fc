"""Tests for document Merkle trees: fingerprints, similarity and edit detection."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from logflow.llm.merkle import (
    fingerprint_documents,
    first_edit_offset,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    create_edge_case_documents,
)
from tests.support import create_df, records

PARAGRAPHS = [f"Paragraph number {number}." for number in range(200)]


def digest(level: str, content: str) -> str:
    return sha256(f"{level}:{content}".encode()).hexdigest()


def test_node_hashes_match_reference_at_every_level(spark):
    texts = [*EDGE_CASE_TEXTS, "one\n", "one\n\n", "\n".join(PARAGRAPHS * 200)]
    result_df = fingerprint_documents(documents(spark, texts))
    rows = records(result_df, "doc_id")
    for row, text in zip(rows, texts, strict=True):
        sections = row["tree"]["sections"]
        expected = [
            (digest("paragraph", line), len(line) + 1)
            for line in (text or "").split("\n")
        ]
        assert [
            (leaf["hash"], leaf["chars"])
            for section in sections
            for leaf in section["paragraphs"]
        ] == expected
        for section in sections:
            assert section["hash"] == digest(
                "section", "".join(leaf["hash"] for leaf in section["paragraphs"])
            )
        assert row["fingerprint"] == digest(
            "document", "".join(section["hash"] for section in sections)
        )
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert not uses_python_udf(result_df)


def test_tree_similarity_and_first_edit_offset(spark):
    long_text = "\n".join(PARAGRAPHS)
    cases = [
        (None, "", 1, None),
        (long_text, long_text, 1, None),
        ("aaaa", "bbbb", 0, 0),
        ("aaaa\nbbbb", "aaaa\ncc", 8 / 16, 5),
        ("One. Two!", "One. Six?", 8 / 20, 0),
        ("aaaa\nbbbb", "bbbb\naaaa", 16 / 18, 0),
        ("aaaa\n", "aaaa\n\nmore", 8 / 14, 6),
        ("aaaa\n\nmore", "aaaa\n", 8 / 14, 6),
        (
            long_text,
            long_text.replace("150", "é"),
            0.995,
            long_text.index(PARAGRAPHS[150]),
        ),
    ]
    rows = [
        {"id": case_id, "one": left, "other": right}
        for case_id, (left, right, *_) in enumerate(cases)
    ]
    pairs_df = create_df(spark, "id int, one string, other string", rows)
    trees_df = pairs_df.withColumns(
        {name: build_merkle_tree(col(name)) for name in ("one", "other")}
    )
    result_df = trees_df.select(
        "id",
        tree_similarity(trees_df.one, trees_df.other),
        first_edit_offset(trees_df.one, trees_df.other),
    )
    for (_, similarity, offset), (*_, expected_similarity, expected_offset) in zip(
        sorted(result_df.collect()), cases
    ):
        assert (similarity, offset) == (
            pytest.approx(expected_similarity, abs=0.001),
            expected_offset,
        )


def test_locate_edits_returns_exactly_the_changed_paragraphs(spark):
    edited = [
        "A new start.",
        *PARAGRAPHS[:60],
        "Rewritten 日本.",
        *PARAGRAPHS[61:120],
        *PARAGRAPHS[121:],
    ]
    texts = {
        "removed": ["\n".join(PARAGRAPHS), "same", "ha\nha"],
        "added": ["\n".join(edited), "same", "ha\nha\nha"],
    }
    edits = records(
        locate_edits(
            *(
                fingerprint_documents(documents(spark, version))
                for version in texts.values()
            )
        )
    )
    actual = [
        (
            row["change"],
            texts[row["change"]][row["doc_id"]][row["start"] :][: row["length"]],
        )
        for row in edits
    ]
    assert sorted(actual) == [
        ("added", "A new start."),
        ("added", "Rewritten 日本."),
        ("added", "ha"),
        ("removed", PARAGRAPHS[120]),
        ("removed", PARAGRAPHS[60]),
    ]


def test_insertion_preserves_other_section_hashes(spark):
    rows = records(
        fingerprint_documents(
            documents(spark, ["\n".join(PARAGRAPHS), "\n".join(["New.", *PARAGRAPHS])])
        )
    )
    left_hashes, right_hashes = (
        {section["hash"] for section in row["tree"]["sections"]} for row in rows
    )
    assert len(left_hashes) > 20 and len(left_hashes ^ right_hashes) <= 2


def test_handles_edge_case_and_empty_inputs(spark):
    rows = records(fingerprint_documents(create_edge_case_documents(spark)))
    assert (
        len(rows) == 7
        and len({row["fingerprint"] for row in rows}) == 5
        and rows[0]["root"] == "theirs"
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
