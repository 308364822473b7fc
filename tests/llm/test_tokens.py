"""Tests for token counting and sequence packing, using full-text tokenization as the reference."""

import random
import zlib
from collections import Counter
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from logflow import ConfigError
from logflow.llm import queries, tokenization
from logflow.llm.packing import HarmonicPackingSettings, build_sequences, pack_documents
from logflow.llm.token_counts import count_tokens, find_single_token_pretokens
from logflow.llm.tokenization import read_tokenizer_json, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_edge_case_documents,
)
from tests.support import records, read_table_rows, values

VOCABULARIES = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\u0301.,'s1Aa\xe9語",
    "  ",
    "<|endoftext|>",
]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000)]


def encode(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_by_sequence(pieces: list[dict]) -> list[list[dict]]:
    """Group pieces by sequence ID and assert that they are contiguous within each sequence."""
    sorted_pieces = sorted(pieces, key=itemgetter("sequence_id", "offset"))
    sequences = [
        list(group) for _, group in groupby(sorted_pieces, itemgetter("sequence_id"))
    ]
    for sequence in sequences:
        assert [piece["offset"] for piece in sequence] == [
            0,
            *accumulate(piece["length"] for piece in sequence[:-1]),
        ]
    return sequences


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = generate_edge_case_texts()
    counts_df = count_tokens(documents(spark, texts), get_tokenizer_path(name))
    assert values(counts_df, "n_tokens", "doc_id") == [
        len(ids) for ids in encode(name, texts)
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 3000)
    encoder = tokenization.TextEncoder(
        read_tokenizer_json(get_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    texts = generate_edge_case_texts()[:-1]
    ids = [
        token_id
        for batch in batched(texts, 100)
        for token_id in encoder.encode(pa.array(batch))[0]
    ]
    assert ids == [
        token_id
        for token_ids in encode(queries.PACKING_TOKENIZER, texts)
        for token_id in token_ids
    ]


def test_token_counts_query_matches_reference(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(small_dir, "documents"), key=itemgetter("doc_id")
        )
    ]
    counts = map(len, encode(queries.COUNTING_TOKENIZER, texts))
    rows = records(queries.token_counts(spark, small_dir), "doc_id")
    expected = [
        (len(text.encode()), count, count > 512) for text, count in zip(texts, counts)
    ]
    assert [
        (row["n_bytes"], row["n_tokens"], row["over_limit"]) for row in rows
    ] == expected


def test_single_token_pretokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_pretokens(tokenizer) == set(vocabulary) - {"abc"}


def test_rejects_tokenizer_without_whitespace_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ConfigError, match="white space"):
        read_tokenizer_json(str(tmp_path / "unsplit.json"))


@pytest.mark.parametrize(("name", "max_slack"), list(zip(VOCABULARIES, [1.0, 0.1])))
def test_packing_round_trips_all_documents(spark, name, max_slack):
    texts = generate_edge_case_texts()
    settings = HarmonicPackingSettings(
        capacity=64, classes=8, max_slack=max_slack, lane_documents=600
    )
    packed_df = pack_documents(
        documents(spark, texts), get_tokenizer_path(name), end_id=7, plan=settings
    )
    pieces = records(packed_df, "doc_id", "start")
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(build_sequences(packed_df, 64, 9))
    }

    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece["start"] == len(restored[piece["doc_id"]])
        restored[piece["doc_id"]] += tokens_by_sequence[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()
    assert restored == [[*ids, 7] for ids in encode(name, texts)]

    underfilled_counts = Counter()
    for first, *rest in group_by_sequence(pieces):
        size_class, lengths = first["size_class"], [
            piece["length"] for piece in (first, *rest)
        ]
        assert {min(64 // length, 8) for length in lengths} == {size_class}
        assert (
            tokens_by_sequence[first["sequence_id"]][sum(lengths) :].tolist()
            == [9] * (64 - sum(lengths))
            and sum(lengths) <= 64
        )
        underfilled_counts[size_class] += size_class < 8 and len(lengths) != size_class
    num_lanes = 3
    assert max(underfilled_counts.values()) <= num_lanes
    assert max_slack < 1 or all(piece["start"] % 64 == 0 for piece in pieces)


def test_packing_query_has_low_padding_overhead(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    tokens_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            texts, encode(queries.PACKING_TOKENIZER, list(texts.values()))
        )
    }
    pieces = records(queries.packed_pieces(spark, medium_dir))
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.95 * 2048 * len(group_by_sequence(pieces))


def test_counts_and_packs_all_edge_case_rows(spark):
    df = create_edge_case_documents(spark)
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    count_rows = records(count_tokens(df, path))
    expected = [
        len(ids)
        for ids in encode(
            queries.PACKING_TOKENIZER, [row["text"] for row in count_rows]
        )
    ]
    assert [row["n_tokens"] for row in count_rows] == expected and len(count_rows) == 7
    pieces = [
        piece
        for sequence in group_by_sequence(records(pack_documents(df, path, 1)))
        for piece in sequence
    ]
    assert sorted(piece["length"] - 1 for piece in pieces) == sorted(expected)


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS string) AS text")
    [ids] = encode(queries.COUNTING_TOKENIZER, ["a\N{REPLACEMENT CHARACTER} b"])
    assert values(
        count_tokens(invalid_df, get_tokenizer_path(queries.COUNTING_TOKENIZER)),
        "n_tokens",
        "doc_id",
    ) == [len(ids)]


def test_empty_tables(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert count_tokens(documents(spark, []), path).collect() == []
    assert pack_documents(documents(spark, []), path, 1).collect() == []
