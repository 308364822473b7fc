"""Tests for the Feistel permutation and the shard assignment built on it."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql.functions import col, collect_list, lit

from logflow.llm.permutation import permute_index
from logflow.llm.queries import shuffled_shards
from logflow.llm.sharding import assign_shards, get_shard_position, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    create_edge_case_documents,
)
from tests.support import read_parquet_rows, records, read_table_rows


def test_permutation_is_bijective_for_square_and_non_square_sizes(spark):
    counts_df = spark.range(1, 130).union(spark.range(10_001, 10_002)).toDF("count")
    indices_df = counts_df.selectExpr(
        "count", "explode(sequence(0, count - 1)) AS number"
    )
    permutations_df = indices_df.groupBy("count").agg(
        collect_list(permute_index(col("number"), col("count"), lit(3)))
    )
    for count, permutation in permutations_df.collect():
        assert sorted(permutation) == list(range(count))


def test_permutations_are_uncorrelated_with_input_order_and_across_keys(spark):
    permuted_cols = (permute_index(col("id"), lit(5000), lit(key)) for key in (1, 2))
    correlations = np.corrcoef(
        np.array(spark.range(5000).select("id", *permuted_cols).collect()).T
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_shard_positions_ignore_partitioning_and_derive_from_row_number(spark):
    docs_df = documents(
        spark,
        [
            {"doc_id": n**3 - 999, "text": EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]}
            for n in range(203)
        ],
    )
    assignments = records(assign_shards(docs_df, 7, seed=5), "doc_id")
    assert assignments == records(
        assign_shards(docs_df.repartition(3), 7, seed=5), "doc_id"
    )
    expected = records(
        spark.range(203).withColumns(get_shard_position(col("id"), 203, 7, seed=5)),
        "id",
    )
    assert [
        {"id": row["row_number"], "shard": row["shard"], "slot": row["slot"]}
        for row in assignments
    ] == expected


def test_manifest_has_balanced_shards_with_contiguous_slots(spark, small_dir):
    manifest_df = shuffled_shards(spark, small_dir)
    rows = records(manifest_df)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    assert not uses_python_udf(manifest_df)
    assert sorted(row["slot"] * 16 + row["shard"] for row in rows) == list(
        range(len(texts))
    )
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_written_shards_are_in_slot_order(spark, output):
    write_shards(
        assign_shards(documents(spark, ["same"] * 50), 2), output, rows_per_part=10
    )
    for shard in (0, 1):
        parts = sorted(Path(output, f"shard={shard}").iterdir())
        assert [
            row["slot"] for part in parts for row in read_parquet_rows(part)
        ] == list(range(25))


def test_handles_edge_case_and_empty_inputs(spark):
    rows = records(assign_shards(create_edge_case_documents(spark), 2), "doc_id")
    assert [row["doc_id"] for row in rows] == [1, 2, 3]
    assert Counter(row["shard"] for row in rows) == {0: 2, 1: 1}
    assert (
        rows[1]["text"] == "second text"
        and rows[1]["_block"] == rows[1]["`quoted`"] == "theirs"
    )
    assert assign_shards(documents(spark, []), 2).collect() == []
