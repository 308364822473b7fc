"""Tests for SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from logflow.llm import pigeonhole
from logflow.llm.arrays import rebatch_by_group
from logflow.llm.components import EDGE_SCHEMA, with_components
from logflow.llm.embeddings import group_similar_vectors
from logflow.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from logflow.llm.queries import embedding_groups, simhash_groups
from logflow.llm.sieve import Sieve
from logflow.llm.simhash import drop_near_duplicates, group_near_duplicates
from logflow.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    create_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import create_df, records

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    nodes = list(range(len(fingerprints)))
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(nodes, pairs)


def create_fingerprints_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    return spark.createDataFrame(
        pa.table({"node": np.arange(len(signed)), "fingerprint": signed})
    )


def create_embeddings_df(spark, vectors: list):
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return create_df(spark, SCHEMAS["embeddings"], rows)


def find_cosine_similar_pairs(vectors: np.ndarray) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return list(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))))


def test_simhash_query_matches_reference(spark, tmp_path):
    overlapping_texts = [
        " ".join(generate_text(1, 900).split()[4 * step :][:400]) for step in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[generate_text(2, 50)] * 60,
        generate_text(2, 50).upper(),
        generate_text(3, 80_000),
        generate_text(4, 50),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [compute_reference_simhash(text) for text in texts]
    assert records(simhash_groups(spark, str(tmp_path)), "doc_id") == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component,
        }
        for doc_id, component in find_hamming_components(fingerprints, 3).items()
    ]


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_hamming_search_matches_reference_on_skewed_fingerprints(spark, distance):
    rng = random.Random(distance)
    # About half the fingerprints share 40 bits, which produces skewed buckets and unequal thresholds.
    generated = [rng.getrandbits(rng.choice([24, 64])) for _ in range(600)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        generated.append(rng.choice(generated) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(dict.fromkeys(generated))
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(signed)), "fingerprint": signed})
    )
    edges = find_hamming_edges(fingerprints_df, distance, tile_rows=16).collect()
    assert find_connected_components(
        list(range(len(signed))), edges
    ) == find_hamming_components(fingerprints, distance)


def test_hamming_search_shuffle_is_bounded_with_auto_broadcast_disabled(
    spark, work_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    fingerprints_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    assert (
        sum(work_of(lambda: find_hamming_edges(fingerprints_df, 3)).shuffled_bytes)
        < 200 * 50_000
    )


@pytest.mark.parametrize("parts, slots", [(4, 1), (4, 64), (3, 64), (2, 64)])
def test_hamming_search_matches_reference_with_wider_bit_partitions_or_shared_slots(
    spark, monkeypatch, parts, slots
):
    monkeypatch.setattr(pigeonhole, "_MIN_PART_BITS", 64 // parts)
    monkeypatch.setattr(pigeonhole, "_SLOTS", slots)
    rng = random.Random(parts)
    # Give each fingerprint a single variant so that no other edge can mask a missed one.
    originals = [rng.getrandbits(rng.choice([30, 48, 64])) for _ in range(500)]
    variants = [
        original ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 4])))
        for original in originals
    ]
    fingerprints = list(dict.fromkeys(originals + variants))
    edges = find_hamming_edges(
        create_fingerprints_df(spark, fingerprints), 3, tile_rows=2
    ).collect()
    assert find_connected_components(
        list(range(len(fingerprints))), edges
    ) == find_hamming_components(fingerprints, 3)


def test_bit_partitions_widen_before_average_bucket_exceeds_tile_size():
    counts = {
        size: pigeonhole.choose_num_bit_partitions(size, 3, 512)
        for size in (0, 10**7, 10**8, 10**9, 10**10)
    }
    assert list(counts.values()) == [4, 4, 3, 3, 2]
    assert all(size <= 512 * 2 ** (64 // count) for size, count in counts.items())


def test_simhash_grouping_handles_null_ids_duplicate_ids_and_blank_texts(spark):
    input_rows = [
        *((doc_id, generate_text(1, 50)) for doc_id in (None, 5, 5, 7)),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    docs_df = create_df(
        spark,
        SCHEMAS["documents"],
        [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows],
    )
    groups_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert sorted(groups_df.collect()) == [(2, 2), (3, 2), (4, 2), (5, 5), (7, 5)]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    marginal_costs = np.random.default_rng(0).exponential(size=(3, 4, 50)) ** 3
    costs = list(np.cumulative_sum(marginal_costs, axis=1, include_initial=True))
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda choice: sum(c[t + 1, query] for c, t in zip(costs, choice)),
        )


def test_groups_correlated_bits():
    true_groups = np.arange(12) % 3
    correlations = np.where(true_groups[:, None] == true_groups, -0.8, 0.05)
    assert sorted(
        true_groups[group].tolist() for group in group_correlated_bits(correlations, 3)
    ) == [[n] * 4 for n in range(3)]


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure(MULTI_PARTITION_CONF)
    path = random.Random(0).sample(range(300), 300)
    pairs = [
        *zip(path, path[1:]),
        *((leaf, 700) for leaf in range(400, 1000) if leaf != 700),
    ]
    edges_df = create_df(
        spark, EDGE_SCHEMA, [{"node": max(pair), "root": min(pair)} for pair in pairs]
    )
    assert dict(
        with_components(spark.range(1000).toDF("node"), edges_df).collect()
    ) == find_connected_components(range(1000), pairs)


def test_rebatch_splits_at_group_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [3])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], 2)
    ] == [[1] * 5, [2, 2], [3, 3]]


def test_vector_edges_are_counted_once_across_tiles_hash_tables_cliques_and_duplicates(
    spark,
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 32))
    cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(60, size=200)])
    noise = rng.choice([0.02, 0.12, 0.2, 0.25], (350, 1)) * rng.standard_normal(
        (350, 32)
    )
    vectors = (centroids[cluster_ids] + noise).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[[3] * 40], 4 * vectors[200:210]])
    pairs = find_cosine_similar_pairs(vectors)
    groups_df = group_similar_vectors(
        create_embeddings_df(spark, vectors.tolist()), recall=1 - 1e-6, tile_rows=32
    )
    rows = records(groups_df, "vec_id")
    assert [row["n_links"] for row in rows] == np.bincount(
        np.ravel(pairs), minlength=400
    ).tolist()
    assert {
        row["vec_id"]: row["component_id"] for row in rows
    } == find_connected_components(range(400), pairs)


def test_large_near_duplicate_cluster_does_not_double_shuffle_size(spark, work_of):
    random_vectors = np.random.default_rng(2).standard_normal((12_000, 64))
    skewed_vectors = np.where(
        np.arange(12_000)[:, None] % 3 == 1,
        random_vectors[1] + 0.04 * random_vectors,
        random_vectors,
    )
    results = []

    def measure_shuffle_bytes(vectors: np.ndarray) -> int:
        embeddings_df = create_embeddings_df(spark, vectors.tolist())
        return sum(
            work_of(
                lambda: results.append(group_similar_vectors(embeddings_df))
                or results[-1]
            ).shuffled_bytes
        )

    assert measure_shuffle_bytes(skewed_vectors) < 2 * measure_shuffle_bytes(
        random_vectors
    )
    assert results[0].filter("n_links > 0").groupBy(
        "n_links", "component_id"
    ).count().collect() == [(3999, 1, 4000)]


@pytest.mark.parametrize("batch_rows", [10, 2000])
def test_sieve_splits_skewed_bucket_without_losing_edges(batch_rows):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((9, 64))
    cluster_ids = np.zeros(4000, int)
    cluster_ids[::400] = [1, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    vectors = centroids[cluster_ids] + 0.05 * rng.standard_normal((4000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sieve = Sieve.keeping(0.95, 0.9999, seed=0)
    bucket_ids = np.full((batch_rows, 1), 7)
    entries = [
        sieve.entries(nodes, unit_vectors[nodes], bucket_ids)
        for nodes in np.arange(4000).reshape(-1, batch_rows)
    ]

    sub_buckets = (
        pa.Table.from_batches(sieve.sift_sorted(entries))
        .group_by("bucket")
        .aggregate([("node", "list")])
    )
    expected = [
        np.flatnonzero(cluster_ids == cluster_id).tolist() for cluster_id in range(3)
    ]
    assert sorted(map(sorted, sub_buckets["node_list"].to_pylist())) == sorted(expected)


def test_embedding_query_finds_pairs_just_above_threshold_and_none_below(
    spark, tmp_path
):
    planes = np.linalg.qr(np.random.default_rng(1).standard_normal((600, 64, 2)))[0]
    cosines = np.where(np.arange(600) < 500, 0.9501, 0.9499)[:, None]
    rotated_vectors = (
        cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1]
    )
    embeddings_df = create_embeddings_df(
        spark, np.concatenate([planes[:, :, 0], rotated_vectors]).tolist()
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = records(embedding_groups(spark, str(tmp_path)), "vec_id")
    assert sum(not row["kept"] for row in rows[600:1100]) >= 0.97 * 500
    assert not any(row["n_links"] for row in rows[500:600] + rows[1100:])


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    embeddings_df = create_embeddings_df(
        spark, [[1e38, 1e38], [1e-40, 1e-40], [1.0, 1.0, 0.0], *invalid_vectors]
    )
    edge_case_df = embeddings_df.union(embeddings_df).union(
        embeddings_df.replace(list(range(15)), None, "vec_id")
    )
    rows = sorted(
        map(
            tuple,
            group_similar_vectors(with_conflicting_columns(edge_case_df)).collect(),
        )
    )
    assert rows == [
        (0, 1, 0),
        (1, 1, 0),
        *((vec_id, 0, vec_id) for vec_id in range(2, 15)),
    ]


def test_handles_edge_case_and_empty_inputs(spark):
    docs_df = create_edge_case_documents(spark)
    deduplicated = records(
        drop_near_duplicates(
            docs_df.union(docs_df.withColumn("doc_id", docs_df.doc_id + 10))
        ),
        "doc_id",
    )
    assert [(row["doc_id"], row["fingerprint"]) for row in deduplicated] == [
        (1, "theirs"),
        (2, "theirs"),
        (3, "theirs"),
    ]
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert group_similar_vectors(create_embeddings_df(spark, [])).collect() == []
