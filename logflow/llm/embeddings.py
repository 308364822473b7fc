"""Near-duplicate vector clustering using p-stable LSH and exact cosine verification.

Pairs are never materialized. Exact duplicates are collapsed into one vector, and a sketch prefilter
separates dissimilar bucket members before any vectors are shuffled. Near-duplicates within half the
maximum angle of a common pivot form a *clique*, whose edges are counted without pairwise comparison.
The rest of a large bucket is compared tile by tile. A pair is counted only in the first hash table
where it collides, so tiles can emit aggregated counts.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logflow.errors import ConfigError, require_positive
from logflow.llm.arrays import run_offsets, rebatch_by_group
from logflow.llm.components import build_star_edges, with_components
from logflow.llm.sieve import ENTRY_SCHEMA, Sieve
from logflow.llm.stable_hashing import HashTables
from logflow.llm.tables import deduplicate_by_id
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

_BATCH_ROWS = 2048
_ROUNDING_TOLERANCE = 1e-9
# Fraction of the false-negative budget allocated to the prefilter; the hash tables get the rest.
_PREFILTER_MISS_RATE = 0.01


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.99,
    tile_rows: int = 256,
    seed: int = 0
) -> DataFrame:
    """Return each vector's ``vec_id``, match count (``n_links``) and smallest connected id (``component_id``).

    Every match has a cosine similarity of at least ``min_cosine`` in double precision. A pair exactly at
    the threshold is found with probability ``recall``, and closer pairs almost surely. Buckets are
    compared in tiles of about ``tile_rows`` vectors per side.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite component, matches nothing.
    Vectors of different dimensions never match each other. Null and duplicate ids are handled as in
    :func:`~logflow.llm.tables.deduplicate_by_id`. Other columns are ignored; empty input returns no rows.
    """
    require_positive(tile_rows=tile_rows)
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ConfigError("min_cosine and recall must lie between 0 and 1")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    content_hash = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    content_hash = when(is_finite & exists(vector, lambda x: x != 0), content_hash)
    hashed = deduplicate_by_id(embeddings, "vec_id").select(
        "vec_id", "embedding", content_hash.alias("content")
    )

    point_aggs = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("vector"),
    )
    points = materialize(
        hashed.filter("content IS NOT NULL").groupBy("content").agg(*point_aggs)
    )
    vector_hashes = materialize(hashed.drop("embedding"))
    lsh, prefilter = _plan_lsh_search(points, min_cosine, recall, seed)
    candidates = _find_candidate_buckets(points, lsh, prefilter)
    points = _with_cliques(points, candidates, min_cosine)
    matches = _assign_tiles(points, candidates, tile_rows).mapInArrow(
        lambda batches: _verify_candidates(batches, lsh, min_cosine),
        "node bigint, root bigint, links bigint",
    )
    return _expand_to_duplicates(
        vector_hashes,
        points,
        materialize(matches.unionByName(_build_clique_edges(points))),
    )


def _plan_lsh_search(
    points: DataFrame, min_cosine: float, recall: float, seed: int
) -> tuple[HashTables, Sieve]:
    """Choose the coarsest buckets the prefilter can handle, and enough hash tables to reach the target recall."""
    num_points = max(points.count(), 1)
    mean_cosine = _mean_cosine(points, num_points)
    miss_rate = (1 - recall) * _PREFILTER_MISS_RATE
    prefilter = Sieve.keeping(min_cosine, 1 - miss_rate, seed)
    collision_rate = prefilter.bearable_strangers(mean_cosine) / num_points
    return (
        HashTables.sized_for(
            collision_rate, mean_cosine, min_cosine, recall + miss_rate, seed
        ),
        prefilter,
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _mean_cosine(points: DataFrame, num_points: int) -> float:
    """Compute the mean pairwise cosine similarity as the squared norm of the mean unit vector."""
    exploded = points.withColumn("norm", sqrt(_dot("vector", "vector"))).select(
        "norm", posexplode("vector")
    )
    sums = exploded.groupBy("pos").agg(F.sum(try_divide("col", "norm")).alias("total"))
    return sums.agg(F.sum((col("total") / num_points) ** 2)).first()[0] or 0.0


def _find_candidate_buckets(
    points: DataFrame, lsh: HashTables, prefilter: Sieve
) -> DataFrame:
    """Return one row per ``node`` in each non-singleton ``bucket``, with its ``table`` and smallest member (``first``).

    Buckets are built from ids and sketches, then prefiltered. A bucket with the same members as one in
    an earlier table is dropped and only increments the earlier bucket's ``votes``.
    """

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        for batch, unit_vectors in _iter_unit_vectors(chunks):
            yield prefilter.entries(
                batch["node"].to_numpy(), unit_vectors, lsh.buckets(unit_vectors)
            )

    candidates = materialize(
        prefilter.sift(
            points.select("node", "vector").mapInArrow(build_entries, ENTRY_SCHEMA)
        )
    )
    buckets = candidates.groupBy("bucket", "table").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("members"),
        F.min("node").alias("first"),
    )
    by_members = buckets.filter("size > 1").groupBy("size", "first", "members")
    unique_buckets = materialize(
        by_members.agg(
            min_by("bucket", "table").alias("bucket"), count("*").alias("votes")
        )
    )
    return materialize(
        salted_join(
            candidates, unique_buckets, "bucket", "node", counted_in="size"
        ).drop("size", "members")
    )


def _with_cliques(
    points: DataFrame, candidates: DataFrame, min_cosine: float
) -> DataFrame:
    """Add each point's ``clique``: the most common ``first`` member of its buckets if close enough, else its own id."""
    votes = (
        candidates.groupBy("node", "first")
        .agg(F.sum("votes").alias("votes"))
        .filter("votes > 1")
        .groupBy("node")
    )
    pivots = materialize(
        votes.agg(max_by("first", struct("votes", "first")).alias("pivot")).filter(
            "pivot != node"
        )
    )
    pivot_vectors = points.selectExpr("node AS pivot", "vector AS centre").join(
        pivots.select("pivot").distinct(), "pivot"
    )
    node_pivots = salted_join(pivots, pivot_vectors, "pivot", "node")
    cosine = try_divide(
        _dot("vector", "centre"),
        sqrt(_dot("vector", "vector") * _dot("centre", "centre")),
    )
    is_near_pivot = cosine.between(
        math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE, 1 + _ROUNDING_TOLERANCE
    )
    clique = when(is_near_pivot, col("pivot")).otherwise(col("node"))
    return materialize(
        points.join(node_pivots, "node", "left").select(
            *points.columns, clique.alias("clique")
        )
    )


def _build_clique_edges(points: DataFrame) -> DataFrame:
    """Return each point's matches within its clique, in the output schema of :func:`_verify_candidates`."""
    clique_aggs = (
        F.min("node").alias("root"),
        F.sum("copies").alias("vectors"),
        count("*").alias("size"),
    )
    cliques = materialize(points.groupBy("clique").agg(*clique_aggs).filter("size > 1"))
    joined = salted_join(points, cliques, "clique", "node", counted_in="size")
    return joined.selectExpr("node", "root", "vectors - copies AS links")


def _assign_tiles(
    points: DataFrame, candidates: DataFrame, tile_rows: int
) -> DataFrame:
    """Replicate the vectors of multi-clique buckets to every ``tile`` they belong to.

    A tile compares two blocks of a bucket (``side`` 1 and 2), or one block with itself (``side`` 0). The
    bucket's largest clique occupies the last blocks, which need no comparison with each other.
    """
    labelled = candidates.join(points.select("node", "clique"), "node")
    by_bucket = labelled.groupBy("bucket", "clique").count().groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        F.sum("count").alias("size"), F.max(struct("count", "clique")).alias("largest")
    )
    mixed_buckets = materialize(mixed_buckets.filter("size > largest.count"))

    rest_blocks, clique_blocks = (
        ceil(expr(size) / tile_rows)
        for size in ("size - largest.count", "largest.count")
    )
    in_largest_clique = expr("clique = largest.clique")
    node_hash = xxhash64("node")
    other_block = col("other")
    block = when(
        in_largest_clique, rest_blocks + pmod(node_hash, clique_blocks)
    ).otherwise(pmod(node_hash, rest_blocks))
    blocks_to_compare = sequence(
        lit(0),
        when(in_largest_clique, rest_blocks).otherwise(rest_blocks + clique_blocks) - 1,
    )
    tile = least(block, other_block) * (rest_blocks + clique_blocks) + greatest(
        block, other_block
    )
    side = when(block < other_block, 1).when(block > other_block, 2).otherwise(0)
    return (
        salted_join(candidates, mixed_buckets, "bucket", "node", counted_in="size")
        .join(points, "node")
        .withColumn("other", explode(blocks_to_compare))
        .select(
            "bucket",
            tile.alias("tile"),
            side.alias("side"),
            "table",
            "node",
            "clique",
            "copies",
            "vector",
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], lsh: HashTables, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Check exact cosines and yield, per batch, each matched node's new match count and smallest connected node."""
    for batch, unit_vectors in _iter_unit_vectors(
        rebatch_by_group(batches, ["bucket", "tile"], _BATCH_ROWS)
    ):
        nodes, copies, sides, tables = (
            batch[name].to_numpy() for name in ("node", "copies", "side", "table")
        )
        cliques = batch["clique"].to_numpy()
        unique_nodes, first_rows, node_indices = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        chunks = np.array_split(first_rows, math.ceil(len(first_rows) / _BATCH_ROWS))
        bucket_keys = np.concatenate(
            [lsh.buckets(unit_vectors[chunk]) for chunk in chunks]
        )
        match_counts = np.zeros(len(unique_nodes), np.int64)
        stars = [(nodes[:0], nodes[:0])]

        for start, end in pairwise(
            run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy()).tolist()
        ):
            middle = start + np.searchsorted(sides[start:end], 2)
            left = slice(start, middle)
            right = slice(middle if sides[start] else start, end)
            src, dst = np.nonzero(
                unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            )
            is_valid = (src + left.start < dst + right.start) & (
                cliques[left][src] != cliques[right][dst]
            )
            src, dst = _filter_unseen_pairs(
                node_indices[left][src[is_valid]],
                node_indices[right][dst[is_valid]],
                bucket_keys[:, : tables[start]],
            )
            if len(src):
                np.add.at(match_counts, src, copies[first_rows[dst]])
                np.add.at(match_counts, dst, copies[first_rows[src]])
                stars.append(build_star_edges(src, dst))

        leaves, root_indices = build_star_edges(*map(np.concatenate, zip(*stars)))
        roots = unique_nodes.copy()
        roots[leaves] = unique_nodes[root_indices]
        yield pa.record_batch(
            {"node": unique_nodes, "root": roots, "links": match_counts}
        ).filter(match_counts > 0)


def _filter_unseen_pairs(
    src: np.ndarray, dst: np.ndarray, earlier_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that did not collide in any earlier hash table."""
    for bucket_keys in earlier_keys.T:
        if not len(src):
            break
        is_unseen = bucket_keys[src] != bucket_keys[dst]
        src, dst = src[is_unseen], dst[is_unseen]
    return src, dst


def _iter_unit_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by ``vector`` dimension and yield each group's rows with a matrix of its L2-normalised vectors."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = rows["vector"].flatten().to_numpy().reshape(-1, dim).astype(float)
            # Rescale first to avoid overflow or underflow when squaring the components.
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _expand_to_duplicates(
    vector_hashes: DataFrame, points: DataFrame, matches: DataFrame
) -> DataFrame:
    """Propagate each distinct vector's results to its exact duplicates, which also match each other."""
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(
        points.drop("vector"), matches.filter("node != root").drop("links")
    )
    components = components.join(match_counts, "node", "left").selectExpr(
        "content",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "component_id",
    )
    valid_hashes = vector_hashes.filter("content IS NOT NULL")
    valid_rows = salted_join(
        valid_hashes, materialize(components), "content", "vec_id", counted_in="copies"
    )
    invalid_rows = vector_hashes.filter("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.select(*invalid_rows.columns).unionByName(invalid_rows)
