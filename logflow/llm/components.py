"""Connected components for graphs of any size, each labelled with its smallest node id.

Edges point from a larger ``node`` to a smaller ``root``. Alternating large-star and small-star steps
(Kiveris et al., 2014) reduce every component to a star in roughly log(diameter) iterations.
The small-star step runs union-find over a whole batch, which contracts at least as much as the standard step.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, pmod, xxhash64

from logflow.llm.arrays import rebatch_by_group
from logflow.session import shuffle_partitions
from logflow.storage.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"
_EDGES_PER_BATCH = 1 << 19


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each ``node``.

    ``edges`` should come from :func:`build_star_edges`, which emits at most one edge per node per batch.
    """
    stars = _small_star(edges)
    while not _has_converged(stars):
        stars = _small_star(_large_star(stars))
    return (
        nodes.join(stars, "node", "left")
        .withColumn("component_id", coalesce("root", "node"))
        .drop("root")
    )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _small_star(edges: DataFrame) -> DataFrame:
    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["node"], _EDGES_PER_BATCH):
            stars = build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
            yield pa.record_batch(list(stars), names=["node", "root"])

    return materialize(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_edges, EDGE_SCHEMA)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root.

    Edges can be heavily skewed towards one root, so the join is salted and each root is looked up once per salt.
    """
    salted = edges.withColumn(
        "share", pmod(xxhash64("node"), shuffle_partitions(edges))
    )
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("further")
    )
    lookup = salted.select("root", "share").distinct().join(min_neighbours, "root")
    return salted.join(lookup, ["root", "share"], "left").select(
        "node", coalesce("further", "root").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, i.e. no node that points to a root has any other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
