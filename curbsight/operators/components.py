"""Connected components by repeated contraction, with a bounded number of edges per task."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators.skew import lookup
from curbsight.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the minimum node id of its ``component``.

    Each partition is contracted locally. Nodes that span partitions link their local components,
    forming a smaller graph that is contracted recursively. Edges are partitioned by a
    pseudo-randomly chosen endpoint, so a long chain shrinks by a constant factor per pass.
    """
    edges = materialize(edges.select("a", "b"))
    n_edges = edges.count()
    n_partitions = max(1, ceil(n_edges / edges_per_task))
    partition_by_a = F.xxhash64("a", F.lit(n_edges)) > F.xxhash64("b", F.lit(n_edges))
    partition_key = F.when(partition_by_a, F.col("a")).otherwise(F.col("b"))
    local_components = edges.repartitionByRange(
        n_partitions, partition_key, "a", "b"
    ).mapInArrow(_contract_edges, "node long, component long")
    if n_partitions == 1:
        return local_components

    local_components = materialize(local_components)
    min_components = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("lowest"))
    )
    links = (
        lookup(local_components, min_components, "node")
        .filter("component != lowest")
        .drop("node")
        .distinct()
    )
    merged = connected_components(links.toDF("a", "b"), edges_per_task).toDF(
        "lowest", "merged"
    )
    return lookup(min_components, materialize(merged), "lowest", "left").select(
        "node", F.coalesce("merged", "lowest").alias("component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = union_components(np.arange(len(nodes)), *node_idx.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``(a, b)``; ``roots`` maps each index to the minimum in its component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        roots = find_roots(roots)
    return roots


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Resolve each index to its root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
