"""Connected components by graph contraction, with a bounded number of edges per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize, register_module_by_value

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`: two distinct integers) to the smallest node id in its `component`.

    Components are first found within each partition. Local components that share a node form a smaller
    graph, which is solved recursively. Edges are range-partitioned by node, so with locality-preserving
    ids the graph shrinks by orders of magnitude at each level, regardless of path length.
    """
    canonical_edges = edges.select(
        F.greatest("a", "b").cast("long").alias("a"),
        F.least("a", "b").cast("long").alias("b"),
    )
    edges = materialize(canonical_edges, "edges")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    labelled_nodes = edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
        _find_local_components, "node long, component long"
    )
    local_components = materialize(labelled_nodes, "parts")
    if num_partitions == 1:
        return local_components

    min_labels = local_components.groupBy("node").agg(F.min("component").alias("b"))
    contracted_edges = (
        local_components.join(min_labels, "node")
        .select(F.col("component").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )
    merged_components = connected_components(
        contracted_edges, edges_per_task
    ).withColumnRenamed("node", "b")
    return min_labels.join(merged_components, "b", "left").select(
        "node", F.coalesce("component", "b").alias("component")
    )


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component, given an array of endpoint pairs.

    Uses vectorized union-find: attach each edge's larger root to the smaller and compress paths until no edge spans two trees.
    """
    root = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return root


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_chunks = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_chunks:
        nodes, endpoints = np.unique(np.concatenate(edge_chunks), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(endpoints.reshape(-1, 2), len(nodes))
                ],
            }
        )
