"""Connected components for graphs of any size, using star contraction.

In each iteration, every task contracts bounded-size blocks of edges locally. If the result is not a star forest,
a large-star and a small-star step follow (Kiveris et al., 2014), converging in a logarithmic number of iterations.
These steps use only map-side aggregation and joins, so no task has to collect a node's full adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gatewind.operators.hints import with_optimizer_barrier
from gatewind.sources.scratch import materialize


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id reachable over the materialized edges `a`, `b`.

    The smallest node of each component is omitted from the output.
    """

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.column_stack([batch["a"], batch["b"]]))
            edge_count += len(batch)
            if edge_count >= edges_per_task:
                yield _compute_local_components(np.concatenate(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield _compute_local_components(np.concatenate(buffer))

    while True:
        partitioned_edges = edges.repartition(edges.count() // edges_per_task + 1)
        contracted_edges = materialize(
            partitioned_edges.mapInArrow(contract_blocks, "a long, b long"), "stars"
        )
        if _is_star_forest(contracted_edges):
            return contracted_edges.toDF("node", "component")
        edges = materialize(_small_star(_large_star(contracted_edges)), "edges")


def _compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find in memory, returning an edge from each non-root node `a` to its component's smallest node `b`."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(
        endpoints := endpoints[parent[endpoints[:, 0]] != parent[endpoints[:, 1]]]
    ):
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[parent[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return with_optimizer_barrier(
        edges.groupBy(col("a").alias(name)).agg(F.min(edges["b"]).alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node to its smallest neighbour."""
    return edges.join(_get_min_neighbours(edges, "b"), "b", "left").selectExpr(
        "a", "coalesce(lowest, b) AS b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_get_min_neighbours(edges, "a"), "a")
        .selectExpr("IF(b = lowest, a, b) AS a", "lowest AS b")
        .distinct()
    )
