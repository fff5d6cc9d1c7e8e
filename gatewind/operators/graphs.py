"""Graph algorithms built on iterative joins. Lineage is truncated by writing to the shared checkpoint directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatewind.sources.scratch import materialize

_ITERATIONS_PER_WRITE = 5

# SQL literal for the ID of the virtual node that `page_rank` uses to redistribute dangling node scores uniformly.
_DANGLING_POOL_NODE = "''"


def find_roots(
    nodes: DataFrame, node_col: str, parent_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each node's root by following parent links until the parent is null or unknown.

    Returns `node_col`, `parent_col` and `extra_cols`, the same columns of the root node as the `root`
    struct, and the number of hops as `depth`. Both are null if the path reaches a cycle. Pointer jumping
    doubles the distance covered per iteration, so the number of joins is logarithmic in the path length.
    """
    columns = [node_col, parent_col, *extra_cols]

    def advance_pointers(paths: DataFrame) -> DataFrame:
        ancestor_paths = paths.selectExpr(
            f"{node_col} AS _node", "struct(root, depth, is_open) AS ahead"
        )
        extended_paths = (
            paths.filter("is_open")
            .join(ancestor_paths, expr(f"root.{parent_col} = _node"), "left")
            .selectExpr(
                *columns,
                "coalesce(ahead.root, root) AS root",
                "depth + coalesce(ahead.depth + 1, 0) AS depth",
                "coalesce(ahead.is_open, false) AS is_open",
            )
        )
        return paths.filter("NOT is_open").unionByName(extended_paths)

    node_struct = f"struct({', '.join(columns)})"
    paths = nodes.selectExpr(
        *columns,
        f"{node_struct} AS root",
        "0L AS depth",
        f"{parent_col} IS NOT NULL AS is_open",
    )
    prev_unresolved_count = None
    while True:
        paths = materialize(advance_pointers(paths), "walks")
        unresolved_count = paths.filter("is_open").count()
        # Each iteration resolves the shortest remaining acyclic path, so no progress means only cycles remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return paths.selectExpr(
        *columns,
        "IF(is_open, NULL, root) AS root",
        "int(IF(is_open, NULL, depth)) AS depth",
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges with `source`, `target` and `weight`.

    Node IDs must be non-empty strings. Scores start uniform, and dangling nodes (those without outgoing
    edges) redistribute their scores to all nodes. A virtual pool node holds the total dangling score,
    so it is not collected to the driver between iterations. Each aggregation leaves the scores
    partitioned by the next join key, so an iteration needs only one shuffle.
    `edges` is read twice, so it should be materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (source, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("source").agg(expr("sum(weight) AS outgoing")), "nodes"
    )
    uniform_prob = 1 / max(nodes.count(), 1)

    # Each link contributes a `share` of its source's score plus a constant `base`.
    edge_links = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping!r}D * weight / outgoing AS share", "0D AS base"
    )
    pool_links = nodes.selectExpr(
        f"{_DANGLING_POOL_NODE} AS source",
        "source AS target",
        f"{damping * uniform_prob!r}D AS share",
        f"{(1 - damping) * uniform_prob!r}D AS base",
    )
    # Contributions to a dangling node are also added to the pool node.
    recipients = nodes.selectExpr(
        "source AS target",
        f"stack(2, source, 1, {_DANGLING_POOL_NODE}, int(outgoing = 0)) AS (node, credit)",
    )
    grouped_links = (
        edge_links.unionByName(pool_links)
        .join(recipients, "target")
        .groupBy("source", "node")
    )
    agg_exprs = [expr(f"sum(credit * {name}) AS {name}") for name in ("share", "base")]
    links = materialize(grouped_links.agg(*agg_exprs), "links")

    scores = recipients.groupBy("node").agg(
        expr(f"sum(credit) * {uniform_prob!r}D AS score")
    )
    for iteration in range(1, iterations + 1):
        source_scores = scores.withColumnRenamed("node", "source").hint("merge")
        scores = (
            links.join(source_scores, "source")
            .groupBy("node")
            .agg(expr("sum(share * score + base) AS score"))
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores, "scores")
    return scores.filter(f"node != {_DANGLING_POOL_NODE}")
