"""Candidate generation for an exact set similarity join across components, using prefix, position and parity filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from gatewind.operators.hints import with_optimizer_barrier
from gatewind.sources.scratch import materialize

# Number of 64-bit words in a set's parity bitmap.
_PARITY_WORDS = 16


def find_cross_component_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Return cross-component candidate pairs `a` > `b`, including all with Jaccard similarity of at least `percent`.

    `postings` has one row per `node` and `shingle`, with the node's `component` and the `size` of its shingle set.

    Only shingles that occur in multiple components can be shared. Each set sorts those by ascending frequency.
    The overlap of two sets is bounded by the length of either list from their first shared shingle onwards.
    This bounds the size of a matching set, stored as the entry's `capacity`. Sets with enough unshared shingles
    are pruned entirely, and the members of a shingle's largest component are never compared with each other.

    Each listed shingle also flips one bit of the set's `parity` bitmap. The Hamming distance between two bitmaps
    is a lower bound on the symmetric difference of their lists, which prunes most pairs just below the threshold.
    """
    prefix_entries = materialize(_build_prefix_entries(postings, percent), "prefixes")
    component_stats = prefix_entries.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        expr("max(struct(n, component)).component AS largest"),
        F.min("smallest").alias("smallest"),
    )
    eligible_entries = with_optimizer_barrier(
        prefix_entries.join(with_optimizer_barrier(shingle_stats), "shingle").filter(
            "capacity >= smallest"
        )
    )
    minority_entries = eligible_entries.filter("component != largest").selectExpr(
        "shingle", "struct(*) AS other"
    )

    hamming_sql = " + ".join(
        f"bit_count(parity[{word}] ^ other.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    pairs = eligible_entries.join(minority_entries, "shingle").filter(
        "component != other.component AND capacity >= other.size AND other.capacity >= size"
        f" AND {100 + percent} * (unlisted + other.unlisted + {hamming_sql}) <= {100 - percent} * (size + other.size)"
    )
    return pairs.selectExpr(
        "greatest(node, other.node) AS a", "least(node, other.node) AS b"
    ).distinct()


def _build_prefix_entries(postings: DataFrame, percent: int) -> DataFrame:
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), expr("min(component) < max(component) AS bridges")
    )
    parity_sql = ", ".join(
        f"bit_xor(IF(pmod(shiftright(shingle, 6), {_PARITY_WORDS}) = {word}, shiftleft(1L, int(shingle & 63)), 0))"
        for word in range(_PARITY_WORDS)
    )
    shingle_lists = (
        postings.join(
            with_optimizer_barrier(shingle_stats.filter("bridges")), "shingle"
        )
        .groupBy("node", "component", "size")
        .agg(
            expr("sort_array(collect_list(struct(n, shingle))).shingle AS shingles"),
            expr("size - count(*) AS unlisted"),
            expr(f"array({parity_sql}) AS parity"),
        )
    )
    prefix_sql = f"slice(shingles, 1, int(greatest(size - unlisted - (size * {percent} + 99) div 100 + 1, 0)))"
    capacity_sql = f"(size - unlisted - position) * {100 + percent} div {percent} - size AS capacity"
    prefix_entries = shingle_lists.selectExpr(
        "*", f"posexplode({prefix_sql}) AS (position, shingle)"
    )
    return prefix_entries.selectExpr(
        "shingle", "node", "component", "size", "unlisted", "parity", capacity_sql
    )
