"""Near-duplicate detection using MinHash signatures, an LSH forest, and exact verification on full shingle sets.

1. All documents with identical shingle sets are collapsed into a single node.
2. The forest generates candidate node pairs. Pairs whose set sizes or signatures rule out a match are dropped.
3. Each node's two best candidate pairs are verified. This connects almost every cluster with a number of
   comparisons linear in the cluster size.
4. The remaining pairs are verified only if their nodes are still in different components. Where a root bucket
   was too large to pair exhaustively, an exact search (`bridges`) supplies the missing pairs.

This covers every near-duplicate pair whose nodes share a root. With 32 trees, a pair with a similarity of exactly
0.75 shares no root with probability (1 - 0.75^4)^32, or 5 in a million; at 0.8 it is 5 in 100 million.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from xxhash import xxh3_128_digest

from gatewind.llm.batches import (
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    iter_text_chunks,
)
from gatewind.llm.bridges import find_cross_component_candidates
from gatewind.llm.components import connected_components
from gatewind.llm.lsh_forest import search_forest
from gatewind.llm.minhash import (
    LABEL_BITS,
    LABELS_PER_WORD,
    build_shingle_sets,
    signatures,
)
from gatewind.llm.rows import (
    broadcast_if_small,
    filter_kept_documents,
    null_to_empty,
    row_key,
)
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.sources.scratch import materialize

# Prune a pair if its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH forest parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    region_size: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.trees, self.region_size) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"all settings must be positive, and the percentage at most 100: {self}"
            )


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components based on the Jaccard similarity of their shingle sets.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept`.

    Null texts and texts without words match nothing, texts shorter than a shingle form a single shingle, and long
    texts are never truncated. The similarity threshold is inclusive. Exactly one row per cluster is kept, even
    when the input has duplicate rows. Null ids sort last. Empty input returns an empty DataFrame.
    """
    return _compute_dedup_results(docs, config).selectExpr(
        "key.id AS doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as kept, preserving all input columns."""
    return filter_kept_documents(docs, _compute_dedup_results(docs, config))


def _compute_dedup_results(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed_docs = docs.select(row_key(), null_to_empty("text"))
    # Materialize so that row ids stay stable if a lost task is recomputed.
    sort_key_expr = "struct(key.id IS NULL AS no_id, key.id AS doc_id, key.hash, monotonically_increasing_id() AS row)"
    doc_signatures = materialize(
        _compute_signatures(keyed_docs, config).withColumn(
            "holder", expr(sort_key_expr)
        ),
        "signatures",
    )
    distinct_sets = (
        doc_signatures.filter("size > 0")
        .groupBy("digest")
        .agg(expr("min(struct(holder, key, size, signature)) AS set"))
    )
    nodes = materialize(
        distinct_sets.selectExpr("digest", "set.holder.row AS node", "set.*"), "sets"
    )

    clustered_nodes = _with_component(
        nodes, "node", _find_components(keyed_docs, nodes, config)
    )
    representatives = clustered_nodes.groupBy("node_component").agg(
        F.min("holder").alias("keeper")
    )
    representative_by_digest = clustered_nodes.select("digest", "node_component").join(
        with_optimizer_barrier(representatives), "node_component"
    )
    return doc_signatures.join(representative_by_digest, "digest", "left").selectExpr(
        "key",
        "size AS n_shingles",
        "coalesce(keeper, holder).doc_id AS component_id",
        "coalesce(keeper, holder).row = holder.row AS kept",
    )


def _find_components(
    keyed_docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidates = search_forest(nodes, config.region_size)
    pairs = materialize(
        _filter_candidate_pairs(candidates.pairs, nodes, config), "pairs"
    )
    candidate_nodes = (
        pairs.selectExpr("explode(array(a, b)) AS node")
        .union(candidates.crowded)
        .distinct()
    )
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node").select("key", "node"), "involved"
    )
    texts = materialize(
        keyed_docs.join(broadcast_if_small(candidate_keys), "key")
        .groupBy("node")
        .agg(F.min("text").alias("text")),
        "texts",
    )

    initial_components = connected_components(
        materialize(
            _verify_pairs(_select_best_pairs(pairs, config), texts, config), "links"
        )
    )
    cross_component_pairs = _with_component(
        _with_component(pairs, "a", initial_components), "b", initial_components
    ).filter("a_component != b_component")
    overflow_nodes = broadcast_if_small(candidates.crowded)
    overflow_texts = _with_component(
        texts.join(overflow_nodes, "node"), "node", initial_components
    )
    bridge_pairs = find_cross_component_candidates(
        _build_postings(overflow_texts, config), config.percent
    )
    # Skip pairs where both nodes are in oversized buckets, since the exact search already covers them.
    lsh_pairs = cross_component_pairs.selectExpr(
        "a", "b", "explode(array(a, b)) AS node"
    ).join(overflow_nodes, "node", "left_anti")
    remaining_pairs = materialize(
        lsh_pairs.select("a", "b").union(bridge_pairs).distinct(), "pairs"
    )
    return connected_components(
        materialize(
            _verify_pairs(remaining_pairs, texts, config).union(initial_components),
            "links",
        )
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a `<node_col>_component` column with the component id of the node in `node_col`."""
    component_col = f"{node_col}_component"
    return df.join(
        broadcast_if_small(components.toDF(node_col, component_col)), node_col, "left"
    ).withColumn(component_col, coalesce(component_col, node_col))


def _compute_signatures(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], config.shingle_words)
            signature_matrix = signatures(shingle_sets, config.trees)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    "signature": to_list_array(
                        signature_matrix.ravel(),
                        np.arange(len(shingle_sets) + 1) * config.trees,
                    ),
                }
            )

    return map_batches(
        keyed_docs,
        compute_minhashes,
        "key struct<id: long, hash: long>, size long, digest binary, signature array<long>",
    )


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose set sizes and signatures allow a match, adding their similarity `estimate`."""
    for side in ("a", "b"):
        pairs = pairs.join(
            nodes.selectExpr(
                f"node AS {side}", f"struct(size, signature) AS {side}_set"
            ),
            side,
        )
    n_labels = config.trees * LABELS_PER_WORD
    # Unequal labels differ in half their bits on average.
    hamming_distance_expr = " + ".join(
        f"bit_count(a_set.signature[{i}] ^ b_set.signature[{i}])"
        for i in range(config.trees)
    )
    min_estimate = config.percent / 100 - _STANDARD_ERRORS * 0.5 / math.sqrt(n_labels)
    return (
        pairs.filter(
            f"100 * least(a_set.size, b_set.size) >= {config.percent} * greatest(a_set.size, b_set.size)"
        )
        .selectExpr(
            "a",
            "b",
            f"1 - ({hamming_distance_expr}) / {n_labels * LABEL_BITS // 2} AS estimate",
        )
        .filter(col("estimate") >= min_estimate)
    )


def _select_best_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node with its highest-estimate partner and the lowest-id partner whose estimate meets the threshold."""
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (node, partner)", "estimate"
    )
    likely_match_expr = f"IF(100 * estimate >= {config.percent}, partner, NULL)"
    best_partners = directed_pairs.groupBy("node").agg(
        expr(
            f"array(max(struct(estimate, partner)).partner, min({likely_match_expr})) AS chosen"
        )
    )
    best_pairs = best_partners.selectExpr(
        "node", "explode(array_compact(chosen)) AS partner"
    )
    return materialize(
        best_pairs.selectExpr(
            "greatest(node, partner) AS a", "least(node, partner) AS b"
        ).distinct(),
        "pairs",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter materialized pairs to those whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(a_shingles: np.ndarray, b_shingles: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(a_shingles, b_shingles, assume_unique=True))
        return 100 * n_shared >= config.percent * (
            len(a_shingles) + len(b_shingles) - n_shared
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                sum(
                    pc.binary_length(batch[text_col]).to_numpy()
                    for text_col in ("a_text", "b_text")
                )
            ):
                shingle_sets = (
                    build_shingle_sets(batch[text_col][row_slice], config.shingle_words)
                    for text_col in ("a_text", "b_text")
                )
                yield batch[row_slice].select(["a", "b"]).filter(
                    list(map(meets_threshold, *shingle_sets))
                )

    text_pairs = (
        texts.toDF("a", "a_text")
        .join(broadcast_if_small(pairs), "a")
        .join(texts.toDF("b", "b_text"), "b")
    )
    return map_batches(text_pairs, verify_batches, "a long, b long")


def _build_postings(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], config.shingle_words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets(list(map(len, shingle_sets))),
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "component": chunk["node_component"],
                    "shingles": shingles,
                }
            )

    node_shingles = map_batches(
        texts, extract_shingles, "node long, component long, shingles array<long>"
    )
    return node_shingles.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
