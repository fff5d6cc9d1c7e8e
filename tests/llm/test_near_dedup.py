"""Test near-duplicate clustering and its individual stages against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from gatewind.llm.bridges import find_cross_component_candidates
from gatewind.llm.components import connected_components
from gatewind.llm.lsh_forest import search_forest
from gatewind.llm.near_dedup import SimilarityConfig, near_duplicates
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
)
from tests.support import assert_same_rows, create_df, values


def shingles(text):
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_near_duplicate(left, right):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_dedup(docs):
    docs = sorted(docs, key=id_order)
    shingle_sets = [shingles(text) for _, text in docs]
    edges = [
        (i, j)
        for i, j in combinations(range(len(docs)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    ]
    roots = find_connected_components(range(len(docs)), edges)
    return [
        (doc_id, len(shingle_sets[i]), docs[roots[i]][0], roots[i] == i)
        for i, (doc_id, _) in enumerate(docs)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    long_text = generate_text(1, 500).split()
    words = generate_text(2, 104).split()
    boundary = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    short = ["One two", "one  TWO\n", "two one", "É", "é"]
    chain = [" ".join(long_text[start : start + 100]) for start in range(0, 400, 10)]
    # Many variants meet the similarity threshold only with the original, which has the highest ID.
    variants = [
        apply_random_edits(generate_text(3, 110), rng, rng.randint(1, 4))
        for _ in range(250)
    ] + [generate_text(3, 110)]
    shared_prefix = [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 40)}"
        for seed in range(1000, 1120)
    ]
    synthetic = list(
        enumerate(
            boundary
            + short
            + chain
            + variants
            + shared_prefix
            + [generate_text(5, 30)] * 200,
            500,
        )
    )
    docs = (
        read_shared_rows("documents", "doc_id", "text")
        + make_edge_case_documents()
        + synthetic
    )

    rows = near_duplicates(documents(spark, docs)).collect()
    assert_same_rows(rows, brute_force_near_dedup(docs))
    component_by_doc = {row.doc_id: row.component_id for row in rows}
    assert [component_by_doc[doc_id] for doc_id in range(500, 508)] == [
        500,
        500,
        502,
        503,
        503,
        505,
        506,
        507,
    ]
    assert {component_by_doc[doc_id] for doc_id in range(508, 548)} == {508}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_nodes_with_same_root_are_paired_or_flagged_crowded_across_partitions(
    spark, fragmented
):
    rng = random.Random(1)
    roots = [0] * 150 + [rng.randrange(1, 60) for _ in range(200)]
    nodes = [(node, [root, rng.getrandbits(63)]) for node, root in enumerate(roots)]
    result = search_forest(
        create_df(spark, "node long, signature array<long>", nodes), region_size=4
    )
    pairs = set(values(result.pairs, "b", "a"))
    sizes = Counter(roots)

    assert values(result.crowded, "node") == [
        node for node, root in enumerate(roots) if sizes[root] > 4
    ]
    assert pairs >= {
        (i, j)
        for i, j in combinations(range(len(roots)), 2)
        if roots[i] == roots[j] and sizes[roots[i]] <= 4
    }
    assert all(roots[i] == roots[j] for i, j in pairs)
    assert 149 <= sum(roots[i] == 0 for i, _ in pairs) < 3 * 150


def test_candidates_include_all_cross_component_edges_and_no_intra_component_pairs(
    spark,
):
    rng = random.Random(2)
    shingle_sets = [
        set(rng.sample(range(14), rng.randint(1, 12))) | {100 + node}
        for node in range(90)
    ]
    postings = [
        (node, node % 7, len(members), shingle)
        for node, members in enumerate(shingle_sets)
        for shingle in members
    ]
    postings_df = create_df(
        spark, "node long, component long, size long, shingle long", postings
    )
    candidates = set(values(find_cross_component_candidates(postings_df, 75), "b", "a"))
    cross_component_pairs = [
        (i, j) for i, j in combinations(range(90), 2) if i % 7 != j % 7
    ]
    edges = {
        (i, j)
        for i, j in cross_component_pairs
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    }
    assert edges and edges <= candidates < set(cross_component_pairs)


def test_connected_components_when_graph_exceeds_task_edge_limit(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000), 14)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1990, 2012)),
        (3000, 3001),
        (3001, 3000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task=14
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(percent=101)
