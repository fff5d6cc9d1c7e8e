"""Candidate pair generation using an LSH forest (Bawa et al., 2005) over MinHash signatures.

Each 64-bit signature word is the root of one tree, and the next word is the path below it. A tree is represented
as a sort order in which entries with a long common label prefix are adjacent. An entry's region is its shortest
prefix, including at least the root, shared by at most `region_size` entries. The depth is therefore adaptive:
shallow where entries are sparse and deep where they are dense. Each entry is paired with all other entries in
its region and with its two neighbours under the same root.

All trees are range-partitioned and sorted together, so even a heavily skewed root is spread across many tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gatewind.llm.minhash import LABEL_BITS, LABELS_PER_WORD
from gatewind.sources.scratch import materialize

# Scan result types: a candidate pair, a node in an oversized root bucket, or an entry at a partition boundary.
_PAIR, _CROWDED, _EDGE = range(3)

_ENTRY = ["root", "path", "node"]
_ROOT, _PATH, _NODE = range(3)
_FINDINGS = "role tinyint, root long, path long, node long, partner long"


class Candidates(NamedTuple):
    """The result of an LSH forest search."""

    pairs: DataFrame
    """Distinct node pairs, with `a` greater than `b`."""
    crowded: DataFrame
    """Each `node` in a root bucket too large to pair exhaustively."""


def search_forest(nodes: DataFrame, region_size: int) -> Candidates:
    """Search materialized `node` and `signature` rows. Two nodes sharing a root are paired or both in `crowded`."""
    entries = nodes.selectExpr(
        "node", "signature", "posexplode(signature) AS (tree, word)"
    ).selectExpr(
        "xxhash64(tree, word) AS root",
        "signature[(tree + 1) % size(signature)] AS path",
        "node",
    )
    # Break ties differently in each tree so that equal entries get different neighbours.
    sort_keys = ["root", "path", xxhash64("node", "root")]

    def scan_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_partition(batches, region_size)

    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partition_results = materialize(
        sorted_entries.mapInArrow(scan_trees, _FINDINGS), "forest"
    )
    # Co-locate and rescan the entries on both sides of each partition boundary.
    boundary_entries = (
        partition_results.filter(f"role = {_EDGE}")
        .select(*_ENTRY)
        .repartition("root")
        .distinct()
    )
    all_results = partition_results.union(
        boundary_entries.sortWithinPartitions(*sort_keys).mapInArrow(
            scan_trees, _FINDINGS
        )
    )

    pair_exprs = ["greatest(node, partner) AS a", "least(node, partner) AS b"]
    candidates = materialize(
        all_results.filter(f"role != {_EDGE}")
        .selectExpr("role", *pair_exprs)
        .distinct(),
        "candidates",
    )
    return Candidates(
        candidates.filter(f"role = {_PAIR}").select("a", "b"),
        candidates.filter(f"role = {_CROWDED}").selectExpr("a AS node"),
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], region_size: int
) -> Iterator[pa.RecordBatch]:
    head = tail = np.zeros((0, len(_ENTRY)), np.int64)
    for batch in batches:
        batch_entries = np.column_stack([batch[name] for name in _ENTRY])
        entries = np.concatenate([tail, batch_entries])
        head = np.concatenate([head, batch_entries[:region_size]])[:region_size]
        tail = entries[-region_size:]
        yield from _pair_neighbours(entries, region_size)
    if len(head):
        boundary_entries = np.concatenate(
            [
                head[head[:, _ROOT] == head[0, _ROOT]],
                tail[tail[:, _ROOT] == tail[-1, _ROOT]],
            ]
        )
        yield _build_result_batch(_EDGE, **dict(zip(_ENTRY, boundary_entries.T)))


def _pair_neighbours(entries: np.ndarray, region_size: int) -> Iterator[pa.RecordBatch]:
    nodes = entries[:, _NODE]
    adjacent_depth = _common_prefix_depth(entries)
    # A prefix shared by region_size + 1 consecutive entries exceeds the size limit, so their regions must be deeper.
    padding = np.full(region_size, -1)
    overflow_depth = sliding_window_view(
        np.concatenate([padding, adjacent_depth, padding]), region_size
    ).min(axis=1)
    region_depth = sliding_window_view(overflow_depth, region_size + 1).max(axis=1) + 1
    yield _build_result_batch(_CROWDED, node=nodes[region_depth > 0])

    shared_depth = adjacent_depth
    for offset in range(1, max(region_size, 2)):
        pair_indices = np.flatnonzero(
            shared_depth >= (0 if offset == 1 else region_depth[: len(shared_depth)])
        )
        yield _build_result_batch(
            _PAIR, node=nodes[pair_indices], partner=nodes[pair_indices + offset]
        )
        shared_depth = np.minimum(shared_depth[:-1], adjacent_depth[offset:])


def _common_prefix_depth(entries: np.ndarray) -> np.ndarray:
    """Return the number of leading path labels each entry shares with the next, or -1 if their roots differ."""
    path_xor = (entries[1:, _PATH] ^ entries[:-1, _PATH]).view(np.uint64)
    n_shared_labels = sum(
        (path_xor >> np.uint64(LABEL_BITS * i) == 0).astype(int)
        for i in range(LABELS_PER_WORD)
    )
    return np.where(entries[1:, _ROOT] == entries[:-1, _ROOT], n_shared_labels, -1)


def _build_result_batch(role: int, **columns: np.ndarray) -> pa.RecordBatch:
    n_rows = len(columns["node"])
    all_columns = {
        name: columns.get(name, pa.nulls(n_rows, pa.int64()))
        for name in (*_ENTRY, "partner")
    }
    return pa.record_batch({"role": np.full(n_rows, role, np.int8), **all_columns})
