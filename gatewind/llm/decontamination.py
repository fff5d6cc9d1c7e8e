"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Items and documents are tokenized into templates with typed placeholders (`slots`), and their token windows are
joined by hash. Windows that match an item at the same document offset form an alignment. An alignment is valid
only if its slot bindings are consistent: repeated mentions of one name in the item must map to one name in the
document, and distinct names must stay distinct.

Document windows are prefiltered against a fixed-size bitmap of the benchmark's window hashes. Text is never
shuffled; only the matching windows and a few false positives are.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    expr,
    inline,
    lit,
    size,
)

from gatewind.llm.batches import (
    WorkerSingleton,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    iter_text_chunks,
    hash_windows,
)
from gatewind.llm.rows import (
    broadcast_if_small,
    filter_kept_documents,
    null_to_empty,
    row_key,
)
from gatewind.llm.slots import UNITS, WORD, SlotTokenizer, Tokens
from gatewind.sources.scratch import materialize

_BITMAP_BITS = 1 << 26

# A window with placeholders is too generic to match on unless it has at least this many literal tokens.
_MIN_LITERAL_TOKENS = 3

_WINDOW_SCHEMA = (
    "key struct<id: long, hash: long>, window long, start long, token_values array<long>, "
    "token_kinds array<tinyint>, n_tokens long, n_plain long"
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding that a document contains a benchmark item. All lengths are in tokens."""

    window: int = 8
    """Size of the joined windows. A shorter item forms a single window."""
    shortest_item: int = 5
    """Minimum item length. Shorter items are skipped because they match by chance."""
    covered: int = 13
    """Minimum number of item tokens covered by matching windows, capped at half the item's length."""
    identical: int = 8
    """Minimum number of covered tokens that are unchanged, capped at the item's number of non-slot tokens."""
    consistency: float = 0.75
    """Minimum ratio of an alignment's distinct slot values, on the side with fewer, to its distinct bindings."""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `coverage` (the fraction of the item's tokens that matched) and
    `reparameterised` (whether some of those tokens matched only with different slot values).
    """
    matches = _match_benchmark_items(docs, benchmark, criteria)
    return matches.selectExpr(
        "key.id AS doc_id", "item.id AS item_id", "coverage", "reparameterised"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Flag the documents that contain a benchmark item.

    Returns one row per input row: `doc_id`, `contaminated`, `n_items`, and the `item_id`, `coverage` and
    `reparameterised` of the item with the highest coverage, breaking ties by smallest id. For a clean document
    the last three are null, 0 and false.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate documents and
    null ids each get their own result, and a duplicate item counts once. With an empty benchmark every
    document is clean. An empty corpus returns an empty DataFrame.
    """
    best_match = expr(
        "min(struct(-coverage AS lack, item.id AS item_id, reparameterised)) AS best"
    )
    matches_by_doc = (
        _match_benchmark_items(docs, benchmark, criteria)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select(row_key())
        .join(matches_by_doc, "key", "left")
        .selectExpr(
            "key.id AS doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(-best.lack, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` flags as contaminated, preserving all columns."""
    return filter_kept_documents(
        docs,
        _match_benchmark_items(docs, benchmark, criteria).select(
            "key", lit(False).alias("kept")
        ),
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    shared_tokenizer = WorkerSingleton(docs.sparkSession, SlotTokenizer, UNITS)
    item_windows = materialize(
        _build_item_windows(benchmark, shared_tokenizer, criteria), "benchmark_windows"
    )
    item_lookup = item_windows.selectExpr(
        "window",
        "key AS item",
        "start AS item_start",
        "token_values AS item_values",
        "token_kinds",
        "n_tokens",
        "n_plain",
    )
    doc_windows = _build_document_windows(docs, shared_tokenizer, item_windows).select(
        "window", "key", "start", "token_values"
    )
    pair_columns = ["key", "item", "n_tokens", "n_plain"]

    aligned_tokens = doc_windows.join(
        broadcast_if_small(item_lookup), "window"
    ).selectExpr(
        *pair_columns,
        "start - item_start AS shift",
        f"""explode(transform(item_values, (theirs, i) -> named_struct(
            'at', item_start + i, 'is_slot', token_kinds[i] != {WORD}, 'theirs', theirs, 'ours', token_values[i]
        ))) AS token""",
    )
    # The collected set is bounded: an alignment has at most one entry per item token.
    alignments = aligned_tokens.groupBy(*pair_columns, "shift").agg(
        collect_set("token").alias("tokens")
    )
    bindings_sql = "transform(filter(tokens, t -> t.is_slot), t -> struct(t.theirs AS theirs, t.ours AS ours))"
    consistent_alignments = alignments.withColumn(
        "bindings", array_distinct(expr(bindings_sql))
    ).filter(
        "least(size(array_distinct(bindings.theirs)), size(array_distinct(bindings.ours)))"
        f" >= {criteria.consistency} * size(bindings)"
    )

    tokens_by_pair = consistent_alignments.select(
        *pair_columns, inline("tokens")
    ).groupBy(*pair_columns)
    match_counts = tokens_by_pair.agg(
        expr("size(collect_set(at)) AS covered"),
        expr("size(collect_set(IF(ours = theirs, at, NULL))) AS identical"),
    )
    meets_thresholds = f"covered >= least({criteria.covered}, n_tokens / 2) AND identical >= least({criteria.identical}, n_plain)"
    return match_counts.filter(meets_thresholds).selectExpr(
        "key",
        "item",
        "covered / n_tokens AS coverage",
        "identical < covered AS reparameterised",
    )


def _build_item_windows(
    benchmark: DataFrame,
    shared_tokenizer: WorkerSingleton,
    criteria: ContaminationCriteria,
) -> DataFrame:
    def extract_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = shared_tokenizer.get().read(chunk["text"])
            for width in range(
                min(criteria.shortest_item, criteria.window), criteria.window + 1
            ):
                for windows in _iter_windows(
                    chunk["key"],
                    tokens,
                    width,
                    lambda hashes: np.ones(len(hashes), bool),
                ):
                    yield windows.filter(
                        np.minimum(windows["n_tokens"].to_numpy(), criteria.window)
                        == width
                    )

    return map_batches(
        benchmark.select(row_key("item_id"), null_to_empty("text")),
        extract_item_windows,
        _WINDOW_SCHEMA,
    )


def _build_document_windows(
    docs: DataFrame, shared_tokenizer: WorkerSingleton, item_windows: DataFrame
) -> DataFrame:
    """Return the document windows that pass the bitmap prefilter and so may match an item window."""
    widths = sorted(item_windows.agg(collect_set(size("token_values"))).first()[0])
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(item_windows))

    def may_match(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (_BITMAP_BITS - 1)
        return (bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1

    def extract_document_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = shared_tokenizer.get().read(chunk["text"])
            for width in widths:
                yield from _iter_windows(chunk["key"], tokens, width, may_match)

    return map_batches(
        docs.select(row_key(), null_to_empty("text")),
        extract_document_windows,
        _WINDOW_SCHEMA,
    )


def _build_bitmap(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each window hash. Collects at most one row per bitmap word."""
    windows_by_word = item_windows.groupBy(
        expr(f"shiftright(window & {_BITMAP_BITS - 1}, 6) AS word")
    )
    nonzero_words = windows_by_word.agg(
        expr("bit_or(shiftleft(1L, int(window & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _iter_windows(
    keys: pa.Array,
    tokens: Tokens,
    width: int,
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield each token view's windows that pass `hash_filter`, skipping those unchanged from the previous view."""
    token_counts = np.diff(tokens.offsets)
    non_slot_counts = np.diff(sizes_to_offsets(tokens.kinds == WORD)[tokens.offsets])
    prev_hashes = None
    for view, is_placeholder in tokens.views():
        hashes = hash_windows(view, width)
        starts = (
            np.arange(len(hashes))
            if prev_hashes is None
            else np.flatnonzero(hashes != prev_hashes)
        )
        starts = starts[hash_filter(hashes[starts]).astype(bool)]
        prev_hashes = hashes
        row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
        token_indices = starts[:, None] + np.arange(width)
        placeholder_counts = is_placeholder[token_indices].sum(axis=1)
        is_valid = (starts + width <= tokens.offsets[row_indices + 1]) & (
            placeholder_counts <= max(width - _MIN_LITERAL_TOKENS, 0)
        )
        starts = starts[is_valid]
        row_indices = row_indices[is_valid]
        token_indices = token_indices[is_valid].ravel()
        window_offsets = np.arange(len(starts) + 1) * width
        yield pa.record_batch(
            {
                "key": keys.take(row_indices),
                "window": hashes[starts].view(np.int64),
                "start": starts - tokens.offsets[row_indices],
                "token_values": to_list_array(
                    tokens.values[token_indices].view(np.int64), window_offsets
                ),
                "token_kinds": to_list_array(
                    tokens.kinds[token_indices].view(np.int8), window_offsets
                ),
                "n_tokens": token_counts[row_indices],
                "n_plain": non_slot_counts[row_indices],
            }
        )
