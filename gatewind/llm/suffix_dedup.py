"""Exact substring deduplication using a suffix array built with prefix-free parsing.

1. Parse texts into phrases (`prefix_free`). Identical windows belong to phrases with the same closing trigger.
2. Group phrases by trigger fingerprint. A singleton group contains no duplicates. Among phrases whose windows
   have the same 64-bit fingerprint, all but the earliest are duplicates. This resolves the interior of every
   duplicated passage without shuffling its text, which makes the method cheap for repetitive corpora.
3. If several phrases remain in a group, they are marked as contested. Spark sorts them into the suffix array of
   the parse, and each task combines its range with the suffix array of the phrases in that range. Identical
   windows are then adjacent.
4. Resolve windows that may have duplicates in another range with a final grouping on their bytes.

Step 2 receives at most one phrase per trigger from each text chunk, step 3 splits triggers by range
partitioning, and step 4 receives at most one copy of a window from each range. This avoids skew: no task
collects every occurrence of a frequent passage. The texts are shuffled once, and all steps reuse that shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8
from xxhash import xxh3_64_intdigest

from gatewind.llm.batches import (
    to_binary_array,
    flatten_bytes,
    mark_group_starts,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    iter_text_chunks,
)
from gatewind.llm.prefix_free import PrefixFreeParser
from gatewind.llm.rows import texts
from gatewind.operators.hints import with_optimizer_barrier

# Rows are ordered by `doc` (the id, or this sentinel if the id is null), then by `copy` (the rank within that id).
_MAX_DOC_ID = 2**63 - 1

# Trigger fingerprints use 48 bits. A collision only causes phrases to be marked as contested unnecessarily.
_TRIGGER_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)

# There is roughly one phrase per 24 bytes, so `at` and `reach` are packed into `place` to reduce shuffle size.
# Columns that are almost always zero come first, where they compress well.
_FINGERPRINT_SCHEMA = "repeated int, contested boolean, copy int, trigger long, place long, content long, doc long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept_bytes binary"


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a `min_length`-byte substring that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same
    document. Occurrences may overlap but never span documents, and are matched against the original input.
    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges,
    `stop` exclusive), `kept_bytes` and `text` (the kept bytes, with U+FFFD for partially removed characters).

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last and rows with the same
    id sort by text, so the second of two identical rows is the duplicate. Empty input produces empty output.
    """
    parser = PrefixFreeParser(min_length)
    corpus = (
        texts(docs)
        .selectExpr(
            f"coalesce(doc_id, {_MAX_DOC_ID}) AS doc", "doc_id", "binary(text) AS text"
        )
        .repartition("doc")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc ORDER BY doc_id NULLS LAST, text) - 1 AS copy",
        )
    )
    phrases = with_optimizer_barrier(
        _find_shared_phrases(corpus, parser).repartition("doc")
    )
    resolved_spans = phrases.filter("repeated > 0").selectExpr(
        "doc", "copy", "at - reach AS start", "start + repeated AS stop"
    )
    duplicate_spans = resolved_spans.union(
        _find_contested_duplicates(corpus, phrases.filter("repeated = 0"), parser)
    )

    docs_with_spans = _join_aggregates(
        corpus,
        duplicate_spans,
        "left",
        "collect_list(start) AS starts",
        "collect_list(stop) AS stops",
    )
    result = map_batches(
        docs_with_spans.select("doc_id", "text", "starts", "stops"),
        _remove_duplicate_spans,
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _join_aggregates(
    corpus: DataFrame, details: DataFrame, how: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate `details` by `doc` and `copy`, and join the result to the corpus."""
    aggregated = details.withColumnsRenamed(
        {"doc": "of_doc", "copy": "of_copy"}
    ).repartition("of_doc")
    aggregated = aggregated.groupBy("of_doc", "of_copy").agg(*map(expr, agg_exprs))
    # Using `copy` as a second equi-join key would make Spark shuffle the texts again.
    return corpus.join(
        aggregated.hint("merge"), expr("doc = of_doc AND copy - of_copy = 0"), how
    )


def _find_shared_phrases(corpus: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the phrases that may contain a duplicate.

    `at` is the trigger offset, and `reach` is the number of phrase bytes before it. `repeated` is the number
    of known duplicate bytes starting at `at - reach`, or 0 for a contested phrase.
    """

    def parse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fingerprint_phrases(chunk, parser) for chunk in iter_text_chunks(batches)
        )

    # Phrases with a null trigger were classified within their chunk and just pass through, partitioned by document.
    parsed = map_batches(
        corpus.select("doc", "copy", "text"), parse_texts, _FINGERPRINT_SCHEMA
    )
    window_spec = "PARTITION BY trigger ORDER BY content, doc, copy, place"
    over_partition = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    flagged = parsed.withColumn(
        "trigger", expr("coalesce(trigger, xxhash64(doc) | 1)")
    ).selectExpr(
        "*",
        f"content = lag(content) OVER ({window_spec}) AS is_copy",
        f"max(contested) {over_partition} OR min(content) {over_partition} != max(content) {over_partition} AS has_rival",
    )
    # Unpack `place` last, otherwise its components would be shuffled along with it.
    return flagged.filter("repeated > 0 OR is_copy OR has_rival").selectExpr(
        "doc",
        "copy",
        f"int(place div {parser.gap}) AS at",
        f"int(place % {parser.gap}) AS reach",
        f"IF(is_copy, reach + {parser.min_length}, repeated) AS repeated",
    )


def _fingerprint_phrases(
    chunk: pa.RecordBatch, parser: PrefixFreeParser
) -> pa.RecordBatch:
    """Fingerprint the phrases of a chunk and deduplicate them locally.

    Only one phrase per `trigger` keeps its fingerprints for comparison across chunks. The rest are already
    known to be `contested` or `repeated`. A run of consecutive duplicates is collapsed into its first phrase.
    """
    data, offsets = flatten_bytes(chunk["text"])
    phrases = parser.phrases(data, offsets)
    raw = data.tobytes()
    trigger_hashes = (
        _hash_ranges(raw, phrases.trigger, phrases.trigger + parser.trigger_length)
        & _TRIGGER_MASK
    )
    content_hashes = _hash_ranges(raw, phrases.first, phrases.stop)
    doc, copy = (chunk[name].to_numpy()[phrases.text] for name in ("doc", "copy"))

    order = np.lexsort((copy, doc, content_hashes, trigger_hashes))
    is_group_start, is_original = np.empty((2, len(order)), bool)
    is_group_start[order], is_original[order] = mark_group_starts(
        trigger_hashes[order]
    ), mark_group_starts(trigger_hashes[order], content_hashes[order])
    is_contested = is_original & np.isin(
        trigger_hashes, trigger_hashes[is_original & ~is_group_start]
    )
    is_run_start = mark_group_starts(is_original, phrases.text)
    run_stops = phrases.stop[np.roll(is_run_start, -1)][np.cumsum(is_run_start) - 1]
    fingerprints = pa.record_batch(
        {
            "repeated": np.where(is_original, 0, run_stops - phrases.first).astype(
                np.int32
            ),
            "contested": is_contested,
            "copy": copy,
            "trigger": pa.array(trigger_hashes.view(np.int64), mask=~is_group_start),
            "place": (phrases.trigger - offsets[phrases.text]) * parser.gap
            + (phrases.trigger - phrases.first),
            "content": pa.array(content_hashes.view(np.int64), mask=~is_group_start),
            "doc": doc,
        }
    )
    return fingerprints.filter(is_original | is_run_start)


def _hash_ranges(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(raw[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64)


def _find_contested_duplicates(
    corpus: DataFrame, contested: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return the byte ranges covered by duplicate windows in contested phrases."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_duplicate_windows(batch, parser)

    # Spark copies a binary column on every read, so bind the text to a lambda variable first.
    substrings_expr = f"""inline(flatten(transform(array(text), bytes -> transform(phrases, p -> named_struct(
        'at', p.at,
        'head', substring(bytes, p.at - p.reach + 1, p.reach),
        'parse_suffix', substring(bytes, p.at + 1, {parser.min_length}))))))"""
    phrases = _join_aggregates(
        corpus, contested, "inner", "collect_list(struct(at, reach)) AS phrases"
    )
    sort_cols = ["parse_suffix", "doc", "copy", "at"]
    sorted_suffixes = (
        phrases.selectExpr("doc", "copy", substrings_expr)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    candidates = sorted_suffixes.mapInArrow(
        find_duplicates, "doc long, copy int, start int, stop int, unsettled binary"
    )

    # Ranges that are already resolved just pass through, partitioned by document.
    rank_expr = "row_number() OVER (PARTITION BY unsettled, IF(unsettled IS NULL, doc, 0) ORDER BY doc, copy, start)"
    return (
        candidates.withColumn("rank", expr(rank_expr))
        .filter("unsettled IS NULL OR rank > 1")
        .drop("unsettled", "rank")
    )


def _find_duplicate_windows(
    batch: pa.RecordBatch, parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges in a batch of sorted suffixes, plus first occurrences that may match another batch."""
    doc, copy, trigger_offsets = (
        batch[name].to_numpy() for name in ("doc", "copy", "at")
    )
    phrase_ranks = np.argsort(np.lexsort((trigger_offsets, copy, doc)))

    def build_spans(
        indices: np.ndarray,
        max_distance: np.ndarray | int,
        min_distance: np.ndarray | int,
        data: pa.Array,
    ) -> pa.RecordBatch:
        start = trigger_offsets[indices] - max_distance
        stop = trigger_offsets[indices] - min_distance + parser.min_length
        return pa.record_batch(
            {
                "doc": doc[indices],
                "copy": copy[indices],
                "start": start,
                "stop": stop,
                "unsettled": data,
            }
        )

    # All windows of a phrase overlap, so its first and last duplicate windows determine the full range.
    min_distance = np.full(len(trigger_offsets), parser.gap, np.int32)
    max_distance = np.full(len(trigger_offsets), -1, np.int32)
    for windows in parser.suffix_order(batch["head"], batch["parse_suffix"]):
        ranks = phrase_ranks[windows.phrase]
        is_first = (
            ranks
            == np.minimum.reduceat(ranks, np.flatnonzero(windows.differs))[
                np.cumsum(windows.differs) - 1
            ]
        )
        duplicates = windows.phrase[~is_first]
        min_distance[duplicates], max_distance[duplicates] = (
            np.minimum(min_distance[duplicates], windows.distance),
            windows.distance,
        )
        if len(unresolved := windows.phrase[is_first & windows.at_border]):
            data = to_binary_array(
                windows.data[unresolved].ravel(),
                np.arange(len(unresolved) + 1) * parser.min_length,
            )
            yield build_spans(unresolved, windows.distance, windows.distance, data)
    matched = np.flatnonzero(max_distance >= 0)
    yield build_spans(
        matched,
        max_distance[matched],
        min_distance[matched],
        pa.nulls(len(matched), pa.binary()),
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        sizes = np.diff(offsets)
        row_idx = np.repeat(
            np.arange(len(chunk)),
            chunk["starts"].value_lengths().fill_null(0).to_numpy(),
        )
        # Starts and stops can be sorted independently: a merged span ends wherever starts[i + 1] > stops[i].
        starts = np.sort(offsets[row_idx] + chunk["starts"].flatten().to_numpy())
        stops = np.sort(
            offsets[row_idx]
            + np.minimum(chunk["stops"].flatten().to_numpy(), sizes[row_idx])
        )
        is_span_start = mark_group_starts(row_idx)
        is_span_start[1:] |= starts[1:] > stops[:-1]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        row_idx = row_idx[is_span_start]

        n_removed = np.bincount(row_idx, stops - starts, len(chunk)).astype(np.int64)
        run_lengths = np.diff(
            np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], stops - offsets[row_idx]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "n_removed": n_removed,
                "spans": to_list_array(
                    spans, sizes_to_offsets(np.bincount(row_idx, minlength=len(chunk)))
                ),
                "kept_bytes": to_binary_array(
                    kept_bytes, sizes_to_offsets(sizes - n_removed)
                ),
            }
        )
