"""Test substring deduplication against a brute-force reference that tracks all previously seen windows."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewind.llm.prefix_free import PrefixFreeParser
from gatewind.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
)
from tests.support import assert_same_rows


def brute_force_suffix_dedup(docs, length):
    seen = set()
    for doc_id, text in sorted(docs, key=id_order):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_bytes


def assert_matches_brute_force(spark, docs, length):
    rows = remove_duplicate_substrings(documents(spark, docs), length).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            bytes(row.kept_bytes),
        )
        for row in rows
    ]
    assert_same_rows(actual, brute_force_suffix_dedup(docs, length))
    return {row.doc_id: row for row in rows}


def test_removes_only_duplicate_substrings_from_shared_and_edge_case_documents(spark):
    passage = generate_text(1, 60)
    synthetic = [
        (500, f"<{passage[:100]}>"),
        (501, f"[{passage[:100]}]"),
        (502, f"({passage[:99]})"),
        (503, passage[110:170]),
        (504, passage[170:230]),
        (505, passage[110:230]),
        (506, "é" + passage[230:330]),
        (507, "ũ" + passage[230:330]),
    ]
    rows = assert_matches_brute_force(
        spark,
        read_shared_rows("documents", "doc_id", "text")
        + make_edge_case_documents()
        + synthetic,
        100,
    )
    assert [rows[doc_id].n_removed for doc_id in range(500, 506)] == [
        0,
        100,
        0,
        0,
        0,
        0,
    ]
    assert rows[501].text == "[]"
    assert (bytes(rows[507].kept_bytes), rows[507].text) == (
        b"\xc5",
        "\N{REPLACEMENT CHARACTER}",
    )


@pytest.mark.parametrize("length", [12, 100])
def test_finds_frequent_substrings_across_partition_and_batch_boundaries(
    spark, fragmented, length
):
    rng = random.Random(length)
    passage = generate_text(2, 45)
    docs = [
        f"{generate_text(seed, 12)} {passage[rng.randrange(40) :]} {generate_text(-seed, 3, 4)}"
        for seed in range(10, 130)
    ]
    docs += [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(400))) for _ in range(25)
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(1000), len(docs)), docs)), length
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.binary(min_size=40, max_size=300)
    | st.text("ab", min_size=40, max_size=300).map(str.encode),
    st.integers(9, 40),
)
def test_each_window_belongs_to_one_phrase_and_contains_its_trigger(data, length):
    parser = PrefixFreeParser(length)
    phrases = parser.phrases(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    starts = [
        start
        for first, stop in zip(phrases.first, phrases.stop)
        for start in range(first, stop - length + 1)
    ]
    assert starts == list(range(len(data) - length + 1))
    assert all(phrases.trigger + parser.trigger_length <= phrases.first + length)


def test_match_length_must_exceed_rolling_hash_window():
    with pytest.raises(ValueError, match="longer than"):
        PrefixFreeParser(8)
