"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import substring

from gatewind.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    has_python_operator,
    read_shared_rows,
)
from tests.support import assert_same_rows, values


def brute_force_exact_dedup(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(docs, key=id_order):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        for position, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), position == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (9, 2)])
def test_duplicate_groups_are_independent_of_merge_round_count(
    spark, partitions, fan_in
):
    text_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    injected_docs = list(enumerate(text_variants + ["hot text"] * 150, 500))
    docs = (
        read_shared_rows("documents", "doc_id", "text")
        + make_edge_case_documents()
        + injected_docs
    )
    result_df = exact_duplicates(documents(spark, docs, partitions), fan_in)
    rows = result_df.collect()
    assert_same_rows(rows, brute_force_exact_dedup(docs))
    keep_id_by_doc = {row.doc_id: row.keep_id for row in rows}
    assert [keep_id_by_doc[doc_id] for doc_id in range(500, 508)] == [
        500,
        500,
        500,
        503,
        504,
        505,
        506,
        507,
    ]
    assert not has_python_operator(result_df)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = documents(spark, [(1, "abc"), (2, "abd"), (3, "abc"), (4, "abcd")])
    result_df = exact_duplicates(docs_df, digest=lambda text: substring(text, 1, 1))
    assert values(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1), (4, 4)]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(
        spark,
        [
            (2, "a"),
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (None, "c"),
            (None, "b"),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
