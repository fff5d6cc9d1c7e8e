"""Test the built-in corpus queries on the shared tables, against SQL where possible and digests otherwise."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gatewind.llm import duckdb_sql, queries
from gatewind.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import read_shared_rows
from tests.llm.test_extraction import article_of
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.support import assert_same_rows, run_sql, get_shared_data_dir, values


@pytest.fixture
def result(spark):
    return lambda query: query(spark, get_shared_data_dir("sf0.001"))


def encode_documents(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    for doc_id, text in sorted(read_shared_rows("documents", "doc_id", "text")):
        yield doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["license_scan", "exact_duplicates", "near_duplicates", "url_verdicts"]
)
def test_query_matches_duckdb_sql(spark, name):
    df = getattr(queries, name)(spark, get_shared_data_dir("sf0.01"))
    assert_same_rows(
        df,
        run_sql(
            getattr(duckdb_sql, name.upper()), get_shared_data_dir("sf0.01"), df.columns
        ),
    )


def test_main_texts(result):
    pages = [
        (page_id, url, article_of(html))
        for page_id, url, html in read_shared_rows("pages", "page_id", "url", "html")
    ]
    actual = values(result(queries.main_texts), "page_id", "url", "text", "n_chars")
    assert actual == [(*page, len(page[-1])) for page in pages]


def test_bpe_round_trip(result):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text, ids in encode_documents("byte_bpe_50k.json")
    ]
    assert_same_rows(result(queries.bpe_round_trip), expected)


def test_languages(result):
    labels = sorted(read_shared_rows("documents", "doc_id", "lang"))
    predictions = values(result(queries.languages), "doc_id", "held_out", "lang_pred")
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, _ in labels
    ]
    assert (
        np.mean(
            [row[2] == lang for row, (_, lang) in zip(predictions, labels) if row[1]]
        )
        >= 0.95
    )


def test_packed_tokens(result):
    expected, start = [], 0
    for doc_id, _, ids in encode_documents(queries.WORD_BPE):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert_same_rows(result(queries.packed_tokens), expected)


def test_repeated_passages(result):
    deduped = brute_force_suffix_dedup(
        read_shared_rows("documents", "doc_id", "text"), 100
    )
    expected = [
        (doc_id, size, n_removed, len(spans), sha256(data))
        for doc_id, size, n_removed, spans, data in deduped
    ]
    assert_same_rows(result(queries.repeated_passages), expected)
