"""Test byte-level BPE against tiktoken IDs and `tokenizers` offsets, and with encode/decode round trips."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from gatewind.llm import bpe, word_cache
from gatewind.llm.queries import BYTE_BPE_RANKS, WORD_BPE, byte_bpe
from gatewind.llm.vocabularies import Encoder, read_definition, resolve_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_documents, read_shared_rows
from tests.support import assert_same_rows, create_df, values

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z1 .,!'\n\t\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000é\u0301Σ日",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def definition():
    return byte_bpe()


@pytest.fixture(scope="module")
def codec(definition):
    return bpe.ByteCodec(definition)


@pytest.fixture(scope="module")
def word_encoder():
    return Encoder(read_definition(resolve_tokenizer_path(WORD_BPE)))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, resolve_tokenizer_path(BYTE_BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def split_by_offsets(flat_values, offsets):
    return [part.tolist() for part in np.split(flat_values, offsets[1:-1])]


def test_shared_and_edge_case_documents_match_tiktoken_and_round_trip(
    spark, definition, expected_ids
):
    docs = read_shared_rows("documents", "doc_id", "text") + make_edge_case_documents()
    rows = (
        bpe.encode(documents(spark, docs), definition, decoded=True)
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert_same_rows([row.values() for row in rows], expected)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_arbitrary_text_matches_reference_ids_offsets_and_bytes(
    codec, expected_ids, texts
):
    ids, offsets = codec.encode(pa.array(texts))
    assert split_by_offsets(ids, offsets) == list(map(expected_ids, texts))
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]
    spans = split_by_offsets(
        np.column_stack(codec.spans(pa.array(texts), ids, offsets)), offsets
    )
    assert spans == [
        list(map(list, codec.tokenizer.encode(text).offsets)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_normalising_tokenizer(word_encoder, texts):
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert split_by_offsets(*word_encoder.encode(pa.array(texts))) == expected


def test_full_cache_does_not_change_token_ids(definition, expected_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_PIECES", 30)
    encoder = Encoder(definition)
    text = " ".join(f"word{i}" for i in range(100))
    assert [encoder.encode(pa.array([text]))[0].tolist() for _ in range(2)] == [
        expected_ids(text)
    ] * 2


def test_tokenizer_with_cross_word_merges_encodes_whole_text():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert Encoder(tokenizer.to_str()).encode(pa.array(["e e"]))[0].tolist() == [2, 0]


def test_multi_token_character_has_one_span_and_decodes_only_when_complete(
    spark, definition
):
    encoded = bpe.encode(
        documents(spark, [(1, "a\U0001f600")]), definition, offsets=True
    ).first()
    assert (encoded.token_starts, encoded.token_ends) == ([0, 1, 1], [1, 2, 2])
    token_id_lists = [
        encoded.token_ids,
        encoded.token_ids[:-1],
        [],
        None,
        [None, 10**6, -1],
    ]
    decoded_df = bpe.decode(
        create_df(
            spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)
        ),
        definition,
    )
    assert [text for _, text in values(decoded_df, "doc_id", "text")] == [
        "a\U0001f600",
        "a\ufffd",
        "",
        "",
        "\ufffd" * 3,
    ]


def test_empty_input_returns_no_rows(spark, definition):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), definition), definition).collect()
        == []
    )
