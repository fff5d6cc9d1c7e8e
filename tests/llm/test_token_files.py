"""Test that packed token streams round-trip losslessly."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatewind.llm.pfor import BLOCK_SIZE, encode_blocks, decode_blocks
from gatewind.llm.queries import WORD_BPE
from gatewind.llm.token_files import read_token_range, read_tokens, write_tokens
from gatewind.llm.vocabularies import read_definition, resolve_tokenizer_path
from gatewind.sources.scratch import scratch_path
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    read_shared_rows,
)
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def definition():
    return read_definition(resolve_tokenizer_path(WORD_BPE))


def test_stream_preserves_document_order_and_supports_range_reads(
    spark, fragmented, definition
):
    docs = read_shared_rows("documents", "doc_id", "text") + make_edge_case_documents()
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, docs), path, definition, end_id=2)

    tokenizer = Tokenizer.from_str(definition)
    stream = []
    expected = []
    for doc_id, text in sorted(docs, key=id_order):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids
    assert_same_rows(read_tokens(spark, path), expected)
    binary_rows = values(read_tokens(spark, path, as_bytes=True), "start", "token_ids")
    assert (
        b"".join(data for _, data in binary_rows) == np.array(stream, "<u4").tobytes()
    )
    for start, stop in [
        (127, 129),
        (1_000, 150_001),
        (len(stream) - 3, len(stream) + 9),
        (5, 5),
    ]:
        chunks = values(
            read_token_range(spark, path, start, stop), "start", "token_ids"
        )
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_empty_input_writes_empty_stream(spark, definition):
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, []), path, definition, end_id=2)
    assert read_tokens(spark, path).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 9),
    st.integers(0, 100),
)
def test_pfor_round_trips_at_any_percentile(numbers, repeats, percentile):
    numbers = np.array(numbers * repeats, np.uint32)
    data, offsets = encode_blocks(numbers, percentile)
    assert decode_blocks(data, offsets)[: len(numbers)].tolist() == numbers.tolist()
    assert (
        decode_blocks(data, offsets[1:2])[: len(numbers) - BLOCK_SIZE].tolist()
        == numbers[BLOCK_SIZE : 2 * BLOCK_SIZE].tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    numbers = 1000 + np.arange(BLOCK_SIZE) % 4
    numbers[5] = 1000 + (7 << 2) + 1
    data, offsets = encode_blocks(np.concatenate([numbers, np.full(BLOCK_SIZE, 9)]))
    low_bits = bytes([0b11100100]) * 32
    assert (
        data.tobytes()
        == b"\xe8\x03\0\0\x02\x01" + low_bits + b"\x05\x07\0\0\0" + b"\x09\0\0\0\0\0"
    )
    assert offsets.tolist() == [0, 43]
