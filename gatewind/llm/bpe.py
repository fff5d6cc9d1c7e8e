"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches and without a shuffle.

A byte-level vocabulary maps each byte to one printable character. Decoding inverts that mapping and concatenates
the bytes of all tokens before decoding them as UTF-8, because a token may hold only part of a character.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from gatewind.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    iter_text_chunks,
)
from gatewind.llm.rows import texts
from gatewind.llm.vocabularies import Encoder, byte_characters

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class ByteCodec(Encoder):
    """An encoder with a token-to-bytes lookup table for decoding and computing token spans."""

    def __init__(self, definition: str):
        super().__init__(definition)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        token_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in self.tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = added_token.content.encode()
        self._unknown = max(token_bytes) + 1
        self._bytes = pa.array(
            [
                token_bytes.get(token_id, _REPLACEMENT)
                for token_id in range(self._unknown + 1)
            ],
            pa.binary(),
        )
        self._sizes = pc.binary_length(self._bytes).to_numpy()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token ids between consecutive offsets to bytes. Out-of-vocabulary ids become U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = flatten_bytes(self._bytes.take(lookup_ids))
        return to_binary_array(data, token_offsets[offsets])

    def spans(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offset in code points. Tokens that split a character all include it."""
        data, text_offsets = flatten_bytes(texts)
        char_offsets = sizes_to_offsets((data & 0xC0) != 0x80)
        token_offsets = sizes_to_offsets(self._sizes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[token_offsets[1:]] - text_starts
        return starts.astype(np.int32), ends.astype(np.int32)


def encode(
    docs: DataFrame, definition: str, offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each document with a byte-level BPE from `vocabularies`, returning `doc_id` and `token_ids`.

    `offsets` adds `token_starts` and `token_ends`, each token's code point range in the text. `decoded`
    adds `decoded_bytes`, the ids decoded in the same pass, to verify that the round trip is lossless.

    Null or empty text produces no token ids, and text is never truncated. Returns one row per input row,
    including rows with null or duplicate ids. Empty input returns an empty DataFrame.
    """
    shared_codec = WorkerSingleton(docs.sparkSession, ByteCodec, definition)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            codec = shared_codec.get()
            ids, row_offsets = codec.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": to_list_array(ids, row_offsets),
            }
            if offsets:
                starts, ends = codec.spans(chunk["text"], ids, row_offsets)
                columns |= {
                    "token_starts": to_list_array(starts, row_offsets),
                    "token_ends": to_list_array(ends, row_offsets),
                }
            if decoded:
                columns["decoded_bytes"] = codec.decode(ids, row_offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>"
    schema += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    schema += ", decoded_bytes binary" if decoded else ""
    return map_batches(texts(docs), encode_texts, schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id`, `decoded_bytes` and `text`.

    `decoded_bytes` holds the exact bytes. In `text`, incomplete UTF-8 sequences become U+FFFD, as do
    null or unknown ids. A null list is treated as empty.
    """
    shared_codec = WorkerSingleton(encoded.sparkSession, ByteCodec, definition)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = (
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            for row_slice in slice_by_size(token_counts):
                ids = batch["token_ids"][row_slice].flatten().fill_null(-1).to_numpy()
                decoded_bytes = shared_codec.get().decode(
                    ids, sizes_to_offsets(token_counts[row_slice])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "decoded_bytes": decoded_bytes,
                    }
                )

    input_df = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    decoded_df = map_batches(input_df, decode_ids, "doc_id long, decoded_bytes binary")
    return decoded_df.withColumn(
        "text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
