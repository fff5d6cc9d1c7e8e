"""Store a corpus as one token id stream in `doc_id` order, compressed in patched frame-of-reference blocks.

    <path>/segments   one file per shard (an id range). Each row is a segment of complete documents: their ids
                      and lengths, their tokens as `pfor` blocks, and the byte offset of each block.
    <path>/shards     one row per shard, with the stream offset of its first token.

Parquet is only a container for the blocks. It lets Spark commit the files on any store despite task failures.
The shard table is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, greatest, least, lit

from gatewind.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    iter_text_chunks,
)
from gatewind.llm.pfor import BLOCK_SIZE, encode_blocks, decode_blocks
from gatewind.llm.rows import broadcast_if_small, texts
from gatewind.llm.vocabularies import Encoder

_SEGMENT_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "block_starts array<int>, blocks binary"
)
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long"

# Segment rows are large, so the writer must check the row group size more often than it does by default.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int, percentile: float = 95
) -> None:
    """Tokenize each text with a tokenizer from `vocabularies`, append `end_id`, and write the token stream.

    Each block is packed at the bit width that fits the given `percentile` of its values. `path` must not exist.

    A null or empty text produces only `end_id`, and texts are never truncated. Every row is written: null ids
    sort last, and rows with the same id sort by text. Empty input produces an empty stream.
    """
    encoder = WorkerSingleton(docs.sparkSession, Encoder, definition)

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder.get().encode(chunk["text"])
            ids = np.insert(ids.astype(np.uint32), offsets[1:], end_id)
            data, block_starts = encode_blocks(ids, percentile)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_shard": [position],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(
                        chunk["doc_id"], sizes_to_offsets([len(chunk)])
                    ),
                    "doc_lengths": [np.diff(offsets) + 1],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [data.tobytes()],
                }
            )
            position += len(ids)

    sort_key = asc_nulls_last("doc_id")
    sorted_docs = (
        texts(docs).repartitionByRange(sort_key).sortWithinPartitions(sort_key, "text")
    )
    map_batches(sorted_docs, pack_segments, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/segments")

    # The running total only processes one row per shard and does not read the blocks.
    shard_totals = (
        _read_segments(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_totals.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read a token stream as one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `token_ids`.

    With `as_bytes`, `token_ids` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            lengths = segment["doc_lengths"].values.to_numpy()
            offsets = sizes_to_offsets(lengths)
            ids = _unpack_range(segment, 0, int(lengths.sum()))
            token_ids = (
                to_binary_array(ids, offsets * 4)
                if as_bytes
                else to_list_array(ids.astype(np.int64), offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }
            )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<long>'}"
    return map_batches(
        _read_segments_with_offsets(spark, path), unpack_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)`, returning `start` and `token_ids` for each overlapping segment.

    Only the blocks that overlap the range are unpacked.
    """

    def unpack_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            segment_start = segment["start"].as_py()
            local_start = max(start - segment_start, 0)
            local_stop = min(stop - segment_start, segment["n_tokens"].as_py())
            ids = _unpack_range(segment, local_start, local_stop)
            yield pa.record_batch(
                {
                    "start": [segment_start + local_start],
                    "token_ids": [ids.astype(np.int64)],
                }
            )

    segment_stop = col("start") + col("n_tokens")
    overlapping = _read_segments_with_offsets(spark, path).filter(
        greatest("start", lit(start)) < least(segment_stop, lit(stop))
    )
    return map_batches(overlapping, unpack_overlap, "start long, token_ids array<long>")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add each one's global stream offset as `start`."""
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    return (
        _read_segments(spark, path)
        .join(shards, "shard")
        .withColumn("start", expr("shard_start + start_in_shard"))
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _unpack_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    block_starts = segment["block_starts"].values.to_numpy()[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    values = decode_blocks(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )
    return values[start % BLOCK_SIZE :][: stop - start]
