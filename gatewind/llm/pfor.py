"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in independently decodable blocks.

Each block holds `BLOCK_SIZE` values. All fields are little-endian:

    base          4 bytes         block minimum, subtracted from every value
    width         1 byte          bits per value, enough for the chosen percentile of the block
    n             1 byte          number of exceptions (values that need more bits)
    low bits      16 x width      bit-packed low bits of every value, least significant bit first
    positions     n x 1 byte      index of each exception within the block
    high bits     n x 4 bytes     remaining bits of each exception

The last block is padded by repeating the last value.
"""

from collections.abc import Iterator

import numpy as np

from gatewind.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype([("base", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_VALUE_DTYPE = np.dtype("<u4")
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 95
) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as PFOR blocks and return the encoded bytes and each block's byte offset."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype(_VALUE_DTYPE), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["base"] = blocks.min(axis=1)
    blocks -= header["base"][:, None]

    rank = int(np.clip(np.ceil(BLOCK_SIZE * percentile / 100), 1, BLOCK_SIZE)) - 1
    # For an integer, the exponent returned by frexp equals its bit length.
    header["width"] = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1]
    high_bits = blocks >> header["width"][:, None]
    exception_blocks, positions = np.nonzero(high_bits)
    header["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))

    widths = header["width"].astype(np.int64)
    n_exceptions = header["exceptions"].astype(np.int64)
    offsets = sizes_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * widths
        + (1 + _VALUE_DTYPE.itemsize) * n_exceptions
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[_header_byte_indices(starts)] = header.view(np.uint8)
    for width, block_indices, byte_indices in _low_bit_byte_indices(header, starts):
        bits = np.unpackbits(
            blocks[block_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        data[byte_indices] = np.packbits(bits[:, :width], bitorder="little")
    position_offsets, high_bit_offsets = _exception_byte_indices(header, starts)
    data[position_offsets] = positions
    data[high_bit_offsets] = high_bits[exception_blocks, positions].view(np.uint8)
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets. The result includes any padding in a final block."""
    starts = starts.astype(np.int64)
    header = data[_header_byte_indices(starts)].view(_HEADER_DTYPE)
    blocks = np.zeros((len(starts), BLOCK_SIZE), _VALUE_DTYPE)
    for width, block_indices, byte_indices in _low_bit_byte_indices(header, starts):
        bits = np.zeros((len(block_indices) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(data[byte_indices], bitorder="little").reshape(
            -1, width
        )
        blocks[block_indices] = (
            np.packbits(bits, bitorder="little")
            .view(_VALUE_DTYPE)
            .reshape(-1, BLOCK_SIZE)
        )
    position_offsets, high_bit_offsets = _exception_byte_indices(header, starts)
    exception_blocks = np.repeat(np.arange(len(starts)), header["exceptions"])
    blocks[exception_blocks, data[position_offsets]] |= (
        data[high_bit_offsets].view(_VALUE_DTYPE) << header["width"][exception_blocks]
    )
    return (blocks + header["base"][:, None]).ravel()


def _header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _low_bit_byte_indices(
    header: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each nonzero bit width, the indices of the blocks that use it, and the byte indices of their low bits."""
    for width in np.unique(header["width"][header["width"] > 0]).tolist():
        block_indices = np.flatnonzero(header["width"] == width)
        yield width, block_indices, (
            starts[block_indices, None]
            + _HEADER_DTYPE.itemsize
            + np.arange(_BYTES_PER_BIT * width)
        ).ravel()


def _exception_byte_indices(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte indices of the exception positions and of the exception high bits."""
    n_exceptions = header["exceptions"].astype(np.int64)
    offsets = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * header["width"].astype(np.int64)
    )
    return concat_ranges(offsets, n_exceptions), concat_ranges(
        offsets + n_exceptions, _VALUE_DTYPE.itemsize * n_exceptions
    )
