"""Cache an expensive per-word function so that it runs roughly once per distinct word in a corpus."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gatewind.llm.batches import (
    dictionary_encode_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

# A full cache uses about 30 MB. There is no eviction: it keeps the first pieces seen, which include the frequent ones.
CACHED_PIECES = 600_000
LONGEST_CACHED_PIECE = 64

_WORD_ENDS = b"\n!,.:;?"

# Second-to-last UTF-8 bytes of the non-ASCII Unicode whitespace characters.
_INSIDE_WIDE_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without breaking a word or a run of whitespace.

    Splits occur before a space that follows a visible character, and between an ASCII letter and the
    punctuation or newline that follows it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data == ord(" "))
    prev_byte = data[np.maximum(space_offsets - 1, 0)]
    second_prev_byte = data[np.maximum(space_offsets - 2, 0)]
    is_boundary[space_offsets] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _INSIDE_WIDE_SPACE)
    )
    delimiter_offsets = np.flatnonzero(
        np.logical_or.reduce([data == delimiter for delimiter in _WORD_ENDS])
    )
    prev_lower = data[np.maximum(delimiter_offsets - 1, 0)] | 0x20
    is_boundary[delimiter_offsets] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Maps texts to NumPy records, caching the serialized records that `compute` returns for each piece of text.

    `compute` must produce the same records for a full text as for its individual pieces, as split by
    `piece_offsets`. Pieces that do not fit in the cache are recomputed.
    """

    def __init__(
        self, compute: Callable[[Sequence[str]], Iterable[bytes]], record: np.dtype
    ):
        self._compute = compute
        self._record = np.dtype(record)
        # Cached pieces and their records, in insertion order. A sorted hash index maps each piece to its slot.
        self._pieces = self._records = pa.array([None], pa.binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._slots = np.zeros(1, np.int32)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated records of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = piece_offsets(data, text_offsets)
        pieces, indices = dictionary_encode_bytes(data, boundaries)
        packed, offsets = flatten_bytes(self._look_up(pieces))
        records = packed.view(self._record)
        offsets = offsets // self._record.itemsize
        sizes = np.diff(offsets)[indices]
        return (
            records.take(concat_ranges(offsets[indices], sizes)),
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, pieces: list[bytes]) -> pa.Array:
        hashes = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))
        order = np.argsort(hashes)
        lookup_keys = pa.array(pieces, pa.binary()).take(order)
        slots = self._slots[self._hashes.searchsorted(hashes[order])]
        is_cached = (
            pc.equal(self._pieces.take(slots), lookup_keys)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

        miss_indices = order[~is_cached]
        computed = self._compute(
            [pieces[i].decode(errors="replace") for i in miss_indices.tolist()]
        )
        computed = pa.array(list(computed), pa.binary())
        records = pa.concat_arrays([self._records.take(slots[is_cached]), computed])
        self._remember(hashes[miss_indices], lookup_keys.filter(~is_cached), computed)
        return records.take(
            np.argsort(np.concatenate([order[is_cached], miss_indices]))
        )

    def _remember(
        self, sorted_hashes: np.ndarray, pieces: pa.Array, records: pa.Array
    ) -> None:
        is_cacheable = pc.binary_length(pieces).to_numpy() <= LONGEST_CACHED_PIECE
        if len(
            to_cache := np.flatnonzero(is_cacheable)[
                : CACHED_PIECES - len(self._pieces)
            ]
        ):
            insert_positions = self._hashes.searchsorted(sorted_hashes[to_cache])
            self._hashes = np.insert(
                self._hashes, insert_positions, sorted_hashes[to_cache]
            )
            self._slots = np.insert(
                self._slots,
                insert_positions,
                len(self._pieces) + np.arange(len(to_cache)),
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(to_cache)])
            self._records = pa.concat_arrays([self._records, records.take(to_cache)])
