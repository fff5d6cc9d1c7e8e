"""Word shingle sets and their MinHash signatures."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gatewind.llm.batches import (
    mark_group_starts,
    mix64,
    sizes_to_offsets,
    hash_windows,
)

# Each MinHash value is reduced to a 16-bit label, with four labels packed into each 64-bit word.
LABEL_BITS = 16
LABELS_PER_WORD = 64 // LABEL_BITS


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words
    produces a single shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = sizes_to_offsets(is_nonempty)[
        sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    encoded = pc.dictionary_encode(tokens.flatten().cast(pa.binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()[is_nonempty]]

    window_hashes = hash_windows(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= shingle_size:
            shingles = np.sort(window_hashes[start : stop - shingle_size + 1])
            shingle_sets.append(shingles[mark_group_starts(shingles)])
        else:
            shingle_sets.append(
                hash_windows(word_hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def signatures(shingle_sets: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """Compute each set's MinHash signature as `n_words` 64-bit words of packed labels. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    # The values are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, n_words * LABELS_PER_WORD + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
    min_hashes[sizes > 0] = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    ).T
    return mix64(min_hashes).astype(np.uint16).view(np.int64)
