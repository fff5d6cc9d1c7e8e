"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

A rolling hash over `SEED` bytes selects fixed-length trigger strings: those whose minimum hash is at either
end. A phrase runs from one trigger to the end of the next. Trigger selection is independent of context, so
identical passages are parsed identically, and no phrase suffix that includes its trigger is a proper prefix of
another. Unlike the usual hash modulo p test, this rule also bounds the distance between triggers: every window
of `min_length` bytes contains one.

Each corpus suffix is therefore a suffix of a dictionary phrase followed by a suffix of the parse.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewind.llm.batches import flatten_bytes, mark_group_starts, concat_ranges

SEED = 8


class Phrases(NamedTuple):
    """Phrases of concatenated texts. Each is assigned the windows starting between `first` and its closing trigger."""

    text: np.ndarray
    first: np.ndarray
    trigger: np.ndarray
    stop: np.ndarray
    """End offset of the last window assigned to the phrase."""


class Windows(NamedTuple):
    """Windows that start the same distance before their triggers, in corpus suffix array order."""

    distance: int
    phrase: np.ndarray
    differs: np.ndarray
    """Whether each window differs from the previous one."""
    at_border: np.ndarray
    """Whether the window's parse suffix matches the batch's first or last, so duplicates may exist in other batches."""
    data: np.ndarray
    """Window bytes for every input phrase, in input order."""


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for windows of `min_length` bytes."""

    min_length: int

    def __post_init__(self) -> None:
        if self.min_length <= SEED:
            raise ValueError(f"repeats must be longer than {SEED} bytes")

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive triggers."""
        return (self.min_length + 1 - SEED) // 2

    @property
    def trigger_length(self) -> int:
        """Trigger length in bytes."""
        return self.gap + SEED

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger."""
        if len(data) < self.trigger_length:
            return np.zeros(0, np.int64)
        seeds = np.ndarray(
            len(data) - SEED + 1, "<u8", np.ascontiguousarray(data), strides=1
        )
        hashes = ((seeds * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(
            np.uint32
        )
        rolling_min, window_size = hashes, 1
        while step := min(window_size, self.gap + 1 - window_size):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (hashes[: -self.gap] == rolling_min) | (hashes[self.gap :] == rolling_min)
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Return the phrases that have at least one window. Windows never cross text boundaries."""
        triggers = self.triggers(data)
        text_indices = np.searchsorted(offsets, triggers, "right") - 1
        starts = np.maximum(
            np.concatenate([[0], triggers + 1])[:-1], offsets[text_indices]
        )
        stops = np.minimum(triggers + self.min_length, offsets[text_indices + 1])
        has_window = starts + self.min_length <= stops
        return Phrases(
            text_indices[has_window],
            starts[has_window],
            triggers[has_window],
            stops[has_window],
        )

    def suffix_order(
        self, phrase_prefixes: pa.Array, parse_suffixes: pa.Array
    ) -> Iterator[Windows]:
        """Combine the dictionary and parse suffix arrays, yielding sorted windows for each phrase suffix length.

        `phrase_prefixes` holds the bytes of each phrase before its closing trigger. `parse_suffixes` holds the
        `min_length` bytes starting at those triggers and must be sorted, as it is a slice of the parse's suffix
        array. Suffixes are ranked once per distinct phrase, regardless of how often it occurs. Windows are
        then sorted by that rank, with ties broken by parse suffix rank.
        """
        suffix_bytes, suffix_lengths = _to_padded_matrix(
            parse_suffixes, self.min_length, right_aligned=False
        )
        mismatch = np.column_stack(
            [
                suffix_bytes[1:] != suffix_bytes[:-1],
                np.ones(len(suffix_bytes) - 1, bool),
            ]
        )
        common_prefix_lengths = np.minimum.reduce(
            [mismatch.argmax(axis=1), suffix_lengths[1:], suffix_lengths[:-1]]
        )

        encoded = pc.dictionary_encode(phrase_prefixes)
        dict_indices = encoded.indices.to_numpy()
        dictionary, dict_lengths = _to_padded_matrix(
            encoded.dictionary, self.gap, right_aligned=True
        )
        data = np.column_stack([dictionary[dict_indices], suffix_bytes])
        prefix_lengths = dict_lengths[dict_indices]

        suffix_rank = np.zeros(len(dictionary), np.int64)
        for distance in range(prefix_lengths.max() + 1):
            remaining_length = self.min_length - distance
            if distance:
                sort_keys = (
                    dictionary[:, -distance].astype(np.int64) * len(dictionary)
                    + suffix_rank
                )
                suffix_rank = np.unique(sort_keys, return_inverse=True)[1]
            parse_rank = np.concatenate(
                [[0], np.cumsum(common_prefix_lengths < remaining_length)]
            )
            phrase_ids = np.flatnonzero(
                (prefix_lengths >= distance) & (suffix_lengths >= remaining_length)
            )
            order = phrase_ids[
                np.argsort(
                    suffix_rank[dict_indices[phrase_ids]] * len(dict_indices)
                    + parse_rank[phrase_ids]
                )
            ]
            yield Windows(
                distance,
                order,
                mark_group_starts(suffix_rank[dict_indices[order]], parse_rank[order]),
                (parse_rank[order] == 0) | (parse_rank[order] == parse_rank[-1]),
                data[:, self.gap - distance : self.gap + remaining_length],
            )


def _to_padded_matrix(
    values: pa.Array, width: int, right_aligned: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as zero-padded matrix rows, along with their original lengths."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    matrix = np.zeros(len(values) * width, np.uint8)
    matrix[
        concat_ranges(
            np.arange(len(values)) * width + (width - lengths if right_aligned else 0),
            lengths,
        )
    ] = data
    return matrix.reshape(-1, width), lengths
