"""Character n-gram extraction and interpolated Kneser-Ney models backed by sorted hash arrays.

A word is a lowercased sequence of letters and combining marks. Each character, and the end of the word, is
predicted from the preceding characters in that word. Word boundaries are padded with spaces.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from gatewind.llm.batches import mix64, sizes_to_offsets

ORDER = 4

_SPACE = ord(" ")

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 1 << 17

DISCOUNT_RANGE = (0.1, 0.9)


class Ngrams(NamedTuple):
    """The n-grams extracted from a batch of text segments."""

    distinct: np.ndarray
    """One row of `ORDER` code points for each distinct n-gram."""
    which: np.ndarray
    """For each predicted symbol, the row index of its n-gram in `distinct`."""
    piece: np.ndarray
    """For each predicted symbol, the index of the segment that contains it."""
    is_letter: np.ndarray
    """For each predicted symbol, whether it is a letter rather than a mark or the end of a word."""


def extract_ngrams(segments: Sequence[str]) -> Ngrams:
    """Extract the character n-grams of every word in the text segments."""
    lowercased = [segment.lower() for segment in segments]
    padding = " " * (ORDER - 1)
    code_points = np.frombuffer(
        f"{padding}{' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
    )
    char_ids, alphabet = pd.factorize(code_points)
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
    )
    in_word = ((categories == "L") | (categories == "M"))[char_ids]
    code_points = np.where(in_word, code_points, np.uint32(_SPACE))

    target_positions = np.flatnonzero(in_word[1:] | in_word[:-1]) + 1
    columns = [code_points[target_positions]]
    in_same_word = np.ones(len(target_positions), bool)
    for lag in range(1, ORDER):
        in_same_word &= in_word[target_positions - lag]
        columns.insert(
            0,
            np.where(
                in_same_word, code_points[target_positions - lag], np.uint32(_SPACE)
            ),
        )
    ngrams = np.stack(columns).T
    ngram_ids, unique_indices = _factorize_rows(ngrams)
    segment_ends = (
        len(padding)
        + sizes_to_offsets(
            np.fromiter(map(len, lowercased), np.int64, len(lowercased)) + 1
        )[1:]
    )
    segment_indices = np.searchsorted(segment_ends, target_positions, "right")
    return Ngrams(
        ngrams[unique_indices],
        ngram_ids,
        segment_indices,
        (categories == "L")[char_ids[target_positions]],
    )


def code_points_to_strings(ngrams: np.ndarray) -> np.ndarray:
    """Convert rows of code points to strings."""
    return np.ascontiguousarray(ngrams).view(f"<U{ORDER}").ravel()


def strings_to_code_points(ngrams: Sequence[str]) -> np.ndarray:
    """Convert strings of `ORDER` characters to rows of code points."""
    return np.array(ngrams, f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)


class SortedHashIndex:
    """A lookup table from 64-bit hashes to floats, queried by binary search."""

    def __init__(self, parts: Sequence[tuple[np.ndarray, np.ndarray]]):
        keys, values = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order].astype(np.float32)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or `default` if the key is missing."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class KneserNey:
    """An interpolated Kneser-Ney model for one language, estimated from n-gram counts.

    At every order, P(c | context) = discounted n-gram probability + context back-off weight * lower-order
    probability. Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        discounted_probs, backoff_weights = [], []
        counts = counts.astype(float)
        while ngrams.shape[1]:
            context_ids, unique_indices = _factorize_rows(ngrams[:, :-1])
            totals = np.bincount(context_ids, counts)
            discount = _estimate_discount(counts)
            discounted_probs.append(
                (_hashes(ngrams), (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                (
                    _hashes(ngrams[unique_indices, :-1]),
                    discount * np.bincount(context_ids) / totals,
                )
            )
            ngrams, counts = _compute_continuation_counts(ngrams, counts)
        self.shares = SortedHashIndex(discounted_probs)
        self.weights = SortedHashIndex(backoff_weights)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits (-log2 probability) of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for start in reversed(range(ORDER)):
            discounted_prob = self.shares.get(_hashes(ngrams[:, start:]), 0)
            probability = (
                discounted_prob
                + self.weights.get(_hashes(ngrams[:, start:-1]), 1) * probability
            )
        return -np.log2(probability)


class NgramCosts:
    """A cost lookup table, built from n-gram strings and a list of bit costs for each, in `languages` order."""

    def __init__(self, languages: Sequence[str], ngrams: pa.Array, bits: pa.Array):
        self.languages = languages
        self._keys, unique_indices = np.unique(
            _hashes(strings_to_code_points(ngrams.to_pylist())), return_index=True
        )
        self.bits = (
            bits.flatten()
            .to_numpy()
            .reshape(len(ngrams), len(languages))[unique_indices]
        )

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in `bits`, or -1 if it is missing."""
        if not len(self._keys):
            return np.full(len(ngrams), -1)
        keys = _hashes(ngrams)
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, indices, -1)


def _compute_continuation_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (n-1)-grams and their continuation counts. Word-initial ones lack left context and keep raw counts."""
    suffixes = ngrams[:, 1:]
    starts_word = (
        suffixes[:, 0] == _SPACE
        if suffixes.shape[1] > 1
        else np.zeros(len(ngrams), bool)
    )
    suffix_ids, unique_indices = _factorize_rows(suffixes)
    return suffixes[unique_indices], np.bincount(
        suffix_ids, np.where(starts_word, counts, 1)
    )


def _estimate_discount(counts: np.ndarray) -> float:
    """Estimate Ney's discount from the numbers of n-grams seen once and twice, clipped to avoid 0 and 1."""
    n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
    return float(np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_RANGE))


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), ngrams.shape[1] + 1, np.uint64)
    for column in ngrams.T:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
    return mix64(hashes)


def _factorize_rows(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows, returning each row's group id and the index of one representative row per group."""
    group_ids, unique_hashes = pd.factorize(_hashes(ngrams))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(ngrams))
    return group_ids, unique_indices
