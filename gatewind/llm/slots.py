"""Tokenize text into a template of words and typed slots for substitutable numbers, units and names."""

import struct
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from gatewind.llm.word_cache import WordCache

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
)

# Singular units of length, mass, volume, time, currency, etc. Treated as units only when they follow a number.
UNITS = frozenset(
    """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches ft foot feet yard mile
    mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre gallon cup
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur percent degree mph kph hz watt kw kwh volt joule calorie kb mb gb""".split()
)

# Words that are capitalised at the start of a sentence and should not be classified as names.
SENTENCE_OPENERS = frozenset(
    """a an the this that these those each every some all no he she it we you they his her its their there
    how what when where which who why if in on at by for from of to with after before and but or so then
    is are was were do does did can find calculate compute solve suppose given let""".split()
)

# A token is a number with its separators, a single character of a script written without spaces, or a word.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN_PATTERN = regex.compile(
    rf"\d+(?:[.,:/]\d+)*|[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.VERSION1,
)

_RECORD_DTYPE = np.dtype([("value", "<u8"), ("kind", "<u8")])


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts. Values are hashes that ignore punctuation, whitespace and case."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def views(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield three token views: verbatim, with placeholders for quantities, and with placeholders for names too.

        Each view is paired with its placeholder mask. Name detection relies on capitalisation, so the first two
        views are needed to match copies with different casing.
        """
        for max_kind in (WORD, UNIT, NAME):
            is_placeholder = (self.kinds != WORD) & (self.kinds <= max_kind)
            yield np.where(is_placeholder, self.kinds, self.values), is_placeholder


class SlotTokenizer:
    """Tokenizes Arrow string arrays and classifies each token as a word, number, unit or name."""

    def __init__(self, units: frozenset[str] = UNITS):
        self._units = units | {f"{unit}s" for unit in units}
        self._words = WordCache(self._records, _RECORD_DTYPE)

    def read(self, texts: pa.Array) -> Tokens:
        """Tokenize a batch of texts."""
        records, offsets = self._words.apply(texts)
        kinds = records["kind"].astype(np.uint8)
        follows_number = np.concatenate([[False], kinds == NUMBER])
        follows_number[offsets] = False
        kinds[(kinds == UNIT) & ~follows_number[:-1]] = WORD
        return Tokens(np.ascontiguousarray(records["value"]), kinds, offsets)

    def _records(self, words: Sequence[str]) -> Iterator[bytes]:
        for word in words:
            yield b"".join(
                map(
                    self._record,
                    _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word)),
                )
            )

    def _record(self, token: str) -> bytes:
        casefolded = token.casefold()
        if token[0].isdigit() or casefolded in NUMBER_WORDS:
            kind = NUMBER
        elif casefolded in self._units:
            kind = UNIT
        elif len(token) > 1 and token.istitle() and casefolded not in SENTENCE_OPENERS:
            kind = NAME
        else:
            kind = WORD
        return struct.pack("<QQ", xxh3_64_intdigest(casefolded.encode()), kind)
