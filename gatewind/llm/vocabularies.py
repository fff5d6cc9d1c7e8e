"""Load published tokenizer files as `tokenizers` library definitions and encode text with them.

Files are read on the driver, and their contents (a few megabytes) are broadcast.
"""

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from gatewind.llm.batches import sizes_to_offsets
from gatewind.llm.word_cache import WordCache

# Limit the batch size to keep the memory used by the library's per-token objects low.
_PIECES_PER_CALL = 2_000

# Sample text that covers every kind of split point used by the word cache.
_PROBE_TEXT = "One word,  two words. It's 3!\nReally?\n\n Yes; café au lait: so-so "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(directory) / name


def byte_characters() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(replacements)) for byte in range(256)]


def read_definition(path: str | Path) -> str:
    """Read a tokenizer definition from a `tokenizers` JSON file."""
    return Path(path).read_text(encoding="utf-8")


def definition_from_ranks(path: str | Path) -> str:
    """Build a byte-level BPE definition, without special tokens, from a file with a base64 token and rank per line.

    Rank files do not list merges: any two tokens can merge if the result is a token, and lower ranks merge first.
    Text is pre-tokenized into contractions, letters, digits, symbols and whitespace, as these vocabularies expect.
    """
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    byte_to_char = dict(enumerate(byte_characters()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


class Encoder:
    """Encodes Arrow text arrays as token ids, without special tokens, padding or truncation.

    Most tokenizers never merge across word boundaries, so each distinct word is encoded once and cached. If
    splitting a probe text changes its encoding, the cache is bypassed and full texts are encoded instead.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._words = WordCache(self._packed_ids, np.int32)
        self._wordwise = self._words.apply(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() == next(self._packed_ids([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._wordwise:
            return self._words.apply(texts)
        packed = list(self._packed_ids(texts.to_pylist()))
        return np.frombuffer(b"".join(packed), np.int32), sizes_to_offsets(
            [len(ids) // 4 for ids in packed]
        )

    def _packed_ids(self, texts: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("i", encoding.ids).tobytes()
