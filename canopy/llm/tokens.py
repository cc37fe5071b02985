"""Token ids of whole texts, quickly: each distinct word goes through the tokenizer once.

For tokenizer files that drop white space, lower-case the rest and split letters from
other characters before merging, the ids of a text are those of its words in turn. A
worker keeps the ids of the words it has seen; the tokenizer library encodes the others.
Spark reuses workers for later jobs, so jobs that need no ids let them go with ``forget``.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from unicodedata import is_normalized

#: Words of a generation. A worker keeps the ids of two (about 75 MB): when the younger is full, it
#: replaces the older, and words still in use move back. Only speed depends on it.
_KEPT_WORDS = 200_000
#: Runs of letters (and rare numerals, which need the full tokenizer) and runs of the rest.
_PIECES = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: The characters that stand for bytes in the vocabulary, where these are no visible Latin-1 characters.
_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_loaded: dict[str, "_Words"] = {}


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or word_bpe_49k.json in the folder $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Words(dict):
    """Ids by word (as bytes), encoded when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.merge = self.full.model.tokenize
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.older.get(word) or self._encoded(word)
        return ids

    def _encoded(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # of bytes: ASCII letters only
            return self._merged(word)
        if word[-1] in b".,;:!?":
            last = word[:-1].decode()[-1:]
            if last.isalpha() and last.islower():  # the mark is a piece of its own
                return self[word[:-1]] + self[word[-1:]]
        text = word.decode()
        if "'" in text or "<|" in text or text != text.lower() or not is_normalized("NFC", text):
            return self._ids(text)
        if text.isalpha():
            return self._merged(word)
        pieces = _PIECES.findall(text)
        return b"".join([self[p.encode()] for p in pieces]) if len(pieces) > 1 else self._ids(text)

    def _ids(self, text: str) -> bytes:
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, letters: bytes) -> bytes:
        """Ids of a word of letters only, which needs no normalising and no splitting: half the time."""
        text = letters.decode() if letters.isascii() else letters.decode("latin-1").translate(_BYTES)
        return array("I", [token.id for token in self.merge(text)]).tobytes()

    def start_generation(self) -> None:
        self.older = dict(self)
        self.clear()


def forget() -> None:
    """Free the tokenizers and words that an earlier job has left in this worker."""
    _loaded.clear()
    _give_back()


def rest() -> None:
    """After a task keep the younger words only: workers that wait take memory from those at work."""
    for words in _loaded.values():
        words.older = {}
    _give_back()


def _give_back() -> None:
    """Return freed memory to the system, where the C library can; it would keep what large arrays took."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def encode(text: str | None, path: str) -> bytes:
    """Ids of one whole text as little-endian unsigned 32-bit integers; null is an empty text."""
    words = _loaded.get(path)
    if words is None:
        _give_back()
        words = _loaded[path] = _Words(path)
    elif len(words) > _KEPT_WORDS:
        words.start_generation()
    raw = (text or "").encode()
    # special tokens are matched before lower-casing, so texts that may hold one keep their case
    return b"".join(map(words.__getitem__, raw.split() if b"<|" in raw else raw.lower().split()))
