"""Token ids of whole texts, encoding each distinct word once per worker.

The word-level tokenizer drops white space and never joins characters across
it, so the ids of a text are the ids of its words in order. Corpora repeat
their words, and looking one up is far cheaper than encoding it.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib

from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4


class _Cache(dict):
    """``dict`` that computes missing values and starts over when it has grown to ``limit`` entries."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


#: Letters that lower-casing may turn into something the tokenizer would not; none is precomposed Latin.
_SPECIAL = re.compile("[^\x00-\u012f\u0131-\u024f]")


class WordEncoder:
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit integers in one byte string."""

    def __init__(self, path: str, max_words: int = 700_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._ids = _Cache(self._word, max_words)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x250)}

    def encode(self, text: str) -> bytes:
        if "<|" not in text and (text.isascii() or not _SPECIAL.search(text)):
            text = text.lower()  # the model ignores case, so this only leaves fewer distinct words
        return b"".join(map(self._ids.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        stem = word[:-1]
        if word[-1:] in (".", ",") and stem.isalpha() and stem.islower() and max(stem) < "\u0250":
            return self._ids[stem] + self._ids[word[-1]]  # a mark after a letter is a unit of its own
        if word.isalpha() and word.islower() and max(word) < "\u0250":
            # Lower-case Latin letters need no normalisation and are one unit to the model.
            plain = word if word.isascii() else word.translate(self._bytes)
            ids = [t.id for t in self._tokenizer.model.tokenize(plain)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; its words stay known from task to task."""
    return WordEncoder(path)


def id_bytes(token: int) -> bytes:
    return int(token).to_bytes(ID_BYTES, "little")


def crc32(ids: bytes) -> int:
    return zlib.crc32(ids)
