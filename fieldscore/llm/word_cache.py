"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: A single space between two visible characters. Byte-level BPE never joins it with what comes before, so a text
#: may be cut there and the parts, which begin with that space, encoded on their own.
WORD_START = re.compile(r" (?<=\S )(?=\S)")

ENTRY_BYTES = 200  # what Python needs for a word besides its characters and its encoded form


class WordMemory(dict):
    """The encoded form of words, as bytes.

    ``encode_words`` encodes a list of words. Once the known words fill ``most_bytes``, those not met since the last
    time are forgotten, which bounds memory, whatever the length of the words, and never changes a result.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], most_bytes: int = 80_000_000):
        self.encode_words, self.most_bytes, self.older, self.bytes = encode_words, most_bytes, {}, 0

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known."""
        new = words.difference(self)
        if self.bytes > self.most_bytes:
            self.older = dict(self)
            self.clear()
            self.bytes, new = 0, words
        met = new.intersection(self.older)
        self._add(met, map(self.older.__getitem__, met))
        new = list(new.difference(met))
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            self._add(part, self.encode_words(part))

    def _add(self, words: Iterable[str], encoded: Iterable[bytes]) -> None:
        found = dict(zip(words, encoded))
        self.update(found)
        self.bytes += ENTRY_BYTES * len(found) + sum(map(len, found)) + sum(map(len, found.values()))
