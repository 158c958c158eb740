"""Word and shingle codes of whole texts, for use inside Spark tasks.

A word is a run of characters other than the ASCII white space characters, as
``bytes.split`` cuts it. Words become 64-bit codes that are equal on every
executor, and windows of words become one code each.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words remembered per Python worker before the memory is started afresh.
REMEMBERED_WORDS = 400_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordCodes(dict):
    """Maps a word (bytes) to its 64-bit code and remembers it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_codes = WordCodes()


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def codes_of(words: list[bytes]) -> np.ndarray:
    """64-bit code of every word, in order."""
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the codes over the whole 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code per window of ``size`` consecutive words; none if the text is shorter."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = codes[:count].copy()
    for step in range(1, size):
        total *= _MULTIPLIER
        total += codes[step : step + count]
    return mixed(total)


def shingle_set(codes: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct shingle codes in ascending order.

    A text with fewer than ``size`` words is one shingle of all its words; a
    text without words has none.
    """
    if 0 < len(codes) < size:
        return window_codes(codes, len(codes)) ^ np.uint64(len(codes))
    shingles = window_codes(codes, size)
    shingles.sort()
    if len(shingles) > 1:
        shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
    return shingles
