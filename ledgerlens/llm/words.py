"""Word hashes for text operators that run in Python workers."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

import numpy as np
import xxhash

#: Lower-cases A to Z and leaves every other character as it is.
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Words are runs of anything but ASCII white space.
ASCII_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall

#: Odd constants that spread hashes over 64 bits.
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

MAX_REMEMBERED = 300_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(31))) * MIX_A
    return (values ^ (values >> np.uint64(29))) * MIX_B


class WordHashes(dict):
    """Maps words to 64-bit hashes, remembering up to ``most`` that it has met."""

    def __init__(self, most: int = MAX_REMEMBERED):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """One hash for each run of ``n`` items that lie ``step`` apart."""
    count = max(0, len(hashes) - (n - 1) * step)
    out = hashes[:count]
    for i in range(1, n):
        out = mix(out) + hashes[i * step:i * step + count]
    return out


def shingle_set(text: str | None, n: int, hashes: WordHashes,
                split: Callable[[str], list[str]] = ASCII_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words, or null, has none.
    """
    words = hashes.of(split(text.translate(ASCII_LOWER))) if text else np.empty(0, np.uint64)
    return np.unique(mix(sequence_hashes(words, min(n, max(1, len(words))))))
