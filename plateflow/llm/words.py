"""Words and word shingles as arrays of numbers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash


class Remembered(dict):
    """Values of a function of a word, each worked out once; beyond ``most`` words it forgets
    all and starts afresh, so a worker's memory stays bounded."""

    def __init__(self, function: Callable[[str], float], most: int = 500_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.function(word)
        return value

    def array(self, words: list[str], dtype) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


_HASHES = Remembered(lambda w: xxhash.xxh3_64_intdigest(w.encode()))
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits."""
    x = x * _MIX[0]
    x ^= x >> np.uint64(29)
    x *= _MIX[1]
    x ^= x >> np.uint64(32)
    return x


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order; the same in every process."""
    return _HASHES.array(text.split(), np.uint64)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words. A shorter text is one shingle; no words, none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mixed(out ^ hashes[i:i + n])
    return out
