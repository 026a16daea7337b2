"""Words, word hashes and window hashes shared by the text operators.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return: exactly what ``bytes.split()``
yields on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Entries a per-task word table may hold before it starts afresh.
TABLE_LIMIT = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordTable(dict):
    """A bounded memo from word to a value computed once per distinct word.

    Words longer than ``longest`` are computed each time, so that the table's bytes are bounded too.
    """

    def __init__(self, compute, limit: int = TABLE_LIMIT, longest: int | None = None):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if self.longest is None or len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def hash_table() -> WordTable:
    return WordTable(xxhash.xxh64_intdigest)


def word_hashes(words: list[bytes], table: WordTable) -> np.ndarray:
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive hashes, in order; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total *= _MIX
        total += hashes[j:j + count]
        total ^= total >> np.uint64(31)
    return total


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values, by doubling window widths."""
    count, width = len(values) - size + 1, 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width:size - width + count])
