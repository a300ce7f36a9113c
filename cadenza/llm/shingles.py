"""Hashes of words and of runs of words, by arrays over the bytes of a text.

Words are runs of characters other than space and ``\\t`` to ``\\r``, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts that are Python strings at a time.
TEXTS_AT_ONCE = 200
BYTES = np.arange(256)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
#: A random value for each byte, the same in every process.
VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER] * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def each_text(texts: pa.Array) -> Iterator[str]:
    """The texts of a column one after the other, null as an empty one, without holding all of them as strings."""
    for begin in range(0, len(texts), TEXTS_AT_ONCE):
        for text in texts.slice(begin, TEXTS_AT_ONCE).to_pylist():
            yield text or ""


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse mod 2**64, kept for texts up to the longest so far."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    return placed_word_hashes(np.frombuffer(text.encode(), np.uint8))[0]


def placed_word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for a text's bytes, with the byte at which each word starts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    border = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = border[::2], border[1::2]
    powers, inverses = powers_of_base(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), starts


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words together if they are fewer, and none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mixed(total)
