"""Words of whole texts as 64-bit hashes, computed with array operations.

A word is a run of bytes other than space and tab to carriage return, with A-Z
lower-cased. Its hash depends on its bytes alone, so equal words agree on every
worker and in every run.
"""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits is usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        powers = np.full(size, _BASE, np.uint64)
        inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverses[0] = 1
        _powers, _inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    return _powers, _inverses


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hash of each word of a UTF-8 text, in order."""
    if not text:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text.translate(LOWER), np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[0::2], edges[1::2]
    powers, inverses = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * powers[:len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, ascending; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = mix(found * np.uint64(_BASE) + words[i:i + n])
    return np.unique(found)
