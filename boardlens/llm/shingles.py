"""Word shingles of a text as 64-bit hashes that are the same in every process."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_powers: list[np.ndarray] = []


def powers_for(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for at least ``length`` places."""
    if not _powers or len(_powers[0]) < length:
        steps = [np.full(max(1 << 16, 2 * length), b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers[:] = map(np.cumprod, steps)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, words being what ASCII white space separates."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return hash_runs(data, (data != 32) & ((data < 9) | (data > 13)))[0]


def hash_runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per unbroken run of bytes that are ``inside``, and where each run starts."""
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    powers, inverse = powers_for(len(data))
    values = (data.astype(np.uint64) + np.uint64(1)) * inside * powers[:len(data)]
    return mix(np.add.reduceat(values, starts) * inverse[starts]), starts


def shingles(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words, sorted, with how often each occurs.

    A text of fewer words is a single shingle, and one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words, np.empty(0, np.int64)
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return np.unique(mix(rolled), return_counts=True)
