"""Hashes of every run of k consecutive words, from one 64-bit hash per word."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all windows of ``size`` words, by joining runs of doubled length.

    Window i covers words i .. i + size - 1; the result is empty for shorter texts.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    power, length = hashes, 1
    while True:
        if size & length:
            part = power[covered : covered + n]
            total = part.copy() if total is None else total * np.uint64(pow(_BASE, length, 1 << 64)) + part
            covered += length
        if covered == size:
            return total
        power = power[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + power[length:]
        length *= 2


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in at least one [start, start + length)."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
