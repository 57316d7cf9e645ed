"""Texts of an Arrow batch as byte arrays, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``most`` bytes of text, or one longer text.

    Each comes with the bytes of its texts, end to end, and where each text starts
    (one entry more than rows). A null text is empty.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64, count=column.offset + len(column) + 1)[column.offset :]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(column):
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
            yield batch.slice(i, j - i), whole[at[i] : at[j]], at[i : j + 1] - at[i]
            i = j


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mixed((codes + np.uint64(1)) * np.uint64(_BASE))


LETTERS = _letters()


@lru_cache(maxsize=1)
def powers_of_base(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word (A-Z in lower case, ASCII white space between), and each text's first word."""
    n = len(data)
    inside = ~WHITE[data]
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last[:-1] &= ~inside[1:] | edge[1:n]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = powers_of_base(1 << max(20, int(n + 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers[:n], out=sums[1:], dtype=np.uint64)
    return mixed((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, starts)


def grouped(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return zip(np.concatenate([[0], cuts]).tolist(), np.concatenate([cuts, [len(keys)]]).tolist()) if len(keys) else iter(())
