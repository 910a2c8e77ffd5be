"""Vectorised hashing of words and spans over the bytes of many texts at once.

A text's bytes get random 64-bit codes.  Prefix sums of the codes times powers
of an odd base give the hash of any span in constant time, so words, word
n-grams and byte windows all cost a few NumPy passes and no loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_codes(lower: bool = False) -> np.ndarray:
    """A random code per byte value; with ``lower``, A-Z share the codes of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        table[65:91] = table[97:123]
    return table


def not_space() -> np.ndarray:
    """True for bytes of words that white space (space, tab to carriage return) separates."""
    mask = np.ones(256, bool)
    mask[[32, *range(9, 14)]] = False
    return mask


class Sums:
    """Prefix sums of a code sequence; ``of(start, end)`` is the hash of each span."""

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        steps = np.full(n, BASE, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(codes * powers[:-1], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def texts(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a binary column with about ``limit`` bytes; a longer text makes its own run.

    Yields first row, end row, their bytes, and the offset of each row's bytes (one more than rows).
    Null counts as empty.
    """
    _, ends, data = column.buffers()
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    at = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def words(raw: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more than rows)."""
    inside = is_word[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, at)
