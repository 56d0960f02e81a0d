"""Vectorised word and shingle hashing of Arrow text columns.

All texts of a batch are hashed together on their UTF-8 bytes with numpy:
a rolling polynomial modulo 2**64 over random byte values gives each word
its hash, and a window of word hashes gives each shingle its hash. No Python
code runs per word or per character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240304)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: near-equal inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _POWERS, _INVERSES
    if len(_POWERS) < size:
        n = 1 << (size - 1).bit_length()
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE)], dtype=np.uint64)
        _INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
    return _POWERS, _INVERSES


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets into them; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; with ``fold``, letters A-Z count as a-z."""
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE[_LOWER] if fold else _BYTE)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run without ASCII white space, and each row's
    first word as offsets into them. Words never cross a row's end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    finishes[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes), np.searchsorted(starts, offsets)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words per row: (hashes, row offsets),
    ascending within a row. A row with fewer words has one hash of them all,
    a row without words none."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    word = spans_hash(data, starts, ends)
    count = np.diff(first)
    full = np.maximum(count - width + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), full)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full) + first[:-1][row]
    value = np.zeros(len(row), np.uint64)
    for i in range(width):
        at = begin + i
        there = at < first[1:][row]
        value = np.where(there, mix(value * np.uint64(3) + word[np.minimum(at, max(len(word) - 1, 0))]), value) if len(word) else value
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[keep], row[keep]
    return value, np.searchsorted(row, np.arange(len(count) + 1))


def runs_hash(word: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of word hashes."""
    powers, inverses = _tables(len(word) + 1)
    sums = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(word * powers[: len(word)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
