"""Texts of an Arrow batch as flat NumPy arrays: words, hashes of byte ranges, and word shingles.

The operators that run Python inside tasks work on whole blocks of texts at a
time. A block holds a bounded number of bytes (one longer text stands alone),
so a task's memory does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
#: Blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def portions(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most `most` items, or one row each; `ends` counts the items up to each row's end."""
    at = 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, upto
        at = upto


def sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text of a string column."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column with at most `max_bytes` each; a longer text gets a slice of its own."""
    for low, high in portions(np.cumsum(sizes(texts)), max_bytes):
        yield texts.slice(low, high - low)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column one after the other, and where each text starts (with a last entry for the end). Null reads as empty."""
    column = pc.cast(pc.fill_null(column, ""), pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case; other bytes stay."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run without white space, and the index of each text's first word (with a last entry)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = SPACES[data]
    before, after = np.r_[True, space[:-1]], np.r_[space[1:], True]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    return starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n + n // 4 + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class RangeHashes:
    """64-bit hashes of any byte ranges of one array, from prefix sums: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._back = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within a text, and the run's text. A text with fewer words is one run."""
    counts = np.diff(first)
    runs = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][text]
    total, end = np.zeros(len(at), np.uint64), first[1:][text]
    for k in range(size):
        here = at + k
        inside = here < end
        total += np.where(inside, hashes[np.minimum(here, len(hashes) - 1)] * _WORD_FACTORS[k], 0) if len(at) else total
    return mix(total), text


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Copies of byte ranges one after the other, each followed by `pad`, and the length of each copy with its pad."""
    lengths = ends - starts + len(pad)
    place = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) + np.repeat(starts - place, lengths)
    out = data[np.minimum(source, len(data) - 1)] if len(data) else np.zeros(len(source), np.uint8)
    for k, byte in enumerate(pad):
        out[place + (ends - starts) + k] = byte
    return out, lengths
