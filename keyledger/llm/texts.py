"""Texts as byte arrays: words and their hashes for many documents at once, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 never uses these bytes inside a longer
character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20_260_302)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers never vanish


def pieces(column: pa.Array, limit: int = 1 << 19) -> Iterator[pa.Array]:
    """Consecutive values of a text or binary column of about ``limit`` bytes each, one value at least."""
    if len(column):
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(column)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield column.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # idle workers live on and would keep it


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batches whose ``column`` holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        at = 0
        for piece in pieces(batch.column(column), limit):
            yield batch.slice(at, len(piece))
            at += len(piece)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins and the last ends; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the number of words before each text (and after the last)."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
    return mixed(np.add.reduceat(_BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * powers[place], begins))


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with every bit depending on all others."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))
