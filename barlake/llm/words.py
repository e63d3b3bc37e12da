"""Hashed words and word shingles of whole texts, computed on Arrow buffers.

Words are runs of bytes other than ASCII white space, with A-Z folded to a-z.
Every text is covered from its first byte to its last; memory is bounded by
working through a batch in segments that end at word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barlake.llm.common import row_slices

SEGMENT_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space and ASCII punctuation, for plain terms without either.
NO_TERM = WHITE_SPACE | np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_WORD_WEIGHT = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a group."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown when a longer segment comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, SEGMENT_BYTES + 4096)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_powers = _Powers()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's bounds in them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _segments(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut at white space or text bounds, about every SEGMENT_BYTES."""
    start, n = 0, len(data)
    while start < n:
        end = min(n, start + SEGMENT_BYTES)
        while end < n and not between[data[end]]:
            step = data[end:end + 4096]
            found = np.flatnonzero(between[step])
            nearest = bounds[np.searchsorted(bounds, end)]
            end = min(end + int(found[0]) if len(found) else end + len(step), int(nearest))
            if end == nearest:
                break
        yield start, end
        start = end


def hash_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = WHITE_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, start and end byte, and the number of words before each
    text. ``between`` marks the bytes that part words."""
    hashes, begins, ends = [], [], []
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    for a, b in _segments(data, bounds, between):
        part = data[a:b]
        inside = ~between[part]
        before = np.empty(len(part), dtype=bool)
        before[0] = False
        before[1:] = inside[:-1]
        cut = first[a:b + 1]
        start = np.flatnonzero(inside & (~before | cut[:-1]))
        if not len(start):
            continue
        after = np.empty(len(part), dtype=bool)
        after[-1] = False
        after[:-1] = inside[1:]
        end = np.flatnonzero(inside & (~after | cut[1:])) + 1
        _powers.to(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[part] * _powers.up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * _powers.down[start]))
        begins.append(start + a)
        ends.append(end + a)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64)
    begin = np.concatenate(begins)
    return np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, bounds)


def text_slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most_bytes`` of text: the first row, the row after
    the last, their bytes, and each text's bounds in them."""
    data, bounds = text_bytes(column)
    for a, b in row_slices(np.diff(bounds).tolist(), most_bytes):
        yield a, b, data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words. A shorter text
    counts as one run; a text without words has none."""
    if not len(words):
        return words
    return np.unique(windows(words, min(size, len(words))))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` successive words, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count] * _WORD_WEIGHT[i % 64]
    return mix(total)
