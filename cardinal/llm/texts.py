"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A task hands over an Arrow column of texts; everything here works on slices of about a megabyte,
so memory follows the slice (or the one longest text), not the batch. A null text counts as empty.
Words are runs of bytes other than space and 0x09-0x0D. Those bytes never occur inside a
multi-byte UTF-8 character, so splitting bytes splits characters correctly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_SALTS = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_BYTES, _STEPS = _SALTS[:256], _SALTS[256:]
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_held = np.ones((2, 1), np.uint64)


def _powers(bits: int) -> np.ndarray:
    """At least the first 2**bits powers of the hash base and of its inverse; a worker keeps the longest rows made."""
    global _held
    if _held.shape[1] < 1 << bits:
        _held = np.empty((2, 1 << bits), np.uint64)
        for row, base in zip(_held, (_BASE, pow(_BASE, -1, 2**64))):
            row[:] = base
            row[0] = 1
            np.cumprod(row, out=row)
    return _held


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, "Texts"]]:
    """Consecutive pieces of a string column, each with the index of its first text.

    A piece holds about ``max_bytes`` of text and at least one whole text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, Texts(raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


class Texts:
    """A slice of texts: their bytes, where each begins, and the words in them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.count = data, bounds, len(bounds) - 1
        inside = ~_SPACE[data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(bounds))
        heads, tails = bounds[full], bounds[full + 1] - 1
        begin[heads], end[tails] = inside[heads], inside[tails]
        self.inside, self.starts, self.ends = inside, np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, bounds)  # the first word of each text, and the end

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.bounds])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
        """64-bit hashes of byte spans; with ``fold``, A-Z count as a-z."""
        up, down = _powers(max(20, len(self.data).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTES)[self.data] * up[:len(self.data)], out=sums[1:])
        spans = (sums[ends] - sums[starts]) * down[starts]
        return mix(spans + (ends - starts).astype(np.uint64) * _STEPS[0])

    def windows(self, width: int, fold: bool) -> tuple[np.ndarray, np.ndarray]:
        """A hash for the window of ``width`` words that begins at each word, and whether it fits its text."""
        words = self.hashes(self.starts, self.ends, fold)
        total = np.zeros(len(words), np.uint64)
        for k in range(min(width, len(words))):
            total[:len(words) - k] += words[k:] * _STEPS[k + 1]
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(words))
        return mix(total), room >= width

    def shingle_sets(self, width: int = 5) -> Iterator[np.ndarray]:
        """The sorted distinct word shingles of each text.

        A text with fewer words than ``width`` has one shingle, its whole sequence; one without
        words has none.
        """
        hashed, fits = self.windows(width, fold=True)
        short = np.flatnonzero((np.diff(self.first) < width) & (np.diff(self.first) > 0))
        if len(short):
            words = self.hashes(self.starts, self.ends, fold=True)
            for i in short:
                own = words[self.first[i]:self.first[i + 1]]
                whole = (own * _STEPS[1:len(own) + 1]).sum(dtype=np.uint64, keepdims=True)
                hashed[self.first[i]] = mix(whole + _STEPS[100 + len(own):][:1])[0]
                fits[self.first[i]] = True
        for i in range(self.count):
            span = slice(self.first[i], self.first[i + 1])
            yield np.unique(hashed[span][fits[span]])
