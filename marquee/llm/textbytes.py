"""Vectorised work on the UTF-8 bytes of an Arrow text column.

Every function takes whole texts: a batch is cut between rows, never inside one, so that
a task holds about a megabyte of text at a time (or one text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 … base**(size-1) modulo 2**64, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:size]


def scramble(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64-bit values; equal keys stay equal."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows with about a megabyte of text; NULL counts as empty.

    The text of row i is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    for batch in batches:
        text = batch.column(column)
        if text.null_count:
            text = text.fill_null("")
        text = text.cast(pa.large_string())
        if not len(text):
            continue
        bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1)
            stop = min(stop, len(text))
            yield (batch.slice(start, stop - start), data[bounds[start]:bounds[stop]],
                   bounds[start:stop + 1] - bounds[start])
            start = stop


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts) of the runs of ``inside`` bytes, cut at row ends.

    The words of row i are those from ``firsts[i]`` up to ``firsts[i + 1]``.
    """
    size = len(inside)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.empty(size, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty(size, bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class RollingHash:
    """64-bit fingerprints of any stretch of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = len(data)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, size), out=self._sums[1:])
        self._unshift = _power_table(_BASE_INVERSE, size + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One fingerprint per stretch; equal bytes give equal fingerprints wherever they stand."""
        return scramble((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of ``length`` bytes, by start."""
        count = len(self._sums) - length
        return scramble((self._sums[length:] - self._sums[:count]) * self._unshift[:count])
