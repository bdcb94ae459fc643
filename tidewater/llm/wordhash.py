"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space and the five ASCII control
characters from tab to carriage return; A-Z count as a-z. All texts of a slice
are hashed in one go over their UTF-8 bytes, so no Python object is made per
word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Gives memory that this process has freed back to the system. An idle worker would keep it while other work needs it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work``, after which the memory that it took is released."""
    def run(table: pa.Table) -> pa.Table:
        try:
            return work(table)
        finally:
            release_memory()
    return run


def _powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n."""
    out = np.ones(n, np.uint64)
    done, step = 1, base & _MASK
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(step)
        done += take
        step = step * step & _MASK
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256)
    lower[65:91] += 32
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    return mix(lower.astype(np.uint64) + np.uint64(1)), blank


class WordHasher:
    """Hashes of the words of many texts; keeps its power tables between calls."""

    def __init__(self) -> None:
        self.values, self.blank = _byte_values()
        self._size = 0

    def _tables(self, n: int) -> None:
        if n > self._size:
            self._size = 1 << (n - 1).bit_length()
            self.up = _powers(_BASE, self._size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), self._size)

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for text i the index of its first word at i (one more entry than texts)."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
        self._tables(n)
        solid = ~self.blank[data]
        before = np.empty(n, bool)
        before[0] = False
        before[1:] = solid[:-1]
        cuts = ends[ends < n]
        before[cuts] = False
        first = np.flatnonzero(solid & ~before)
        after = np.empty(n, bool)
        after[-1] = False
        after[:-1] = solid[1:]
        cuts = cuts[cuts > 0]
        after[cuts - 1] = False
        last = np.flatnonzero(solid & ~after)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=total[1:])
        hashed = (total[last + 1] - total[first]) * self.down[first]
        return mix(hashed + (last - first).astype(np.uint64)), np.searchsorted(first, ends)

    def shingles(self, words: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` words; a shorter text is one shingle of all its words."""
        if not len(words):
            return words
        width = min(width, len(words))
        out = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - width + 1 + k]
        return mix(out)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts with at most ``size`` bytes, or one longer text: the first text's index, the bytes, and their offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        to = min(to, len(column))
        yield at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to
