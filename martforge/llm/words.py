"""Words of many texts at once, as NumPy arrays over Arrow buffers.

A word is a run of bytes other than space and the controls 9 to 13, which is
the same as ``[^\\x20\\x09-\\x0D]+`` on the decoded text.  Word and n-gram
hashes are 64-bit and equal on every executor, so they can be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; bounds the memory of the arrays below.
PIECE_BYTES = 1 << 20
_BLOCK = 1 << 20
_BASE, _WORD_BASE = 0x9E3779B97F4A7C1B, 0xD6E8FEB86659FD93
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, least: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; sizes are powers of two, so few are kept."""
    return _powers(base, 1 << max(20, int(least).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, from one running sum."""
    n = len(values) + 1
    total = np.zeros(n, np.uint64)
    np.cumsum(values * _power_table(base, n)[: n - 1], out=total[1:])
    back = _power_table(pow(base, -1, 1 << 64), n)
    return (total[ends] - total[starts]) * back[starts]


class Words:
    """The words of the texts in one Arrow column; a NULL text has none.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        begins = inside & edge[:-1]
        begins[1:] |= inside[1:] & ~inside[:-1]
        stops = inside & edge[1:]
        stops[:-1] |= inside[:-1] & ~inside[1:]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes; the array is shared, so callers must not change it."""
        return self._hashes

    @cached_property
    def _hashes(self) -> np.ndarray:
        out, i = np.empty(len(self), np.uint64), 0
        while i < len(self):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, low + _BLOCK, "right")))
            starts, ends = self.starts[i:j] - low, self.ends[i:j] - low
            out[i:j] = _spans(_BYTE[self.data[low : low + ends[-1]]], starts, ends, _BASE) + ends.astype(np.uint64) - starts.astype(np.uint64)
            i = j
        return mix(out)

    def whole(self, size: int) -> np.ndarray:
        """Indexes of the words at which ``size`` consecutive words of one text start."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self))
        return np.flatnonzero(left >= size)


def ngrams(hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``size`` consecutive words from each start on."""
    return mix(_spans(hashes, starts, starts + size, _WORD_BASE))


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value per word over each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``PIECE_BYTES`` of text, never part of a text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            done = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, done + PIECE_BYTES, "right")))
            yield batch.slice(low, high - low)
            low = high


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The :func:`slices` of record batches, each with its words."""
    return ((part, Words(part.column(column))) for part in slices(batches, column))
