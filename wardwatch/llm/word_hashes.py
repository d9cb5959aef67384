"""Vectorised words and span hashes of Arrow text columns.

Texts stay in Arrow's UTF-8 buffer: words are found and hashed with whole-array
NumPy steps, so a task pays a few nanoseconds per character instead of a Python
call per word.  Hashes depend only on the bytes of a word, never on the task,
the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Everything in ASCII but digits and lower-case letters (capitals are folded first).
NOT_ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN_BASE = 0xC2B2AE3D27D4EB4F | 1
_WORD = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept between calls in sizes of powers of two."""
    return _powers(base, 1 << max(10, int(count).bit_length()))[:count]


@lru_cache(maxsize=2)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


class Words:
    """Words of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text i; ``begin`` and ``end`` are
    their byte positions in ``data``; ``hashes`` their 64-bit hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, fold: bool):
        self.data, self.offsets = data, offsets
        if fold:
            separator = separator.copy()
            separator[65:91] = separator[97:123]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~separator[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        borders = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[borders] = inside[borders]
        borders = borders[borders > 0]
        ends[borders - 1] = inside[borders - 1]
        self.begin, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, offsets)
        if len(self.begin):
            parts = _byte_codes(fold)[data] * powers(_BASE, len(data))
            parts[~inside[:-1]] = 0
            sums = np.add.reduceat(parts, self.begin)
            self.hashes = mix(sums * powers(pow(_BASE, -1, _WORD), len(data))[self.begin])
        else:
            self.hashes = np.empty(0, dtype=np.uint64)
        self._sums = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def span_hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """64-bit hashes of the word sequences start .. start + length - 1."""
        if self._sums is None:
            n = len(self.hashes)
            self._sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * powers(_SPAN_BASE, n + 1)[:n], dtype=np.uint64)])
        raw = self._sums[start + length] - self._sums[start]
        return mix(raw * powers(pow(_SPAN_BASE, -1, _WORD), len(self.hashes) + 1)[start])

    def span_starts(self, length: int) -> np.ndarray:
        """Every position where ``length`` words of one text stand, in order."""
        starts = np.maximum(self.counts() - length + 1, 0)
        shift = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(starts)[:-1]]), starts) if len(starts) else 0
        return np.arange(starts.sum()) + shift


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (UTF-8 of strings) and offsets of a string or binary column; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch with about ``size`` bytes of text each; one longer text is a slice of its own."""
    offsets = text_buffer(batch.column(column))[1]
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def words_of(texts: pa.Array, separator: np.ndarray = WHITE_SPACE, fold: bool = False) -> Words:
    """Words of a string column; ``fold`` treats A-Z as a-z."""
    return Words(*text_buffer(texts), separator, fold)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return hashes.view(np.int64)
