"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and the ASCII controls tab to
carriage return. Hashes are polynomial sums over the bytes of a word, taken
from prefix sums over a slice of texts, so no Python code runs per word.
Equal words have equal hashes in every process; different words collide with
a chance of about one in 2**60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2**64 for i up to size, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


@dataclass
class Words:
    """The words of a slice of texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray      # the bytes of all texts
    offsets: np.ndarray   # where each text begins in data, with the end last
    start: np.ndarray     # where each word begins in data
    end: np.ndarray       # and ends
    first: np.ndarray     # index of each text's first word, with the number of words last
    hashes: np.ndarray    # uint64 per word

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    """Words of the texts that lie in ``data`` between successive ``offsets``."""
    n = len(data)
    solid = ~_SPACE[data]
    opens = np.empty(n, dtype=bool)
    closes = np.empty(n, dtype=bool)
    if n:
        opens[0] = solid[0]
        opens[1:] = solid[1:] & ~solid[:-1]
        closes[-1] = solid[-1]
        closes[:-1] = solid[:-1] & ~solid[1:]
        edge = offsets[1:-1]
        edge = edge[(edge > 0) & (edge < n)]
        opens[edge] = solid[edge]
        closes[edge - 1] = solid[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    np.cumsum(values[data] * _power_table(_BASE, n), out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), n + 1)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) for runs of texts of about ``slice_bytes``; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, at, raw = column.buffers()
    at = np.frombuffer(at, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + slice_bytes, side="right")) - 1)
        yield low, high, data[at[low]:at[high]], at[low:high + 1] - at[low]
        low = high


def word_slices(column: pa.Array, lower: bool) -> Iterator[tuple[int, int, Words]]:
    """(first row, last row + 1, words) for runs of texts."""
    for low, high, data, offsets in text_slices(column):
        yield low, high, split_words(data, offsets, lower)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run, an empty one none."""
    h = words.hashes
    runs = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs *= np.uint64(_BASE)
        runs += h[k:k + len(runs)]
    runs = mix(runs)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            yield np.unique(runs[low:high - size + 1])
        elif high > low:
            total = high - low
            for x in h[low:high].tolist():
                total = (total * _BASE + x) & _MASK
            yield mix(np.array([total], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per numpy array."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
