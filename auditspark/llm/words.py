"""Vectorised word and word-sequence hashes of Arrow text columns.

Words are maximal runs of bytes other than blank and 0x09-0x0D. Texts are
taken in slices of at most a megabyte, so memory does not depend on the size
of an Arrow batch; only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHORT_SLICE = 1 << 18  # for tasks that hold much else

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd multipliers, so that powers have inverses modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, (SHORT_SLICE if size <= SHORT_SLICE + 1 else SLICE_BYTES) + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:size]


def powers(size: int) -> np.ndarray:
    """Multipliers that tell the places of a sequence's words apart: shifting one by k multiplies it by the k-th."""
    return _power_table(_WORD_BASE, size)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of consecutive texts of a column.

    ``first`` is the index of the first text; ``bounds[i]:bounds[i + 1]`` are
    the words of text ``first + i``; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_column(column: pa.Array) -> pa.Array:
    """``column`` as text with 64-bit offsets, null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def words_of(column: pa.Array, lower: bool = False, most: int = SLICE_BYTES) -> Iterator[Words]:
    """Split and hash the words of every text of ``column``, in slices of at most ``most`` bytes or one text."""
    column = text_column(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first] : offsets[last]]
        yield _split(first, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def _split(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = ~_SPACES[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    # A text's end also ends a word.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        values = (data.astype(np.uint64) + np.uint64(1)) * solid
        values *= _power_table(_BYTE_BASE, len(data))
        sums = np.add.reduceat(values, starts)
        hashes = mix(sums * _power_table(pow(_BYTE_BASE, -1, 1 << 64), len(data))[starts])
    return Words(first, data, starts, ends, np.searchsorted(starts, offsets), hashes)


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive values, ignoring text bounds."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_WORD_BASE, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power_table(pow(_WORD_BASE, -1, 1 << 64), n))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``size`` words inside single texts: first word's index, hash."""
    hashed = sequences(words.hashes, size)
    text = words.text_of_word()
    at = np.flatnonzero(text[: len(hashed)] == text[size - 1 :]) if len(hashed) else np.zeros(0, np.int64)
    return at, hashed[at]
