"""Words and their hashes, computed for whole Arrow columns at once.

A word is a maximal run of bytes other than space and the five ASCII
controls from tab to carriage return.  These bytes never occur inside a
longer UTF-8 character, so words can be found in the encoded text without
decoding it.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


class Block(NamedTuple):
    """Some consecutive rows of a text column: their bytes and the row borders within them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``most_bytes``; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, borders, values = column.buffers()
    offsets = np.frombuffer(borders, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Byte spans of a block's words; row r has the words from ``rows[r]`` to ``rows[r + 1]``."""

    begin: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def words(block: Block, between: np.ndarray = SPACE) -> Words:
    """The words of a block; ``between`` tells of each byte whether it separates words."""
    inside = ~between[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = block.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    begin = np.flatnonzero(begins)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_draw = np.random.default_rng(20240229)
_BYTE = _draw.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


class SpanHasher:
    """64-bit polynomial hashes of byte spans, from one running sum over a block."""

    def __init__(self) -> None:
        self._power = self._inverse = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Equal spans get equal hashes wherever they stand; with ``fold_case`` A-Z count as a-z."""
        if len(data) > len(self._power):
            size = max(len(data), BLOCK_BYTES)
            self._power = np.cumprod(np.full(size, _BASE, np.uint64))
            self._inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTE)[data] * self._power[:len(data)], out=sums[1:])
        return mix((sums[end] - sums[begin]) * self._inverse[begin])
