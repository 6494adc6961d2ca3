"""Vectorised hashing of words, shingles and byte strings over Arrow text columns.

A word is a maximal run of bytes other than the blank and the control
characters 0x09 to 0x0D, after lower-casing A to Z only.  All functions work
on whole texts.  Texts are handled in blocks of half a megabyte, so memory
follows the block size (or the longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so nothing collides)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            steps = np.full(max(n + 1, BLOCK_BYTES + 1), _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = _INVERSE
            self.down = np.cumprod(steps)
        return self.up, self.down


_powers = _Powers()


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of rows.

    Yields (first row, row after the last, bytes of the block, offsets into
    them).  A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a block, and how many words each text has."""
    n = len(data)
    lowered = _LOWER[data]
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_BLANK[data], out=inside[:n])
    starts = inside[:n].copy()
    starts[1:] &= ~inside[:n - 1]
    edges = offsets[:-1]
    edges = edges[edges < n]
    starts[edges] = inside[edges]          # words never cross texts
    starts_at = np.flatnonzero(starts)
    stops = inside[:n] & ~inside[1:]
    stops |= np.append(starts[1:], False) & inside[:n]
    ends_at = np.flatnonzero(stops) + 1
    up, down = _powers.upto(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends_at] - sums[starts_at]) * down[starts_at])
    counts = np.diff(np.searchsorted(starts_at, offsets))
    return hashes, counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and how many each text has.

    A text with fewer words gives one shingle of all its words, one without
    words gives none.
    """
    counts = np.asarray(counts, dtype=np.int64)
    firsts = np.cumsum(counts) - counts
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = int(per_text.sum())
    text = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(total) - np.repeat(np.cumsum(per_text) - per_text, per_text) + firsts[text]
    result = np.zeros(total, dtype=np.uint64)
    ends = (firsts + counts)[text]
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    for k in range(width):
        longer = mix(result * np.uint64(_BASE) + padded[at + k])
        result = np.where(at + k < ends, longer, result)
    return result, per_text
