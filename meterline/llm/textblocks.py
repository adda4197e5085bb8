"""Whole texts of an Arrow batch as byte arrays, cut into words and hashed with numpy.

A block holds complete documents of about one megabyte, so the temporary arrays stay
small whatever the batch size; one longer document forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# White space that separates words: the blank and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the step and of its inverse, as far as needed yet


def _grown_powers(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            _powers[k] = np.full(1 << (size - 1).bit_length(), base, np.uint64)
            _powers[k][0] = 1
            np.multiply.accumulate(_powers[k], out=_powers[k])
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``: equal spans hash alike wherever they lie."""
    up, down = _grown_powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Consecutive documents of a batch: bytes, document bounds and, on demand, words."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, separator: np.ndarray = SPACE) -> Block:
        """Set ``starts`` and ``ends`` (bytes) of words, and ``words``: each document's first word."""
        inside = ~separator[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.words = np.searchsorted(self.starts, self.bounds)
        return self

    def word_hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        return span_hashes(_BYTE[self.data if data is None else data], self.starts, self.ends)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's documents in blocks of about ``size`` bytes; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def window_ends(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` words inside one document, and each one's document."""
    counts = np.maximum(np.diff(words) - length + 1, 0)
    document = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words[document] + inner, document
