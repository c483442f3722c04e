"""Words, lines and hashes of many texts at once, as NumPy arrays.

A block of texts is one run of UTF-8 bytes with a start for each text. All
functions work on whole blocks; memory stays a small multiple of a block, which
holds a few megabytes or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = np.cumprod(known, dtype=np.uint64)
    return _powers[base][:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


@dataclass
class Block:
    """Texts side by side: ``data`` holds their bytes, text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text(self, i: int) -> np.ndarray:
        return self.data[self.starts[i] : self.starts[i + 1]]

    @cached_property
    def white(self) -> np.ndarray:
        return _WHITE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        before = edge[:-1].copy()
        before[1:] |= self.white[:-1]
        after = edge[1:]
        after[:-1] |= self.white[1:]
        return np.flatnonzero(before & ~self.white), np.flatnonzero(after & ~self.white) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Number of words before each text, and in all."""
        return np.searchsorted(self.words[0], self.starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes, equal for equal bytes wherever they stand."""
        data = _LOWER[self.data] if lower else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
        return scramble((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a number per byte over each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.starts])


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts or bytes into blocks; null counts as empty."""
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = texts.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most_bytes, "right")) - 1)
        yield Block(i, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
        i = j


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` items in a row that lie in one text, and the first item's index.

    ``bounds`` has the number of items before each text, and in all.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = mixed * _U64(_BASE) + hashes[k : k + n]
    inside = np.ones(len(hashes) + 1, bool)
    for k in range(1, width):
        late = bounds[1:] - k
        inside[late[late >= bounds[:-1]]] = False
    first = np.flatnonzero(inside[:n])
    return scramble(mixed[first]), first


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
