"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A column's texts lie one after another in one byte buffer, so words are found
and hashed for all texts at once with numpy instead of word by word: a prefix
sum of ``byte * B**position`` (modulo 2**64) gives the hash of any byte range
in two lookups. Two different words share a hash with a chance of about
2**-64. Upper-case A-Z counts as lower case; other letters stay as they are.
Null texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone. Larger blocks
#: need arrays that the allocator returns to the system after each use, which costs more than the work.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Word bytes when words are separated by ASCII white space.
BY_SPACE = np.ones(256, dtype=bool)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes when words are runs of ASCII letters, digits and non-ASCII characters.
BY_LETTERS = np.zeros(256, dtype=bool)
BY_LETTERS[48:58] = BY_LETTERS[65:91] = BY_LETTERS[97:123] = BY_LETTERS[128:] = True


@dataclass
class Words:
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    #: The last two bytes of each word (one, if it has no more), for :func:`words_of`.
    tails: np.ndarray | None = None


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xFF51AFD7ED558CCD)
    x ^= x >> _U64(33)
    x *= _U64(0xC4CEB9FE1A85EC53)
    x ^= x >> _U64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=_U64)
    out[0] = 1
    return np.cumprod(out, dtype=_U64)


class ByteHasher:
    """Hashes of byte ranges within one buffer, equal for equal bytes anywhere."""

    _up = _powers(BASE, 1 << 16)
    _down = _powers(pow(BASE, -1, 1 << 64), 1 << 16)

    def __init__(self, data: np.ndarray):
        cls, n = type(self), len(data)
        if n >= len(cls._up):
            cls._up, cls._down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self._sums = np.zeros(n + 1, dtype=_U64)
        np.cumsum((data.astype(_U64) + _U64(1)) * cls._up[:n], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data, bounds


def blocks(bounds: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of at most ``most`` bytes together, or of one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def words_of(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = BY_SPACE) -> Iterator[Words]:
    """Hashes of the words of all texts, in order, a block of texts at a time."""
    data, bounds = text_bytes(column)
    for first, last in blocks(bounds):
        block = _LOWER[data[bounds[first]:bounds[last]]]
        edges = bounds[first:last + 1] - bounds[first]
        inside = np.zeros(len(block) + 1, dtype=bool)
        inside[:-1] = word_bytes[block]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        cut = np.zeros_like(inside)
        cut[edges] = True
        starts = np.flatnonzero(inside & (~before | cut))
        ends = np.flatnonzero(before & (~inside | cut))
        tails = block[ends - 1].astype(np.uint16)
        tails += np.where(ends - starts > 1, block[ends - 2], 0).astype(np.uint16) << np.uint16(8)
        yield Words(first, ByteHasher(block).ranges(starts, ends), np.searchsorted(starts, edges), tails)


def shingles_of(words: Words, size: int = 5) -> Words:
    """Hashes of every run of ``size`` words; a shorter text that has words is one shingle."""
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    found = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(found)))
    if not len(hashes):
        return Words(words.first, hashes, out_bounds)
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], found)
    have = np.repeat(np.minimum(counts, size), found)
    total = have.astype(_U64)
    for k in range(size):
        term = hashes[np.minimum(at + k, len(hashes) - 1)]
        total = total * _U64(BASE) + np.where(k < have, term, _U64(0))
    return Words(words.first, mixed(total), out_bounds)
