"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

Splitting and hashing whole Arrow batches costs a few nanoseconds per byte,
where a Python loop over words costs a hundred nanoseconds per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [*range(0x09, 0x0E), 0x20])
#: Bytes of lower-cased words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.isin(_BYTES, [*b"0123456789abcdefghijklmnopqrstuvwxyz"]) | (_BYTES >= 0x80)

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Texts(NamedTuple):
    """UTF-8 bytes of several texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Texts:
        """The same texts with A-Z lower-cased."""
        return Texts(_LOWER[self.data], self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in `mask`."""
        upto = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return upto[self.offsets[1:]] - upto[self.offsets[:-1]]


class Words(NamedTuple):
    """Byte positions of words; those of text i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column (null: empty) in runs of about `limit` bytes, at least one text each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row])
        row = upto


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Longest runs of bytes of the class `letters` (256 flags) within each text."""
    solid = letters[texts.data]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(solid))]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    start[edges] = solid[edges]
    end[:-1] &= ~solid[1:]
    end[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = words.end - words.start
    hashes = _mix((eight[words.start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * np.uint64(_STEP))
    long, at = np.flatnonzero(size > 8), 8
    while len(long):
        part = eight[words.start[long] + at] & _KEEP[np.minimum(size[long] - at, 8)]
        hashes[long] = _mix(hashes[long] * np.uint64(3) ^ part)
        at += 8
        long = long[size[long] > at]
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` neighbouring word hashes, text borders not minded."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * np.uint64(pow(_STEP, i + 1, 1 << 64))
    return _mix(total)


def windows_within(words: Words, width: int) -> np.ndarray:
    """Flags of the windows of hash_windows() that lie within one text."""
    n = max(0, int(words.first[-1]) - width + 1)
    crossing = np.zeros(n + 1, np.int64)
    borders = words.first[1:-1]
    np.add.at(crossing, np.clip(borders - width + 1, 0, n), 1)
    np.add.at(crossing, np.clip(borders, 0, n), -1)
    return np.cumsum(crossing[:n]) == 0
