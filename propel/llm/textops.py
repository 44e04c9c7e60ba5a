"""Arrow text columns as flat NumPy code-point arrays.

Operators that look at every character work on whole batches of documents at
once: the UTF-8 buffer of an Arrow column becomes one array of code points
with the documents' offsets into it.  ``chunks`` bounds how much text is
unpacked at a time, so memory does not depend on the batch or document count.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]


class Text(NamedTuple):
    """Some documents: their UTF-8 bytes, code points, and where each document begins and ends in both."""

    data: bytes
    points: np.ndarray
    point_at: np.ndarray
    byte_at: np.ndarray


def unpack(column: pa.Array) -> Text:
    """Flatten a string column; nulls count as empty texts."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    byte_at = np.zeros(len(column) + 1, np.int64)
    np.cumsum(sizes, out=byte_at[1:])
    data = b"".join(x for x in pc.cast(column, pa.binary()).to_pylist() if x)
    points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return Text(data, points, byte_at, byte_at)
    leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(leads, out=seen[1:])
    return Text(data, points, seen[byte_at], byte_at)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column of about ``limit`` bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(block)) + 1
    edges = [0, *cuts.tolist(), len(column)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield column.slice(start, stop - start)


@lru_cache(maxsize=1)
def categories() -> np.ndarray:
    """For every code point, the first letter of its Unicode general category as a byte."""
    names = "".join([unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1)])
    return np.frombuffer(names.encode("ascii"), np.uint8)


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """For every code point, its lower-case code point; itself where that is not a single one."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def character_values() -> np.ndarray:
    """A random-looking 64-bit value for every code point."""
    return mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RunHasher:
    """64-bit hashes of any stretches of a text, from one pass of prefix sums."""

    BASE = 0x5851F42D4C957F2D
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, points: np.ndarray) -> None:
        size = 1 << max(12, len(points).bit_length())
        self.inverse = _powers(self.INVERSE, size)
        self.sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(character_values()[points] * _powers(self.BASE, size)[:len(points)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of True that stays within one document."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(n + 1, bool)
    first[edges] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run without blank, tab or line break."""
    return runs((points != 0x20) & ((points < 0x09) | (points > 0x0D)), edges)


def plain_words(column: pa.Array, digits: bool = False) -> tuple[pa.StringArray, np.ndarray]:
    """All words of a string column in order, and the number of the first word of every text.

    A word is a run of ASCII letters and characters beyond ASCII, with
    ``digits`` also of digits.  Only A to Z are lowered; nulls have no words.
    """
    column = pc.fill_null(pc.cast(column, pa.string()), "")
    _, offsets, data = column.buffers()
    byte_at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    kept = np.arange(256, dtype=np.uint8)
    kept[:128] = 0
    letters = np.arange(ord("a"), ord("z") + 1, dtype=np.uint8)
    kept[letters] = kept[letters - 32] = letters
    if digits:
        kept[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    shown = kept[np.frombuffer(data or b"", np.uint8)[byte_at[0]:byte_at[-1]]]
    byte_at -= byte_at[0]
    inside = shown > 0
    starts, ends = runs(inside, byte_at)
    word_at = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=word_at[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(word_at), pa.py_buffer(shown[inside]))
    return words, np.searchsorted(starts, byte_at)
