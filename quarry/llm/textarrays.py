"""Texts of an Arrow batch as flat byte arrays, for vectorised word and substring hashing.

A column of strings lies in one UTF-8 buffer with offsets, so words, shingles
and fixed-length substrings of thousands of texts can be hashed by a few numpy
operations instead of a Python loop. Words are separated by the ASCII white
space characters ``\\x20`` and ``\\x09`` to ``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order and low bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of ``value(byte i) * BASE ** i``; differences hash any substring."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``[start, end)``, equal for equal bytes anywhere."""
    inverse = powers(BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column as ``(first row, bytes, offsets)``.

    Each slice holds whole texts of about ``max_bytes`` together, or one longer
    text, which bounds the arrays built from it. Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(column), row + 65_535)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def run_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none crossing texts, and each text's first run (and the total)."""
    begins, stops = inside.copy(), inside.copy()
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops[:-1] &= ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word (and the total)."""
    return run_bounds(~IS_SPACE[data], offsets)


#: Shingle hashes keep this many bits, so that a text's number fits above them in one sort key.
SHINGLE_BITS = 48


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``n_words`` words of each text, A-Z lower-cased.

    Returns the hashes, sorted within each text, and the offsets of the texts'
    sets. A text with fewer words has its whole word sequence as its only
    shingle; a text without words has none. ``offsets`` bounds fewer than
    65,536 texts, as ``text_buffers`` yields them.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = substring_hashes(prefix_sums(LOWER[data]), starts, ends)
    n = np.diff(first)
    base = np.uint64(BASE)
    rolled = words.copy()
    for k in range(1, n_words):
        rolled[:-k] = rolled[:-k] * base + words[k:]
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    whole = np.arange(len(words)) + n_words <= np.repeat(first[1:], n)
    for text in np.flatnonzero((n > 0) & (n < n_words)):
        h = int(n[text])
        for w in words[first[text] : first[text + 1]]:
            h = (h * BASE + int(w)) & 0xFFFFFFFFFFFFFFFF
        rolled[first[text]], whole[first[text]] = h, True
    shift = np.uint64(SHINGLE_BITS)
    keys = np.sort(owner[whole] << shift | mix(rolled[whole]) >> np.uint64(64 - SHINGLE_BITS))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << shift)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds
