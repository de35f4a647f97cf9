"""Words and word sequences of whole Arrow text columns, hashed with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that end a word: the space and the ASCII controls from tab to carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# For word statistics, ASCII punctuation ends a word too.
PUNCTUATION = BLANKS.copy()
PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of about a megabyte, never inside a text.

    Yields the first row, the bytes (A-Z in lower case) and the offsets of the
    texts in them. Nulls count as empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1] or bytes(8), width)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (first, LOWER[data[offsets[first]:offsets[last]]],
               offsets[first:last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, offsets: np.ndarray,
          ends: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text (one more at the end)."""
    inside = ~ends[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[stops] - total[starts]) * down[starts])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word sequences of the given width.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = max(0, len(hashes) - width + 1)
    sums = np.zeros(runs, np.uint64)
    for k in range(width):
        sums += hashes[k:k + runs] * factors[k]
    sums = mixed(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(sums[a:b - width + 1]))
        elif b > a:
            short = (hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def text_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of an Arrow column, in order."""
    for _, data, offsets in slices(column):
        starts, stops, first = words(data, offsets)
        yield from shingles(word_hashes(data, starts, stops), first, width)
