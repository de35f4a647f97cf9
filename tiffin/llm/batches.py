"""Cutting Arrow text columns into pieces that are worked on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of about a megabyte, never cut inside a text; nulls count as empty."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield column.slice(first, last - first)
        first = last
