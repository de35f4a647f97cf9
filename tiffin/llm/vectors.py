"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector column is there and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a double-precision matrix."""
    flat = pc.list_flatten(column)
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
