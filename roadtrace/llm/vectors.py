"""Vectors shared by the operators that compare embeddings: which are usable, and how they travel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def matrix_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of number lists as a matrix of doubles; short rows end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def unpack(data: bytes, kind: type, rows: int | None = None) -> np.ndarray:
    """Numbers from their bytes; with ``rows`` a matrix."""
    values = np.frombuffer(data, kind)
    return values if rows is None else values.reshape(rows, -1)
