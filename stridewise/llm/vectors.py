"""Vectors as rows of double-precision numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def usable_vector(vector: Column, kind: type[np.floating] = np.float64) -> Column:
    """The components as little-endian doubles, or as ``kind``; null for a vector that is missing, zero, or has a missing or non-finite component."""

    @F.arrow_udf(BinaryType())
    def doubles(vectors: pa.Array) -> pa.Array:
        rows = (None if v is None or None in v else np.array(v, kind) for v in vectors.to_pylist())
        return pa.array([None if v is None or not np.isfinite(v).all() or not v.any() else v.tobytes() for v in rows], pa.binary())

    return doubles(vector)


def matrix(column: pa.ChunkedArray | pa.Array, kind: type[np.floating] = np.float64) -> np.ndarray:
    """Binary rows of equal length, with components of ``kind``, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
