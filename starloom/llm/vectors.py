"""Helpers for embeddings: which vectors can be used, and their components as integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    return vector.isNotNull() & finite


def floored(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component of usable vectors, one row each.

    Vectors shorter than ``width`` are filled up with zeros; longer ones are cut.
    """
    values = np.asarray(column.flatten(), dtype=np.float64)
    sizes = np.asarray(column.value_lengths(), dtype=np.int64)
    if len(values) != len(sizes) * width or (sizes != width).any():
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        filled = np.zeros((len(sizes), width))
        filled[row[at < width], at[at < width]] = values[at < width]
        values = filled
    return np.floor(values.reshape(-1, width) * scale).astype(np.int64)


def to_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows[:1].size)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def from_binary(column: pa.Array, kind: str) -> np.ndarray:
    """The matrix whose rows :func:`to_binary` has stored."""
    if not len(column):
        return np.zeros((0, 0), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
