"""Embedding columns: which rows can be compared, and their values as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components are held within this size, so that sums of their products stay exact in double precision.
LARGEST_COMPONENT = 1 << 20


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; never null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_components(vector: Column, scale: int, largest: int = LARGEST_COMPONENT) -> Column:
    """Each component times ``scale``, rounded down to an integer of at most ``largest`` either way."""
    bound, kind = F.lit(float(largest)), "int" if largest < 1 << 31 else "long"
    return F.transform(vector, lambda x: F.floor(F.greatest(-bound, F.least(bound, x.cast("double") * scale))).cast(kind))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix of doubles; shorter lists end in zeros."""
    lengths = np.asarray(pc.list_value_length(column))
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(column))
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
