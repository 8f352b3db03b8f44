"""Vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 2**63  # what a 64-bit number cannot hold any more


def is_sound(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def peak(numbers: np.ndarray) -> int:
    """The largest magnitude, as a Python integer."""
    return max(int(numbers.max()), -int(numbers.min())) if numbers.size else 0


def on_grid(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * component)``, one row a vector; shorter vectors are filled with zeros, longer ones cut at ``width``.

    The numbers are 64-bit integers, or Python integers where one of them needs more.
    """
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    small = np.abs(flat).max(initial=0) < WORD
    flat = flat.astype(np.int64) if small else np.array([int(v) for v in flat], dtype=object)
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.arange(int(lengths.max(initial=0))) < lengths[:, None]
    full = np.zeros(filled.shape, dtype=flat.dtype)
    full[filled] = flat
    out = np.zeros((len(vectors), width), dtype=flat.dtype)
    shared = min(width, full.shape[1])
    out[:, :shared] = full[:, :shared]
    return out
