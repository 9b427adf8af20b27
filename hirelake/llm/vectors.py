"""Vectors in whole numbers, shared by clustering and search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str | Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(usable, F.lit(False))


def in_steps(vector: str | Column, scale: int) -> Column:
    """Each component x as floor(scale * x), calculated in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows
