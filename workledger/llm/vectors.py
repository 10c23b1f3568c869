"""Vectors in tables: which take part, and how tasks hold them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_steps(vector: str, steps: int) -> Column:
    """Each component x as floor(steps * x), a long; beyond its range, the nearest long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def matrix(column: pd.Series, width: int, dtype=np.int64) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    out = np.zeros((len(column), width), dtype)
    sizes = np.fromiter(map(len, column), np.int64, len(column))
    if sizes.any():
        out[np.arange(width)[None, :] < sizes[:, None]] = np.concatenate(column.to_numpy())
    return out
