"""Vectors in Spark columns and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_doubles(vector: str) -> Column:
    """The vector with double components; null if it is null or holds null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(finite, F.col(vector).cast("array<double>"))


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """A column of vectors as rows of doubles; shorter ones are filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == size).all():
        return values.reshape(len(column), size)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def sampled(vectors: DataFrame, column: str, size: int, most: int) -> np.ndarray:
    """At most ``most`` of the vectors, chosen by a hash of their content."""
    picked = vectors.select(column).orderBy(F.xxhash64(column)).limit(most).toArrow()
    return matrix(picked.column(column).combine_chunks(), size) if picked.num_rows else np.zeros((0, size))


def centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres of clusters among the points, by k-means; fewer if there are fewer points."""
    found = points[:count].copy()
    for _ in range(rounds if len(points) > count else 0):
        nearest = nearest_centre(points, found)
        sums, sizes = np.zeros_like(found), np.bincount(nearest, minlength=count)
        np.add.at(sums, nearest, points)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def nearest_centre(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For each point the number of the centre closest to it."""
    return ((found**2).sum(1) - 2 * points @ found.T).argmin(1)
