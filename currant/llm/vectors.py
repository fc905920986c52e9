"""Vectors in tables: which rows hold usable ones, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, all finite, and one that isn't zero."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0), F.lit(False))


def with_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` (array of double) of the usable rows."""
    return rows.where(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; vectors of another length than the first raise an error."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and (np.diff(column.offsets.to_numpy()) != len(values) // len(column)).any():
        raise ValueError("vectors differ in length")
    return values.reshape(len(column), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that neither very large nor very small numbers are lost."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))
