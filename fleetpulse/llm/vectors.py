"""Columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Each component x as the whole number floor(factor * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def most_common_length(vectors: DataFrame, parts: int = 1) -> int:
    """The length that most vectors (x) have, of those that ``parts`` divides; 0 if none has."""
    size = F.size("x")
    found = vectors.where((size > 0) & (size % parts == 0)).groupBy(size.alias("length")) \
        .count().orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 0


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of a batch, one in each row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
