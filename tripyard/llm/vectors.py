"""Vectors as whole numbers, for sums and products that are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def whole_numbers(vector: Column, scale: int, largest: int, offset: int = 0) -> Column:
    """``floor(scale * x) + offset`` of each component, as long; products beyond ``largest`` either way
    count as that."""
    def whole(x: Column) -> Column:
        bounded = F.greatest(F.lit(-float(largest)), F.least(F.lit(float(largest)), x.cast("double") * scale))
        return F.floor(bounded).cast("long") + offset

    return F.transform(vector, whole)


def of_usual_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the most common length above zero (the smallest of several)."""
    size = F.size(vector)
    usual = rows.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(size == (usual["size"] if usual else -1))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)
