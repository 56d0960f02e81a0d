"""Vectors as Spark columns and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, one of them not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x.cast("double")), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def sizes(vectors: DataFrame, column: str) -> list[int]:
    """The lengths that the vectors have, ascending."""
    return sorted(r["size"] for r in vectors.select(F.size(column).alias("size")).distinct().collect())


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
