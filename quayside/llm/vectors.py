"""Embedding columns as whole numbers and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Scaled entries are held within this bound, so that they are exact as doubles too.
LARGEST = 1 << 52


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be computed with.

    Rows go whose vector is null or empty, or holds a null, a NaN or an infinity.
    Of vectors of several lengths, those of the most frequent one stay (of equals the longest).
    """
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~broken)
    sizes = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (sizes["size"] if sizes else 0))


def scaled(column: str, steps: int) -> Column:
    """floor(steps * entry) of every entry, as bigint."""
    bound = float(LARGEST)
    return F.transform(column, lambda x: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), x.cast("double") * steps))))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """The rows of an Arrow list column of equal lengths."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1)
