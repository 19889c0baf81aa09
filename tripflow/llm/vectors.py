"""Vector columns: which values take part, and their form as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import written


def usable(column: str = "embedding") -> Column:
    """True for vectors that are not null or zero and have only finite components."""
    return F.expr(f"coalesce({column} IS NOT NULL AND exists({column}, x -> x != 0)"
                  f" AND forall({column}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')), false)")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column in double precision; shorter vectors count as filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Each usable vector once, with its smallest vec_id as node and its number of copies; and the longest length."""
    held = vectors.where(usable()).where("vec_id IS NOT NULL").select("vec_id", "embedding")
    distinct = written(held.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    return distinct, distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
