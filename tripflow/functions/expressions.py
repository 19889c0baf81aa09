"""Null, NaN and division helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, column: str) -> Column:
    """True where the column is null, or NaN for floating-point columns."""
    c = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True where none of the columns is null or NaN."""
    cols = list(columns) if columns is not None else df.columns
    return reduce(lambda a, b: a & b, [~is_missing(df, c) for c in cols], F.lit(True))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null for a zero or null denominator, never an error."""
    return F.try_divide(numerator, denominator)


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when two values differ, two nulls (or two NaNs) counting as equal."""
    return ~left.eqNullSafe(right)
