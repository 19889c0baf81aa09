"""Renaming, dropping and casting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.timestamps import TRIP_TIME_PATTERNS, parse_utc_wall_time


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from the frame are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; names absent from the frame are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType],
                 timestamp_patterns: Iterable[str] = TRIP_TIME_PATTERNS) -> DataFrame:
    """Cast columns in place from a name-to-type map, in one projection.

    A value that does not convert becomes null instead of failing the job.
    Text cast to a timestamp is parsed as UTC wall time with the given
    patterns; other casts use Spark's own conversion.
    """
    patterns = list(timestamp_patterns)

    def convert(name: str, target: str | T.DataType) -> Column:
        to_timestamp = (isinstance(target, T.TimestampType)
                        or (isinstance(target, str) and target.strip().lower() == "timestamp"))
        c = F.col(f"`{name}`")
        if to_timestamp and isinstance(df.schema[name].dataType, T.StringType):
            return parse_utc_wall_time(c, patterns)
        return c.try_cast(target)

    return df.withColumns({n: convert(n, t) for n, t in types.items() if n in df.columns})
