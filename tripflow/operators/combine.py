"""Landing several sources in one raw layer, and bringing them under shared columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def combine_sources(frames_by_name: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union frames by exact column name, with a column naming each row's source.

    Columns are never renamed or converted; a column absent from a source is
    null in its rows.  A narrow union: no shuffle.
    """
    if not frames_by_name:
        raise ValueError("no sources to combine")
    clashing = [name for name, df in frames_by_name.items() if source_col in df.columns]
    if clashing:
        raise ValueError(f"sources {clashing} already have a column named {source_col!r}")
    tagged = [df.withColumn(source_col, F.lit(name)) for name, df in frames_by_name.items()]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    others = [c for c in combined.columns if c != source_col]
    return combined.select(*others, source_col)


# Shared trip columns and their types.
CONFORMED_TRIP_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_trip_id", T.StringType()),
    T.StructField("start_timestamp", T.TimestampType()),
    T.StructField("end_timestamp", T.TimestampType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("trip_total", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("pickup_community_area", T.IntegerType()),
    T.StructField("dropoff_community_area", T.IntegerType()),
])

# What each source calls the shared columns, where its name differs; None if it has no such column.
TRIP_SOURCE_COLUMNS: dict[str, dict[str, str | None]] = {
    "portal": {"source_trip_id": "trip_id"},
    "partner": {"source_trip_id": "ride_id", "start_timestamp": "start_time", "end_timestamp": "end_time",
                "trip_miles": "miles", "tips": "tip", "trip_total": "total", "company": "vendor",
                "pickup_community_area": "pickup_area", "dropoff_community_area": "dropoff_area"},
    "dispatch": {"source_trip_id": "dispatch_id", "start_timestamp": "pickup_at", "end_timestamp": "dropoff_at",
                 "tips": None, "trip_total": None},
}


def conform_trips(frames_by_name: Mapping[str, DataFrame],
                  columns: Mapping[str, Mapping[str, str | None]] = TRIP_SOURCE_COLUMNS) -> DataFrame:
    """One trip table over several sources, under the columns of ``CONFORMED_TRIP_SCHEMA``.

    Each frame holds one row per trip; ``columns`` names its columns.  Values
    stay as they are, only types are brought in line.  A narrow union.
    """
    if not frames_by_name:
        raise ValueError("no sources to conform")
    frames = []
    for name, df in frames_by_name.items():
        own = {f.name: columns[name].get(f.name, f.name) for f in CONFORMED_TRIP_SCHEMA.fields[1:]}
        frames.append(df.select(F.lit(name).alias("source"), *[
            (F.lit(None) if c is None else F.col(c)).cast(CONFORMED_TRIP_SCHEMA[shared].dataType).alias(shared)
            for shared, c in own.items()]))
    return reduce(DataFrame.union, frames)
