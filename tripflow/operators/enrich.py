"""Derived trip columns: duration, speed and the load stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.expressions import safe_ratio


def add_trip_duration(df: DataFrame) -> DataFrame:
    """trip_duration: epoch seconds of the end minus those of the start.

    Taken from the timestamps, not from the reported trip_seconds; null if
    either timestamp is null, and zero or negative values stay.
    """
    return df.withColumn(
        "trip_duration",
        F.unix_seconds("end_timestamp") - F.unix_seconds("start_timestamp"),
    )


def add_avg_speed(df: DataFrame) -> DataFrame:
    """avg_speed: trip_miles / (trip_duration / 3600) in miles per hour.

    Null when the duration is zero or null or miles are null; NaN miles give NaN.
    """
    return df.withColumn("avg_speed", safe_ratio(F.col("trip_miles"), F.col("trip_duration") / 3600))


def enrich_trips(df: DataFrame) -> DataFrame:
    """Add trip_duration, then avg_speed; every row is kept."""
    return add_avg_speed(add_trip_duration(df))


def add_load_ts(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """load_ts: one instant shared by every row of a load.

    ``current_timestamp`` is fixed once per query by the optimizer; pass
    ``at`` so that several writes of one load share the same instant.  A
    naive ``at`` is taken as UTC.
    """
    if at is not None and at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("load_ts", stamp)
