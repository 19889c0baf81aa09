"""Reading the landed trip export into typed trip rows.

The export lands as CSV files, or as a Parquet copy of them, with the two
trip timestamps as text.  ``type_trip_rows`` is the one place where that
text becomes timestamps, so batch and streaming jobs type rows alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.timestamps import parse_utc_wall_time
from tripflow.operators.columns import rename_columns
from tripflow.sources.files import read_csv
from tripflow.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

TIMESTAMP_RENAMES = {
    "trip_start_timestamp": "start_timestamp",
    "trip_end_timestamp": "end_timestamp",
}

# Header names of the portal's CSV export and the project's names for them.
PORTAL_HEADER_NAMES = {
    "Trip ID": "trip_id",
    "Taxi ID": "taxi_id",
    "Trip Start Timestamp": "trip_start_timestamp",
    "Trip End Timestamp": "trip_end_timestamp",
    "Trip Seconds": "trip_seconds",
    "Trip Miles": "trip_miles",
    "Pickup Census Tract": "pickup_census_tract",
    "Dropoff Census Tract": "dropoff_census_tract",
    "Pickup Community Area": "pickup_community_area",
    "Dropoff Community Area": "dropoff_community_area",
    "Fare": "fare",
    "Tips": "tips",
    "Tolls": "tolls",
    "Extras": "extras",
    "Trip Total": "trip_total",
    "Payment Type": "payment_type",
    "Company": "company",
    "Pickup Centroid Latitude": "pickup_centroid_latitude",
    "Pickup Centroid Longitude": "pickup_centroid_longitude",
    "Dropoff Centroid Latitude": "dropoff_centroid_latitude",
    "Dropoff Centroid Longitude": "dropoff_centroid_longitude",
}


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """The landed export as stored (timestamps still text), with the declared schema."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def type_trip_rows(raw: DataFrame) -> DataFrame:
    """Parse both trip timestamps and give them their typed names.

    Every other column keeps its name, value and position; repeats and
    versions stay.
    """
    return raw.select(
        *[
            parse_utc_wall_time(F.col(c)).alias(TIMESTAMP_RENAMES[c])
            if c in TIMESTAMP_RENAMES else F.col(f"`{c}`")
            for c in raw.columns
        ]
    )


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed trip rows from a landed Parquet export, without a type inference pass."""
    return type_trip_rows(read_raw_trips(spark, path))


def portal_csv_schema(header: Sequence[str]) -> T.StructType:
    """A CSV schema in header order: the declared type for each known column
    (under its portal or project name), text for any other column."""
    types = {f.name: f.dataType for f in RAW_TRIP_SCHEMA.fields}
    return T.StructType([T.StructField(h, types.get(PORTAL_HEADER_NAMES.get(h, h), T.StringType()))
                         for h in header])


def normalize_trip_columns(raw: DataFrame) -> DataFrame:
    """Project names for portal headers, missing export columns as null, and
    the declared columns first with any other columns after them."""
    raw = rename_columns(raw, PORTAL_HEADER_NAMES)
    extra = [c for c in raw.columns if c not in RAW_TRIP_COLUMNS]
    missing = {
        c: F.lit(None).cast(RAW_TRIP_SCHEMA[c].dataType)
        for c in RAW_TRIP_COLUMNS if c not in raw.columns
    }
    raw = raw.withColumns(missing) if missing else raw
    return raw.select(*RAW_TRIP_COLUMNS, *[F.col(f"`{c}`") for c in extra])


# The export's header in the portal's own names, in declared order.
PORTAL_HEADER = [{v: k for k, v in PORTAL_HEADER_NAMES.items()}.get(c, c) for c in RAW_TRIP_COLUMNS]


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed trip rows from the portal's CSV files, with spaced or snake_case headers.

    CSV applies a schema by position, so the header line is read first and
    each of its names is matched to the declared type; an unknown column is
    read as text and passes through.
    """
    header = spark.read.option("header", True).csv(path).columns
    return type_trip_rows(normalize_trip_columns(read_csv(spark, path, schema=portal_csv_schema(header))))
