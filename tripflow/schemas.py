"""Declared schemas of the landed sources and of the typed trip rows.

Jobs never infer types from the data: every read applies one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The portal's daily trip export as it lands: timestamps are still text.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("trip_start_timestamp", T.StringType()),
    T.StructField("trip_end_timestamp", T.StringType()),
    T.StructField("trip_seconds", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("pickup_census_tract", T.LongType()),
    T.StructField("dropoff_census_tract", T.LongType()),
    T.StructField("pickup_community_area", T.IntegerType()),
    T.StructField("dropoff_community_area", T.IntegerType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("extras", T.DoubleType()),
    T.StructField("trip_total", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("pickup_centroid_latitude", T.DoubleType()),
    T.StructField("pickup_centroid_longitude", T.DoubleType()),
    T.StructField("dropoff_centroid_latitude", T.DoubleType()),
    T.StructField("dropoff_centroid_longitude", T.DoubleType()),
    T.StructField("record_updated_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Typed trip rows: the raw export with both timestamps parsed and renamed.
TRIP_COLUMNS = [
    {"trip_start_timestamp": "start_timestamp", "trip_end_timestamp": "end_timestamp"}.get(c, c)
    for c in RAW_TRIP_COLUMNS
]

# Columns that cleaning removes after validation.
CLEANING_DROPPED_COLUMNS = [
    "tolls",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]

CLEAN_TRIP_COLUMNS = [c for c in TRIP_COLUMNS if c not in CLEANING_DROPPED_COLUMNS]
CURATED_TRIP_COLUMNS = CLEAN_TRIP_COLUMNS + ["trip_duration", "avg_speed"]
WAREHOUSE_TRIP_COLUMNS = CURATED_TRIP_COLUMNS + ["load_ts"]

# The operator's change feed.
TRIP_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("trip_total", T.DoubleType()),
    T.StructField("company", T.StringType()),
    T.StructField("payment_type", T.StringType()),
])

# Columns an upsert from the change feed replaces.
CHANGED_TRIP_COLUMNS = ["fare", "tips", "trip_total", "company", "payment_type"]

# Lines of the partner portal's JSON-lines files, one row per line.
PARTNER_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Typed partner rides.
PARTNER_RIDE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("ride_id", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("miles", T.DoubleType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("pickup_area", T.IntegerType()),
    T.StructField("dropoff_area", T.IntegerType()),
    T.StructField("shared", T.BooleanType()),
    T.StructField("driver_rating", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

# Registry export files, one row per file.
FLEET_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One vehicle element of a registry export, as the XML reader sees it:
# element texts are read as strings and typed afterwards.
VEHICLE_XML_SCHEMA = T.StructType([
    T.StructField("_status", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("plate", T.StringType()),
    T.StructField("model_year", T.StringType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("accessible", T.StringType()),
])

VEHICLE_COLUMNS = ["taxi_id", "company", "plate", "model_year", "fuel", "accessible", "status"]

DISPATCH_SCHEMA = T.StructType([
    T.StructField("dispatch_id", T.LongType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("pickup_at", T.TimestampType()),
    T.StructField("dropoff_at", T.TimestampType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("pickup_community_area", T.IntegerType()),
    T.StructField("dropoff_community_area", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

LAKE_OBJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
