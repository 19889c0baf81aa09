"""One warehouse table over portal trips, partner rides and dispatch bookings, each ride once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.expressions import all_present
from tripflow.functions.timestamps import local_wall_time
from tripflow.operators.cleaning import MAX_MPH
from tripflow.operators.combine import CONFORMED_TRIP_SCHEMA, conform_trips
from tripflow.operators.enrich import add_load_ts, enrich_trips
from tripflow.operators.matching import match_nearest
from tripflow.plans.pipeline import overwrite_table, write_zone

# The portal gives local wall time, the dispatch database instants.
PORTAL_TIME_ZONE = "America/Chicago"
# Columns of a ride that must hold a value.
NEEDED_COLUMNS = ("start_timestamp", "end_timestamp", "trip_miles", "fare")


def in_portal_time(bookings: DataFrame, time_zone: str = PORTAL_TIME_ZONE) -> DataFrame:
    """Bookings with pickup_at and dropoff_at as the portal's wall time, by the offset in force at the pickup."""
    pickup = local_wall_time("pickup_at", time_zone)
    moved = F.unix_micros(pickup) - F.unix_micros("pickup_at")
    return bookings.withColumns({"pickup_at": pickup, "dropoff_at": F.timestamp_micros(F.unix_micros("dropoff_at") + moved)})


def match_bookings_to_trips(bookings: DataFrame, trips: DataFrame) -> DataFrame:
    """(dispatch_id, taxi_id, trip_id, start_gap_seconds): completed bookings with the portal trip of the same ride.

    The trip has the same taxi and starts within a quarter of an hour of the
    pickup; the nearest ones are taken first and each once (see ``match_nearest``).
    The gap is the pickup less the start.  Without a match trip and gap are null.
    """
    completed = bookings.filter(F.col("status") == "completed")
    pairs = match_nearest(
        in_portal_time(completed).select(F.col("dispatch_id").alias("id"), F.col("taxi_id").alias("owner"), F.col("pickup_at").alias("at")),
        trips.select(F.col("trip_id").alias("id"), F.col("taxi_id").alias("owner"), F.col("start_timestamp").alias("at")))
    return completed.select("dispatch_id", "taxi_id").join(
        pairs.select(F.col("left_id").alias("dispatch_id"), F.col("right_id").alias("trip_id"), F.col("gap_seconds").alias("start_gap_seconds")),
        "dispatch_id", "left")


def run_all_sources_pipeline(portal: DataFrame, partner: DataFrame, bookings: DataFrame, matches: DataFrame,
                             root: str, table: str, at: dt.datetime | None = None) -> DataFrame:
    """Clean, enrich and load the rides of all sources; returns the warehouse table.

    ``portal`` holds the loaded production trips, ``partner`` one row per ride.  Of
    the other sources only rides with times in order, positive miles and fare, and
    a speed up to the limit count, and a booking is left out if its match is among
    the portal's trips.  The cleaned and the curated zone and the table are
    replaced as a whole, so a run that stopped is simply repeated.
    """
    others = enrich_trips(conform_trips({
        "partner": partner, "dispatch": in_portal_time(bookings.filter(F.col("status") == "completed"))}))
    good = others.filter(all_present(others, NEEDED_COLUMNS) & (F.col("start_timestamp") < F.col("end_timestamp"))
                         & (F.col("trip_miles") > 0) & (F.col("fare") > 0) & (F.col("avg_speed") <= MAX_MPH))
    reported = matches.join(portal.select("trip_id"), "trip_id", "left_semi").select(
        F.lit("dispatch").alias("source"), F.col("dispatch_id").cast("string").alias("source_trip_id"))
    rides = conform_trips({"portal": portal}).union(
        good.join(reported, ["source", "source_trip_id"], "left_anti").select(CONFORMED_TRIP_SCHEMA.names))
    cleaned = write_zone(rides, f"{root}/cleaned")
    curated = write_zone(enrich_trips(cleaned), f"{root}/curated")
    return overwrite_table(add_load_ts(curated, at), table, f"{root}/warehouse/{table}")
