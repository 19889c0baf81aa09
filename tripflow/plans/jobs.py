"""Runnable jobs: each takes a session and the folder where the sources
landed (one ``<table>.parquet`` per source) and returns its result frame.

Jobs that keep zones, tables or exports write them under the shared
working folder of the session (see ``tripflow.session.work_dir``); a rerun
replaces its own outputs.  A returned frame that reads a zone stays valid
until a job that rewrites that zone runs again, so collect or write it
first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleaning, company_names, enrich, estimates, history, profiling, reports, versions
from tripflow.operators.as_of import join_as_of
from tripflow.operators.combine import combine_sources, conform_trips
from tripflow.operators.merge import upsert_changes
from tripflow.operators.overlaps import overlapping_intervals
from tripflow.operators.privacy import publish_private_trips
from tripflow.operators.regression import fare_linear_model
from tripflow.operators.sigma_clip import sigma_clip
from tripflow.plans import all_sources, lake, pipeline
from tripflow.schemas import (
    CHANGED_TRIP_COLUMNS,
    DISPATCH_SCHEMA,
    FLEET_FILE_SCHEMA,
    LAKE_OBJECT_SCHEMA,
    PARTNER_LINE_SCHEMA,
    TRIP_CHANGE_SCHEMA,
)
from tripflow.session import job_dir, table_path
from tripflow.sources import fleet, partner
from tripflow.sources import lake as lake_files
from tripflow.sources.database import read_export_in_ranges, read_warehouse_query
from tripflow.sources.trips import read_raw_trips, read_trip_files, type_trip_rows

WAREHOUSE_TABLE = "warehouse_trips"
STAGING_TABLE = "staging_trips"


def _trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_trip_files(spark, table_path(sf_dir, "trip_records"))


def _cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipeline.write_zone(cleaning.clean_trips(_trips(spark, sf_dir)), job_dir(spark, "zones", "cleaned"))


def _curated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipeline.write_zone(enrich.enrich_trips(_cleaned(spark, sf_dir)), job_dir(spark, "zones", "curated"))


def _loaded_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows that the warehouse table is loaded with, without writing any table."""
    return enrich.enrich_trips(cleaning.clean_trips(_trips(spark, sf_dir)))


def _stored_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The warehouse table, loaded straight from the landed export; no zone is written."""
    return pipeline.load_trip_warehouse(_loaded_trips(spark, sf_dir), WAREHOUSE_TABLE,
                                        job_dir(spark, "warehouse", WAREHOUSE_TABLE))


def _changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_CHANGE_SCHEMA).parquet(table_path(sf_dir, "trip_changes"))


# Reading, cleaning, enriching and loading trips.

def read_trip_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed trip rows of the landed export: the first step of every trip job."""
    return _trips(spark, sf_dir)


def clean_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips, kept as the cleaned zone."""
    return _cleaned(spark, sf_dir)


def enrich_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips with duration and speed, kept as the curated zone."""
    return _curated(spark, sf_dir)


def enrich_raw_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duration and speed on uncleaned typed trips, for exploration."""
    return enrich.enrich_trips(_trips(spark, sf_dir))


def load_trip_warehouse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The warehouse trip table after a load of the curated zone."""
    curated = _curated(spark, sf_dir)
    return pipeline.load_trip_warehouse(curated, WAREHOUSE_TABLE, job_dir(spark, "warehouse", WAREHOUSE_TABLE))


def run_daily_trip_etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily ETL end to end, quarantine included; returns the warehouse table it leaves."""
    return pipeline.run_pipeline(spark, table_path(sf_dir, "trip_records"), job_dir(spark, "etl"), WAREHOUSE_TABLE)


def quarantine_invalid_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected trip rows with their first failing rule, kept in a quarantine folder."""
    rejected = cleaning.quarantine_invalid_trips(_trips(spark, sf_dir))
    return pipeline.write_zone(rejected, job_dir(spark, "zones", "quarantine"))


def cleaning_rule_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows failing each cleaning rule on its own, plus total and cleaned rows."""
    return cleaning.cleaning_rule_counts(_trips(spark, sf_dir))


def daily_cleaning_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows kept and rejected per rule for every landing date."""
    return lake.daily_cleaning_summary(_trips(spark, sf_dir))


def filter_outliers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips inside the default plausible bounds of distance, fare and duration."""
    return cleaning.filter_outliers(_trips(spark, sf_dir))


def preview_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first twenty typed trips by trip_id, then record_updated_at."""
    return reports.preview(_trips(spark, sf_dir), 20, ["trip_id", "record_updated_at"])


# Profiling the raw export.

def profile_null_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per column of the raw export."""
    return profiling.null_counts(read_raw_trips(spark, table_path(sf_dir, "trip_records")))


def find_duplicate_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole raw rows that occur more than once, with their counts."""
    return profiling.duplicate_rows(read_raw_trips(spark, table_path(sf_dir, "trip_records")))


def company_name_variants_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company names that differ only in case or white space."""
    return profiling.company_name_variants(read_raw_trips(spark, table_path(sf_dir, "trip_records")))


def conflicting_trip_versions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips published in more than one version, and whether the fare changed."""
    return profiling.conflicting_versions(read_raw_trips(spark, table_path(sf_dir, "trip_records")))


def null_columns_per_file_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns that are empty in every row of a landed file."""
    return lake.null_columns_per_file(_trips(spark, sf_dir))


def ingest_file_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct trips, unparsed starts and late rows per landed file."""
    return lake.ingest_file_audit(read_raw_trips(spark, table_path(sf_dir, "trip_records")))


def partitions_touched_by_batch_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per landing date and trip start date."""
    return lake.partitions_touched_by_batch(_trips(spark, sf_dir))


# Exploration reports on uncleaned typed trips.

def avg_fare_by_weekday_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average positive fare per weekday of the start, Sunday first."""
    return reports.avg_fare_by_weekday(_trips(spark, sf_dir))


def raw_avg_fare_per_mile_by_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean fare per mile per company over uncleaned trips."""
    return reports.avg_fare_per_mile_by_company(_trips(spark, sf_dir))


def raw_top_pickup_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten busiest pickup areas over uncleaned trips."""
    return reports.top_pickup_areas(_trips(spark, sf_dir))


def raw_rides_per_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per exact company text over uncleaned trips."""
    return reports.rides_per_company(_trips(spark, sf_dir))


ADHOC_SQL = """
SELECT payment_type, count(*) AS trips, avg(fare) AS avg_fare
FROM trips
WHERE fare > 0
GROUP BY payment_type
"""


def adhoc_view_query_job(spark: SparkSession, sf_dir: str, sql: str = ADHOC_SQL) -> DataFrame:
    """Ad-hoc SQL over the typed trips, named ``trips`` (default: trips and average fare per payment type)."""
    return reports.query_view(_trips(spark, sf_dir), "trips", sql)


# Warehouse reports.

def avg_fare_per_mile_by_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean fare per mile per company over the loaded trips."""
    return reports.avg_fare_per_mile_by_company(_loaded_trips(spark, sf_dir))


def top_pickup_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten pickup areas with most loaded trips."""
    return reports.top_pickup_areas(_loaded_trips(spark, sf_dir))


def rides_per_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded trips per company."""
    return reports.rides_per_company(_loaded_trips(spark, sf_dir))


def normalize_company_names_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curated trips under one name per company: the spelling most trip rows use."""
    spellings = company_names.usual_spellings(read_raw_trips(spark, table_path(sf_dir, "trip_records")))
    return company_names.normalize_company_names(_loaded_trips(spark, sf_dir), spellings)


def warehouse_table_view_job(spark: SparkSession, sf_dir: str, view: str = "loaded_trips") -> DataFrame:
    """The stored warehouse table, read through a view that follows it."""
    load_trip_warehouse_job(spark, sf_dir)
    return reports.table_view(spark, WAREHOUSE_TABLE, view)


DEFAULT_COMPANY = "Lakefront Checker Cab Association"


def rides_for_one_company_job(spark: SparkSession, sf_dir: str, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Loaded trips of one named company, exact text."""
    return reports.rides_per_company(_loaded_trips(spark, sf_dir), company)


REMOTE_REPORT_SQL = f"""
SELECT company, count(*) AS total_rides
FROM {WAREHOUSE_TABLE}
GROUP BY company
"""


def remote_report_query_job(spark: SparkSession, sf_dir: str, sql: str = REMOTE_REPORT_SQL) -> DataFrame:
    """Send report SQL to the warehouse that holds the loaded trips and read the result."""
    _stored_warehouse(spark, sf_dir)
    return read_warehouse_query(spark, sql)


def export_trip_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three warehouse reports written as CSV and JSON; returns the manifest."""
    return pipeline.export_reports(_stored_warehouse(spark, sf_dir), job_dir(spark, "exports"))


# Versions, changes and merges.

def latest_trip_versions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest published version of every trip."""
    return versions.latest_trip_versions(_trips(spark, sf_dir))


def latest_change_per_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one change per trip that a merge applies, with the count it supersedes."""
    return versions.latest_change_per_trip(_changes(spark, sf_dir))


def upsert_trip_changes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production trips after merging the change feed, written to a new location."""
    target = versions.latest_trip_versions(_trips(spark, sf_dir))
    merged = upsert_changes(target, _changes(spark, sf_dir), update_columns=CHANGED_TRIP_COLUMNS)
    return pipeline.write_zone(merged, job_dir(spark, "production", "merged"))


PRODUCTION_WAREHOUSE_TABLE = "warehouse_production_trips"


def run_production_etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions and changes merged into production, then cleaned, enriched and loaded: each trip once."""
    return pipeline.run_production_pipeline(_trips(spark, sf_dir), _changes(spark, sf_dir),
                                            job_dir(spark, "production_etl"), PRODUCTION_WAREHOUSE_TABLE)


def overlapping_taxi_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips that overlap others of the same taxi in time, which no vehicle can drive."""
    return overlapping_intervals(versions.latest_trip_versions(_trips(spark, sf_dir)))


# Lake layout and staging.

def write_trips_by_start_date_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed trips written partitioned by start date, in bounded files."""
    return lake.write_partitioned(lake.with_start_date(_trips(spark, sf_dir)),
                                  job_dir(spark, "lake", "trips_by_start_date"), "start_date")


DEFAULT_LANDING_DATE = "2024-03-15"


def load_trip_staging_job(spark: SparkSession, sf_dir: str, landing_date: str = DEFAULT_LANDING_DATE) -> DataFrame:
    """One landing date's typed rows, without empty columns, loaded into staging."""
    batch = lake.landing_batch(_trips(spark, sf_dir), landing_date)
    return pipeline.load_staging(batch, STAGING_TABLE, job_dir(spark, "staging", STAGING_TABLE),
                                 keep=["trip_id", "record_updated_at"])


def drop_null_columns_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancelled dispatch bookings without the columns none of them fills."""
    dispatch = spark.read.schema(DISPATCH_SCHEMA).parquet(table_path(sf_dir, "dispatch_trips"))
    return profiling.drop_null_columns(dispatch.filter(F.col("status") == "cancelled"))


# Partner rides, fleet registry, dispatch bookings and other lake files.

def _partner_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(PARTNER_LINE_SCHEMA).parquet(table_path(sf_dir, "partner_rides_json"))


def _registry_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(FLEET_FILE_SCHEMA).parquet(table_path(sf_dir, "fleet_registry_xml"))


def _vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fleet.vehicles_from_xml(_registry_files(spark, sf_dir))


def _lake_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(LAKE_OBJECT_SCHEMA).parquet(table_path(sf_dir, "lake_objects"))


def read_partner_json_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed partner rides; malformed lines are written to a quarantine folder."""
    parsed = partner.with_parsed_lines(_partner_lines(spark, sf_dir))
    pipeline.write_zone(partner.malformed_lines(parsed), job_dir(spark, "partner", "quarantine"))
    return pipeline.write_zone(partner.typed_rides(parsed), job_dir(spark, "partner", "rides"))


def malformed_partner_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partner lines that are not exactly one JSON object."""
    return partner.malformed_partner_lines(_partner_lines(spark, sf_dir))


def discover_json_schema_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Field paths, value kinds and null counts found in the partner lines."""
    return partner.discover_json_schema(partner.with_parsed_lines(_partner_lines(spark, sf_dir)))


def distinct_partner_rides_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per partner ride: its first landing."""
    rides = partner.read_partner_json(_partner_lines(spark, sf_dir))
    return versions.first_landing_per_key(rides, "ride_id", ["landed_at", "file_path", "line_no"])


def read_fleet_xml_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per vehicle element of the registry exports."""
    return _vehicles(spark, sf_dir)


def current_fleet_registry_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each taxi's record from the latest export."""
    return fleet.current_fleet_registry(_vehicles(spark, sf_dir))


def fleet_snapshot_diff_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive registry exports."""
    return fleet.fleet_snapshot_diff(_vehicles(spark, sf_dir))


def list_lake_files_job(spark: SparkSession, sf_dir: str, suffix: str = ".xlsx") -> DataFrame:
    """Undecoded lake files with the given name suffix (default spreadsheets)."""
    return lake_files.files_with_suffix(_lake_objects(spark, sf_dir), suffix)


def lake_file_inventory_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, bytes and empty files per lake folder and file type."""
    return lake_files.lake_file_inventory(_lake_objects(spark, sf_dir))


# Number of parallel reads of the dispatch table.
DISPATCH_RANGES = 8


def _dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    export = spark.read.schema(DISPATCH_SCHEMA).parquet(table_path(sf_dir, "dispatch_trips"))
    lower, upper = export.agg(F.min("dispatch_id"), F.max("dispatch_id")).first()
    if lower is None:
        return export
    return read_export_in_ranges(export, "dispatch_id", lower, upper + 1, DISPATCH_RANGES)


def read_dispatch_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dispatch booking, read as parallel ranges of dispatch_id."""
    return _dispatch(spark, sf_dir)


def combine_trip_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portal trips, partner rides and dispatch bookings in one raw layer."""
    combined = combine_sources({
        "portal": _trips(spark, sf_dir),
        "partner": partner.read_partner_json(_partner_lines(spark, sf_dir)),
        "dispatch": _dispatch(spark, sf_dir),
    })
    return pipeline.write_zone(combined, job_dir(spark, "lake", "combined_raw"))


def conform_trip_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portal trips, partner rides and completed bookings under shared columns, each trip once."""
    bookings = spark.read.schema(DISPATCH_SCHEMA).parquet(table_path(sf_dir, "dispatch_trips"))
    return conform_trips({
        "portal": versions.latest_trip_versions(_trips(spark, sf_dir)),
        "partner": distinct_partner_rides_job(spark, sf_dir),
        "dispatch": bookings.filter(F.col("status") == "completed"),
    })


def match_bookings_to_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completed bookings with the portal trip that reports the same ride."""
    bookings = spark.read.schema(DISPATCH_SCHEMA).parquet(table_path(sf_dir, "dispatch_trips"))
    # Only these columns take part, and choosing the latest version shuffles all that it is given.
    trips = _trips(spark, sf_dir).select("trip_id", "taxi_id", "start_timestamp", "record_updated_at")
    return all_sources.match_bookings_to_trips(bookings, versions.latest_trip_versions(trips))


ALL_RIDES_TABLE = "warehouse_all_rides"


def run_all_sources_etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portal trips, partner rides and bookings cleaned, enriched and loaded into one table, each ride once."""
    bookings = spark.read.schema(DISPATCH_SCHEMA).parquet(table_path(sf_dir, "dispatch_trips"))
    portal = run_production_etl_job(spark, sf_dir)
    # Production already holds the latest versions; choosing them again would shuffle all trips once more.
    matches = all_sources.match_bookings_to_trips(bookings, pipeline.published_trips(spark, job_dir(spark, "production_etl")))
    return all_sources.run_all_sources_pipeline(
        portal, distinct_partner_rides_job(spark, sf_dir), bookings, matches, job_dir(spark, "all_sources_etl"), ALL_RIDES_TABLE)


# Open data, figures over time and forecasts.

def publish_private_trips_job(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Trips as open data: every published time and place is shared by at least k of them."""
    published = publish_private_trips(versions.latest_trip_versions(_trips(spark, sf_dir)), k)
    return pipeline.write_zone(published, job_dir(spark, "open_data", "trips"))


def revenue_as_reported_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips and fares of each day as they were known after every landing."""
    return history.revenue_as_reported(_trips(spark, sf_dir))


def forecast_area_pickups_job(spark: SparkSession, sf_dir: str, first_date: dt.date | None = None) -> DataFrame:
    """Expected and actual pickups of each area for every hour of a week."""
    return history.forecast_area_pickups(versions.latest_trip_versions(_trips(spark, sf_dir)), first_date)


# Estimates and models over cleaned trips.

def approx_distinct_taxis_per_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct taxis per company over cleaned trips."""
    return estimates.approx_distinct_taxis_per_company(cleaning.clean_trips(_trips(spark, sf_dir)))


def approx_distinct_trips_per_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct trips per start date over the raw feed."""
    return estimates.approx_distinct_trips_per_day(_trips(spark, sf_dir))


def approx_fare_per_mile_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fare per mile per company."""
    return estimates.approx_fare_per_mile_quantiles(enrich.enrich_trips(cleaning.clean_trips(_trips(spark, sf_dir))))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240301


def sample_trips_job(spark: SparkSession, sf_dir: str, fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """A one-percent random sample of cleaned trips.

    Each row is drawn by a hash of the seed and its position in the landed
    files (file path and row index), so every occurrence of a repeated row
    is drawn separately and the sample does not depend on partitioning.
    """
    # The path below the table, so that a copy of the table gives the same sample.
    file = F.element_at(F.split("_metadata.file_path", r"trip_records\.parquet"), -1)
    raw = read_raw_trips(spark, table_path(sf_dir, "trip_records")).select(
        "*", file.alias("__file"), F.col("_metadata.row_index").alias("__row"))
    cleaned = cleaning.clean_trips(type_trip_rows(raw))
    return estimates.sample_rows_by_key(cleaned, ["__file", "__row"], fraction, seed).drop("__file", "__row")


def sigma_clip_fare_per_mile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fare-per-mile outliers removed per company by repeated three-sigma clipping."""
    curated = enrich.enrich_trips(cleaning.clean_trips(_trips(spark, sf_dir)))
    clipped = sigma_clip(curated, "company", reports.fare_per_mile(curated), 3.0)
    return clipped.select(
        "company",
        F.col("kept").alias("kept_trips"),
        F.col("removed").alias("removed_trips"),
        F.col("mean").alias("mean_fare_per_mile"),
        F.col("stddev").alias("stddev_fare_per_mile"),
        "rounds",
    )


def fare_linear_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares fare on distance and reported duration over curated trips."""
    return fare_linear_model(enrich.enrich_trips(cleaning.clean_trips(_trips(spark, sf_dir))))


# Cross-source reports.

def rejects_by_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows kept and rejected per cleaning rule for every company."""
    return reports.rejects_by_company(_trips(spark, sf_dir))


def trips_by_fuel_type_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips per fuel type and accessibility of the taxi's current registry record."""
    registry = fleet.current_fleet_registry(_vehicles(spark, sf_dir))
    return reports.trips_by_fuel_type(cleaning.clean_trips(_trips(spark, sf_dir)), registry)


# What a trip's registry record is called in the result.
REGISTRY_COLUMNS = {"exported_at": "registry_exported_at", "company": "registry_company", "status": "registry_status",
                    **{c: c for c in ("plate", "model_year", "fuel", "accessible")}}


def trips_with_registry_record_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curated trips with the taxi's registry record in force when the trip started."""
    return join_as_of(_loaded_trips(spark, sf_dir), _vehicles(spark, sf_dir), "taxi_id", "start_timestamp",
                      "exported_at", REGISTRY_COLUMNS)


def partner_vs_portal_daily_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portal trips and distinct partner rides per start date."""
    rides = partner.read_partner_json(_partner_lines(spark, sf_dir))
    distinct = versions.first_landing_per_key(rides, "ride_id", ["landed_at", "file_path", "line_no"])
    return reports.partner_vs_portal_daily(_trips(spark, sf_dir), distinct)


def taxi_utilisation_daily_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, hours driven and miles per taxi and start date over curated trips."""
    return reports.taxi_utilisation_daily(enrich.enrich_trips(cleaning.clean_trips(_trips(spark, sf_dir))))


def company_daily_revenue_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fares, tips, extras and totals per company and start date over cleaned trips."""
    return reports.company_daily_revenue(cleaning.clean_trips(_trips(spark, sf_dir)))


def payment_mix_by_area_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips per pickup area and payment type, with each type's share of the area."""
    return reports.payment_mix_by_area(cleaning.clean_trips(_trips(spark, sf_dir)))


def late_landing_share_by_company_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per company, the share of its trip rows that land three or more days after the trip started."""
    return reports.late_landing_share_by_company(_trips(spark, sf_dir))


def duration_mismatch_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips per company and day whose reported duration is off by more than five minutes."""
    return reports.duration_mismatch_report(_loaded_trips(spark, sf_dir))
