"""The daily trip ETL: extract, clean, transform and load, keeping each zone.

Each zone is a Parquet folder that a run overwrites as a whole, and each
step reads the zone the previous step wrote.  That keeps every stage's
lineage short, lets a rerun after a failure start from scratch with the
same result, and leaves no partial output: Spark's commit protocol only
publishes a folder's files once its job has succeeded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import clean_trips, quarantine_invalid_trips
from tripflow.operators.columns import cast_columns
from tripflow.operators.enrich import add_load_ts, enrich_trips
from tripflow.operators.merge import apply_changes, finish_change_state, start_change_state
from tripflow.operators.profiling import drop_null_columns
from tripflow.operators.reports import avg_fare_per_mile_by_company, rides_per_company, top_pickup_areas
from tripflow.operators.versions import latest_trip_versions
from tripflow.schemas import CHANGED_TRIP_COLUMNS
from tripflow.sources.files import write_csv, write_json
from tripflow.sources.trips import read_trip_files

Step = Callable[[DataFrame], DataFrame]


def write_zone(df: DataFrame, path: str) -> DataFrame:
    """Replace a zone folder with the frame's rows and return the zone as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, table: str, location: str | None = None,
                    jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace a whole warehouse table with the frame's rows and return it.

    With ``jdbc_options`` (url, user, password, driver, ...) the table lives
    in an external database; otherwise it is a catalog table, stored at
    ``location`` when given.
    """
    spark = df.sparkSession
    if jdbc_options is not None:
        # Truncate instead of drop and create, so the table's indexes, grants
        # and column types in the database survive the load.
        (df.write.mode("overwrite").format("jdbc").options(**jdbc_options)
         .option("dbtable", table).option("truncate", True).save())
        return spark.read.format("jdbc").options(**jdbc_options).option("dbtable", table).load()
    writer = df.write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


def load_staging(batch: DataFrame, table: str, location: str | None = None,
                 types: Mapping[str, str] | None = None,
                 jdbc_options: Mapping[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the staging table with one batch: cast, without empty columns.

    ``types`` optionally casts columns first (values that do not convert
    become null); columns that no row of the batch fills are then left
    out, except those in ``keep`` (such as the key and version a later
    merge needs).  The table is replaced per batch, so loading a batch
    again gives the same table.
    """
    typed = cast_columns(batch, types) if types else batch
    return overwrite_table(drop_null_columns(typed, keep), table, location, jdbc_options)


def load_trip_warehouse(curated: DataFrame, table: str, location: str | None = None,
                        at: dt.datetime | None = None,
                        jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """Stamp curated trips with one load time and replace the warehouse table."""
    return overwrite_table(add_load_ts(curated, at), table, location, jdbc_options)


def run_pipeline(spark: SparkSession, source: str, root: str, table: str,
                 extra_steps: Iterable[Step] = (), at: dt.datetime | None = None,
                 jdbc_options: Mapping[str, str] | None = None, quarantine: bool = True) -> DataFrame:
    """Run the daily ETL over the landed export at ``source``.

    Writes the cleaned zone, the quarantine of rejected rows (unless
    ``quarantine`` is false) and the curated zone under ``root``, applies
    caller-supplied steps to the curated rows, and replaces the warehouse
    table.  Rerunning replaces every output, so the schedule can simply
    retry a failed run.  Returns the warehouse table.
    """
    raw = read_trip_files(spark, source)
    if quarantine:
        write_zone(quarantine_invalid_trips(raw), f"{root}/quarantine")
    cleaned = write_zone(clean_trips(raw), f"{root}/cleaned")
    curated = write_zone(enrich_trips(cleaned), f"{root}/curated")
    for step in extra_steps:
        curated = curated.transform(step)
    return load_trip_warehouse(curated, table, f"{root}/warehouse/{table}", at, jdbc_options)


def run_production_pipeline(trips: DataFrame, changes: DataFrame, root: str, table: str,
                            at: dt.datetime | None = None,
                            jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """Merge versions and operator changes into production, then clean, enrich and load it.

    The warehouse table gets one row per trip, judged by its merged values only:
    a correction can bring a trip in or out.  Production, the cleaned and the
    curated zone are kept under ``root``, and each step starts from the stored
    result of the one before.  In production deleted trips stay as tombstones,
    which ``published_trips`` reads too.  Every output is replaced as a whole, so a run that
    stopped at any point, or one on the same input, is simply repeated.  Returns
    the warehouse table.
    """
    merged = apply_changes(start_change_state(latest_trip_versions(trips)), changes, update_columns=CHANGED_TRIP_COLUMNS)
    production = write_zone(merged, f"{root}/production")
    cleaned = write_zone(clean_trips(finish_change_state(production)), f"{root}/cleaned")
    curated = write_zone(enrich_trips(cleaned), f"{root}/curated")
    return load_trip_warehouse(curated, table, f"{root}/warehouse/{table}", at, jdbc_options)


def published_trips(spark: SparkSession, root: str) -> DataFrame:
    """Taxi and start of every trip as last published, from the production that ``run_production_pipeline`` stored.

    Changes don't touch these columns, so deleted trips have them as well; trips
    known only from a change have neither.
    """
    return spark.read.schema("trip_id string, taxi_id string, start_timestamp timestamp").parquet(f"{root}/production")


# The three warehouse reports that are exported as files.
EXPORTED_REPORTS: dict[str, Step] = {
    "avg_fare_per_mile_by_company": avg_fare_per_mile_by_company,
    "top_pickup_areas": top_pickup_areas,
    "rides_per_company": rides_per_company,
}


def export_reports(warehouse: DataFrame, out_dir: str,
                   reports: Mapping[str, Step] | None = None) -> DataFrame:
    """Write each report as CSV (with header) and as JSON Lines.

    Returns a manifest (report, format, path, row_count).  A report is
    computed once and kept while its two files are written; reruns replace
    earlier exports.
    """
    spark = warehouse.sparkSession
    manifest = []
    for name, report in (EXPORTED_REPORTS if reports is None else reports).items():
        result = report(warehouse).persist()
        try:
            rows = result.count()
            for fmt, writer in (("csv", write_csv), ("json", write_json)):
                path = f"{out_dir}/{name}/{fmt}"
                writer(result, path)
                manifest.append((name, fmt, path, rows))
        finally:
            result.unpersist()
    return spark.createDataFrame(manifest, "report string, format string, path string, row_count bigint")
