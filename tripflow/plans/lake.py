"""The raw trip lake: partitioned layout, landing audits and daily quality.

Trip files land daily, and about one trip in twenty-five lands days after
it started, so a landing reopens older start-date partitions.  These jobs
write the lake partitioned by start date, show which partitions each
landing touches, and audit every landed file.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.timestamps import parse_utc_wall_time, utc_date
from tripflow.operators.cleaning import reject_reason
from tripflow.operators.profiling import null_columns_per_group

MAX_ROWS_PER_FILE = 1_000_000

# A row is late when its trip started this many days or more before it landed.
LATE_AFTER_DAYS = 2


def write_partitioned(df: DataFrame, path: str, by: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Write a frame partitioned by one column, in files of bounded row count.

    Only the partitions present in the frame are replaced; all others stay
    as they were, so a rerun for some dates rewrites exactly those dates.
    Rows with a null partition value go to Spark's null partition.

    Rows are gathered by ``by`` before the write, so the folder gets few files
    per value.  Adaptive execution sizes the tasks from the data: it joins
    small ones and splits a value with very many rows.

    Returns the written dataset as read back.
    """
    spark = df.sparkSession
    laid_out = df.hint("rebalance", by)
    (laid_out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(by)
     .parquet(path))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def with_start_date(trips: DataFrame) -> DataFrame:
    """Typed trips plus start_date, the calendar date of the start (null if none)."""
    return trips.withColumn("start_date", utc_date("start_timestamp"))


def partitions_touched_by_batch(trips: DataFrame) -> DataFrame:
    """(landing_date, start_date, row_count) for every pair present."""
    return trips.groupBy(
        utc_date("landed_at").alias("landing_date"),
        utc_date("start_timestamp").alias("start_date"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def ingest_file_audit(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """One row per landed file: rows, distinct trips, unparsed starts, late rows.

    Takes the export as landed (timestamps as text).  A row is late when its
    start date is ``late_after_days`` or more days before the landing date.
    """
    start = parse_utc_wall_time("trip_start_timestamp")
    late = utc_date(start) <= F.date_sub(utc_date("landed_at"), late_after_days)
    return raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.count_if(F.col("trip_start_timestamp").isNotNull() & start.isNull()).alias("unparsed_start"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def null_columns_per_file(trips: DataFrame) -> DataFrame:
    """(source_file, column_name) for each column empty in every row of a file."""
    return null_columns_per_group(trips, "source_file")


def daily_cleaning_summary(trips: DataFrame) -> DataFrame:
    """(landing_date, outcome, row_count): rows kept, or rejected per first failing rule."""
    outcome = F.coalesce(reject_reason(trips), F.lit("kept"))
    return trips.groupBy(utc_date("landed_at").alias("landing_date"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count"))


def landing_batch(trips: DataFrame, landing_date: str) -> DataFrame:
    """Rows whose landed_at falls on the given UTC date (``YYYY-MM-DD``)."""
    # Plain bounds on the column, which reach the scan.
    start = datetime.fromisoformat(landing_date).replace(tzinfo=timezone.utc)
    return trips.filter((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + timedelta(days=1))))
