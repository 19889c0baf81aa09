"""Business reports on trips: fares, companies and pickup areas.

The same functions serve the exploration reports on uncleaned typed rows
and the warehouse reports on loaded rows.  Each is one hash aggregation:
tasks combine their own rows first, so a company or area that holds a
large share of all trips costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.expressions import safe_ratio
from tripflow.functions.timestamps import utc_date
from tripflow.operators.cleaning import reject_reason

# Full English day names, Sunday first: the order of the weekday report.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def order_by_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort rows by the position of ``column`` in ``labels``; unlisted labels first."""
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(column))
    return df.orderBy(F.when(position > 0, position).asc_nulls_first())


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first k rows by ``by`` descending, ties by the tie-break columns
    ascending with nulls last.  Planned as a bounded top-k, not a full sort."""
    order = [F.col(by).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first n rows in a stated order (or in scan order without one)."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]) if order_by else df
    return ordered.limit(n)


def fare_per_mile(df: DataFrame) -> Column:
    """fare / trip_miles per trip; null for null values or zero miles."""
    return safe_ratio(df["fare"], df["trip_miles"])


def avg_fare_by_weekday(df: DataFrame) -> DataFrame:
    """(day_of_week, avg_fare) over trips with a start time and a positive fare.

    The weekday is that of the start's UTC date; days without trips are
    absent; rows come Sunday to Saturday.
    """
    rows = df.filter(F.col("start_timestamp").isNotNull() & (F.col("fare") > 0))
    by_day = rows.groupBy(F.date_format(utc_date("start_timestamp"), "EEEE").alias("day_of_week")).agg(
        F.avg("fare").alias("avg_fare"))
    return order_by_labels(by_day, "day_of_week", WEEKDAYS)


def avg_fare_per_mile_by_company(df: DataFrame) -> DataFrame:
    """(company, avg_fare_per_mile): the mean of per-trip fare / miles ratios.

    Companies compare as exact text and null is a group.  Undefined ratios
    (null values, zero miles) are left out of the mean; NaN propagates.
    """
    return df.groupBy("company").agg(F.avg(fare_per_mile(df)).alias("avg_fare_per_mile"))


def pickup_counts(df: DataFrame) -> DataFrame:
    """(pickup_community_area, pickup_count) for every area, null a group."""
    return df.groupBy("pickup_community_area").agg(F.count(F.lit(1)).alias("pickup_count"))


def top_pickup_areas(df: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with most pickups; ties by area ascending, null last."""
    return top_k(pickup_counts(df), "pickup_count", k, ["pickup_community_area"])


def rides_per_company(df: DataFrame, company: str | None = None) -> DataFrame:
    """(company, total_rides) for every company, or only for the named one.

    The company filter is applied before the aggregation so that it reaches
    the scan.
    """
    rows = df if company is None else df.filter(F.col("company") == F.lit(company))
    return rows.groupBy("company").agg(F.count(F.lit(1)).alias("total_rides"))


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a frame as a temporary view and run ad-hoc SQL against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def table_view(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Expose every column of a stored table as a view, replacing one of that name.

    The view holds the table's name, not its rows: when the table is loaded
    again, the view shows the new rows.
    """
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {quoted}")
    return spark.table(f"`{name}`")


def rejects_by_company(trips: DataFrame) -> DataFrame:
    """(company, outcome, row_count): rows kept or rejected per first failing rule, per company."""
    outcome = F.coalesce(reject_reason(trips), F.lit("kept"))
    return trips.groupBy("company", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def trips_by_fuel_type(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """(fuel, accessible, trips, taxis): trips per fuel type and accessibility of the taxi.

    Each trip is matched to its taxi's current registry record; trips whose
    taxi is not in the registry form the group with null fuel and
    accessibility.  The registry holds one row per taxi; whether it is sent to
    every task is left to Spark, which knows its size when it runs.
    """
    vehicles = registry.select("taxi_id", "fuel", "accessible")
    joined = trips.select("taxi_id").join(vehicles, "taxi_id", "left")
    return joined.groupBy("fuel", "accessible").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("taxi_id").alias("taxis"))


def partner_vs_portal_daily(portal: DataFrame, partner: DataFrame) -> DataFrame:
    """(start_date, portal_trips, partner_rides): rows per UTC start date from each source.

    Both sides are aggregated per date before they meet, so the join only
    sees one row per date and source.
    """
    p = portal.filter(F.col("start_timestamp").isNotNull()).groupBy(
        utc_date("start_timestamp").alias("start_date")).agg(F.count(F.lit(1)).alias("portal_trips"))
    q = partner.filter(F.col("start_time").isNotNull()).groupBy(
        utc_date("start_time").alias("start_date")).agg(F.count(F.lit(1)).alias("partner_rides"))
    return p.join(q, "start_date", "full_outer").select(
        "start_date",
        F.coalesce("portal_trips", F.lit(0)).alias("portal_trips"),
        F.coalesce("partner_rides", F.lit(0)).alias("partner_rides"),
    )


def taxi_utilisation_daily(curated: DataFrame) -> DataFrame:
    """(taxi_id, start_date, trips, hours_driven, miles) per taxi and UTC start date.

    Hours come from the trip durations derived from the timestamps.  One
    hash aggregation; a busy taxi is combined in the tasks that read it.
    """
    return curated.groupBy("taxi_id", utc_date("start_timestamp").alias("start_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_duration") / 3600).alias("hours_driven"),
        F.sum("trip_miles").alias("miles"),
    )


def company_daily_revenue(trips: DataFrame) -> DataFrame:
    """(company, start_date, trips, fare, tips, extras, trip_total): sums per company and UTC start date."""
    return trips.groupBy("company", utc_date("start_timestamp").alias("start_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(c).alias(c) for c in ("fare", "tips", "extras", "trip_total")],
    )


def payment_mix_by_area(trips: DataFrame) -> DataFrame:
    """(pickup_community_area, payment_type, trips, share): trips per area and payment type,
    and that type's share of the area's trips.

    The share comes from a window over the aggregated rows (one per area and
    payment type), never over the trips themselves.
    """
    counts = trips.groupBy("pickup_community_area", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    area_total = F.sum("trips").over(Window.partitionBy("pickup_community_area"))
    return counts.withColumn("share", F.col("trips") / area_total)


def late_landing_share_by_company(trips: DataFrame, late_hours: int = 72) -> DataFrame:
    """(company, trip_rows, late_rows, late_share): rows that land ``late_hours`` or more after the trip's start.

    A row without a start counts as a row, but not as late.
    """
    late = F.col("landed_at") >= F.col("start_timestamp") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    counts = trips.groupBy("company").agg(F.count(F.lit(1)).alias("trip_rows"), F.count_if(late).alias("late_rows"))
    return counts.withColumn("late_share", F.col("late_rows") / F.col("trip_rows"))


def duration_mismatch_report(trips: DataFrame, tolerance_seconds: int = 300) -> DataFrame:
    """(company, start_date, mismatched_trips): trips whose reported and derived durations differ by more than the tolerance."""
    differs = F.abs(F.col("trip_seconds") - F.col("trip_duration")) > tolerance_seconds
    return trips.filter(differs).groupBy("company", utc_date("start_timestamp").alias("start_date")).agg(
        F.count(F.lit(1)).alias("mismatched_trips"))
