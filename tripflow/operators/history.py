"""What was known when: daily figures as they stood after every landing, and forecasts from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.timestamps import utc_date
from tripflow.session import work_dir

HOURS = 24


def revenue_as_reported(trips: DataFrame) -> DataFrame:
    """(start_date, landing_date, trips, fare_total): each day's figures after every landing.

    On a landing date a trip counts with its newest version among all rows that
    have landed by then.  Versions without a start are left out, and fares that
    are null, NaN or infinite add nothing.  Days keep their figures on landing
    dates that change nothing.

    A trip only matters where its known version changes: the new one is added
    under its start date and the old one taken away.  Running totals of these
    changes are then taken per start date, over one row per landing date.  Fares
    are added as decimals, so what is taken away leaves no rounding error.
    """
    landed = trips.select("trip_id", "record_updated_at", utc_date("landed_at").alias("landing_date"),
                          utc_date("start_timestamp").alias("start_date"),
                          F.when(F.abs("fare") < 1e18, F.col("fare")).otherwise(0).cast("decimal(38,12)").alias("fare"))
    # One row per landing date: a calendar's worth.
    dates = [r[0] for r in landed.select("landing_date").filter("landing_date IS NOT NULL").distinct().collect()]
    version = F.struct("record_updated_at", "start_date", "fare")
    newest = landed.filter("landing_date IS NOT NULL").groupBy("trip_id", "landing_date").agg(F.max(version).alias("version"))
    so_far = Window.partitionBy("trip_id").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    known = newest.select("trip_id", "landing_date", F.max("version").over(so_far).alias("known"))
    before = F.lag("known").over(Window.partitionBy("trip_id").orderBy("landing_date"))
    known = known.select("landing_date", "known", before.alias("before")).filter(~F.col("known").eqNullSafe(F.col("before")))
    change = lambda side, sign: F.struct(F.col(f"{side}.start_date").alias("start_date"), F.lit(sign).alias("trips"),
                                         (F.col(f"{side}.fare") * sign).cast("decimal(38,12)").alias("fare"))
    changes = known.select("landing_date", F.explode(F.array(change("known", 1), change("before", -1))).alias("c"))
    daily = changes.select("landing_date", "c.*").filter("start_date IS NOT NULL").groupBy("start_date", "landing_date").agg(
        F.sum("trips").alias("trips"), F.sum("fare").alias("fare"))
    totals = Window.partitionBy("start_date").orderBy("landing_date")
    running = daily.select("start_date", "landing_date", F.sum("trips").over(totals).alias("trips"),
                           F.sum("fare").over(totals).cast("double").alias("fare_total"),
                           F.lead("landing_date").over(totals).alias("until"))
    # Figures stay until the next change.
    calendar = F.array(*[F.lit(d) for d in sorted(dates)]).cast("array<date>")
    stands = F.filter(calendar, lambda d: (d >= F.col("landing_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    return running.filter("trips > 0").select("start_date", F.explode(stands).alias("landing_date"), "trips", "fare_total")


def forecast_area_pickups(trips: DataFrame, first_date: dt.date | None = None, days: int = 7) -> DataFrame:
    """(pickup_community_area, hour_start, actual_pickups, expected_pickups) for every hour of a week.

    ``trips`` has one row per trip.  Only trips that start before ``first_date``
    (by default so that the week ends on the latest start date) shape the
    forecast: an area's mean pickups at that hour of the day, times how busy that
    weekday is in the whole city.  Each area with an earlier trip gets all hours.
    """
    work_dir(trips.sparkSession)
    hour = F.floor(F.unix_seconds("start_timestamp") / 3600)
    hourly = trips.filter(F.col("start_timestamp").isNotNull() & F.col("pickup_community_area").isNotNull()).groupBy(
        "pickup_community_area", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    day = F.floor(F.col("hour") / HOURS)
    lowest, highest = hourly.agg(F.min(day), F.max(day)).first()
    start = (first_date - dt.date(1970, 1, 1)).days if first_date else (highest or 0) - days + 1
    lowest = start if lowest is None else min(lowest, start)
    earlier = hourly.filter(day < start)
    total_days = max(start - lowest, 1)
    dates = [sum((start + i - d) % 7 == 0 for d in range(lowest, start)) for i in range(days)]
    # Seven numbers: the city's pickups by weekday, against an even share of all.
    by_weekday = dict(earlier.groupBy((day % 7).alias("weekday")).agg(F.sum("n")).collect())
    everything = sum(by_weekday.values()) / total_days if by_weekday else 0
    busy = [by_weekday.get((start + i) % 7, 0) / dates[i] / everything if dates[i] and everything else 1.0 for i in range(days)]
    profile = earlier.groupBy("pickup_community_area", (F.col("hour") % HOURS).alias("of_day")).agg((F.sum("n") / total_days).alias("mean"))
    hours = earlier.select("pickup_community_area").distinct().select(
        "pickup_community_area", F.explode(F.sequence(*[F.lit(h).cast("long") for h in (start * HOURS, (start + days) * HOURS - 1)])).alias("hour"))
    factor = F.element_at(F.array(*[F.lit(float(b)) for b in busy]), (day - start + 1).cast("int"))
    result = hours.withColumn("of_day", F.col("hour") % HOURS).join(profile, ["pickup_community_area", "of_day"], "left").join(
        hourly, ["pickup_community_area", "hour"], "left")
    return result.select("pickup_community_area", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("actual_pickups"),
                         F.coalesce(F.col("mean") * factor, F.lit(0.0)).alias("expected_pickups"))
