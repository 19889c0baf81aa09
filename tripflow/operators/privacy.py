"""Publishing trips as open data in which no time and place singles out a ride."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACTS = ("pickup_census_tract", "dropoff_census_tract")
AREAS = ("pickup_community_area", "dropoff_community_area")
# Places that each level names, finest first.
LEVELS: Mapping[str, Sequence[str]] = {"tract": (*TRACTS, *AREAS), "area": AREAS, "time": ()}
PUBLISHED_COLUMNS = ("trip_seconds", "trip_miles", "fare", "tips", "payment_type")
QUARTER_HOUR = 900


def publish_private_trips(trips: DataFrame, k: int = 3, levels: Mapping[str, Sequence[str]] = LEVELS,
                          columns: Sequence[str] = PUBLISHED_COLUMNS) -> DataFrame:
    """Trips under the finest level at which at least ``k`` of them share quarter-hour and places.

    Each level is tried on the trips that no earlier one published; a trip with a
    null in a level's places skips it, and what is left in the end is withheld.
    The rows have level, start_quarter, the places of their level (the others are
    null) and ``columns`` as they are, but no trip, taxi or company.

    Trips that agree in time and all places share their fate.  So the levels are
    worked out on one row for each such group, and the trips meet the result in
    one join.
    """
    places = list(dict.fromkeys(place for level in levels.values() for place in level))
    keys = ["start_quarter", *places]
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("start_timestamp") / QUARTER_HOUR) * QUARTER_HOUR)
    timed = trips.filter(F.col("start_timestamp").isNotNull()).select(quarter.alias("start_quarter"), *places, *columns)
    groups = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("string"))
    for level, own in levels.items():
        open_here = F.col("level").isNull()
        for place in own:
            open_here = open_here & F.col(place).isNotNull()
        together = F.sum(F.when(open_here, F.col("n"))).over(Window.partitionBy("start_quarter", *own))
        groups = groups.withColumn("level", F.when(open_here & (together >= k), F.lit(level)).otherwise(F.col("level")))
    fates = groups.filter(F.col("level").isNotNull()).select("level", *[F.col(c).alias(f"__{c}") for c in keys])
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    named = lambda place: F.when(F.col("level").isin(*[name for name, own in levels.items() if place in own]), F.col(place)).alias(place)
    return timed.join(fates, same).select("level", "start_quarter", *[named(p) for p in places], *columns)
