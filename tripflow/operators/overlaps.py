"""Intervals of one owner that overlap in time, such as trips of one taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Starts and ends are counted up within blocks of this length, so that an owner
# with very many intervals is spread over tasks.
BLOCK_SECONDS = 86_400


def overlapping_intervals(df: DataFrame, key: str = "trip_id", owner: str = "taxi_id",
                          start: str = "start_timestamp", end: str = "end_timestamp",
                          count_col: str = "overlapping_trips", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Intervals that overlap at least one other of their owner, with the number of those.

    Two intervals overlap if each starts strictly before the other ends.  Only
    rows with an owner and a start strictly before the end take part; ``key``
    must be unique.

    No intervals are paired up.  Those that overlap an interval are all that
    start before its end, less those that end by its start, less itself; both
    numbers are running counts over the owner's starts and ends in order of
    time.  Running counts are taken within blocks of time, and one row per
    owner and block carries the totals of the earlier blocks over.
    """
    rows = df.filter(F.col(owner).isNotNull() & (F.col(start) < F.col(end))).select(key, owner, start, end)
    edge = lambda at, opens: F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens"))
    edges = rows.select(key, owner, start, end, F.explode(F.array(edge(start, 1), edge(end, 0))).alias("edge"))
    edges = edges.select(key, owner, start, end, "edge.*").withColumn(
        "block", F.floor(F.unix_seconds("at") / block_seconds))
    starts, ends = F.sum("opens"), F.sum(1 - F.col("opens"))

    totals = edges.groupBy(owner, "block").agg(starts.alias("starts"), ends.alias("ends"))
    earlier = Window.partitionBy(owner).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(owner, "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}")
                                             for c in ("starts", "ends")])
    # At one instant ends come before starts: touching intervals don't overlap.
    so_far = Window.partitionBy(owner, "block").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    counted = edges.withColumns({"starts": starts.over(so_far), "ends": ends.over(so_far)}).join(totals, [owner, "block"])
    part = F.when(F.col("opens") == 1, -(F.col("earlier_ends") + F.col("ends"))).otherwise(
        F.col("earlier_starts") + F.col("starts"))
    return counted.groupBy(key, owner, start, end).agg((F.sum(part) - 1).alias(count_col)).filter(F.col(count_col) > 0)
