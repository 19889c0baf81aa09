"""Pairing records of two sources that report the same event, by owner and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import work_dir

# Portal times are rounded to a quarter of an hour.
MOST_SECONDS_APART = 900
# Owners' records are compared within blocks of this length, so that one with very many is spread over tasks.
BLOCK_SECONDS = 86_400


def match_nearest(left: DataFrame, right: DataFrame, most_seconds: int = MOST_SECONDS_APART,
                  block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """(left_id, right_id, gap_seconds): pairs of records of one owner, nearest in time first.

    Both frames have id, owner and at (a timestamp); ids are unique.  Of all pairs
    with equal owners at most ``most_seconds`` apart, taken by distance, then left
    id, then right id, a pair counts if neither record is in an earlier one that
    counts.  Records without an owner or a time match nothing.

    A pair counts for certain if each record is the other's nearest, so those are
    taken in rounds until none are left.  The nearest record of the other side is
    one of two neighbours in order of time; pairs are never listed.  Only records
    that still have a neighbour in reach go into the next round.
    """
    work_dir(left.sparkSession)
    block = most_seconds * 1_000_000, block_seconds * 1_000_000
    sides = [df.filter(F.col("owner").isNotNull() & F.col("at").isNotNull()).select(
        F.lit(is_left).alias("is_left"), F.col("id").cast("long" if is_left else "string").alias("id"), "owner",
        F.unix_micros("at").alias("at")) for df, is_left in ((left, True), (right, False))]
    open_rows = sides[0].select("is_left", F.col("id").alias("left_id"), F.lit(None).cast("string").alias("right_id"), "owner", "at").union(
        sides[1].select("is_left", F.lit(None).cast("long"), "id", "owner", "at"))
    # A record near the edge of its block is also seen, but not matched, in the next one.
    blocks = F.sequence(F.floor((F.col("at") - block[0]) / block[1]), F.floor((F.col("at") + block[0]) / block[1]))
    found = []
    while True:
        seen = open_rows.select("*", F.explode(blocks).alias("block"))
        nearest = _nearest(seen, block[0]).filter(F.col("block") == F.floor(F.col("at") / block[1]))
        nearest = nearest.filter(F.col("nearest").isNotNull()).select(
            "is_left", "left_id", "right_id", "owner", "at", "nearest").checkpoint()
        pairs = nearest.filter("is_left").select("left_id", F.col("nearest.right_id").alias("right_id"), (F.col("at") - F.col("nearest.at")).alias("gap"))
        agreed = nearest.filter("NOT is_left").select(F.col("nearest.left_id").alias("left_id"), "right_id")
        pairs = pairs.join(agreed, ["left_id", "right_id"]).checkpoint()
        if pairs.isEmpty():
            break
        found.append(pairs)
        rest = nearest.drop("nearest")
        open_rows = rest.filter("is_left").join(pairs.select("left_id"), "left_id", "left_anti").select(rest.columns).union(
            rest.filter("NOT is_left").join(pairs.select("right_id"), "right_id", "left_anti").select(rest.columns))
    return reduce(DataFrame.union, [*found, pairs]).select("left_id", "right_id", (F.col("gap") / 1_000_000).alias("gap_seconds"))


def _nearest(rows: DataFrame, reach: int) -> DataFrame:
    """Add ``nearest``, the closest record of the other side within reach; ties go to the smaller id."""
    for asks_left in (True, False):
        other_id = "right_id" if asks_left else "left_id"
        other = F.when(F.col("is_left") != asks_left, F.struct("at", "left_id", "right_id"))
        # At one instant the other side comes first and its smallest id last, so the last one seen is the right one.
        ties = [F.col("is_left") == asks_left, F.col(other_id).desc()]
        seen = [F.last(other, ignorenulls=True).over(Window.partitionBy("owner", "block").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0))
                for order in (F.col("at"), F.col("at").desc())]
        rows = rows.select("*", *[s.alias(f"__{asks_left}_{i}") for i, s in enumerate(seen)])

    def best(asks_left: bool) -> Column:
        other_id = "right_id" if asks_left else "left_id"
        near = [F.col(f"__{asks_left}_{i}") for i in range(2)]
        ranked = [F.when(F.abs(F.col("at") - n["at"]) <= reach, F.struct(F.abs(F.col("at") - n["at"]).alias("gap"), n[other_id].alias("id"), n.alias("record"))) for n in near]
        return F.least(*ranked)["record"]

    return rows.withColumn("nearest", F.when(F.col("is_left"), best(True)).otherwise(best(False)))
