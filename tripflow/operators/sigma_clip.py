"""Iterative three-sigma clipping of a value per group.

Per group: take the mean m and population standard deviation s of the
current values, remove every value with |x - m| > k s, and repeat until a
round removes nothing.

The rows never gather per group.  The values are projected and
checkpointed once; each round is one aggregation over them, filtered by
every bound the group's earlier rounds set.  Only the per-group state
(count, mean, deviation and the list of bounds) is carried between rounds
and joined by key.  A group stops as soon as a round leaves its
count unchanged, and later rounds skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir

# Distances from the mean within this fraction of it are rounding, not
# spread: equal values whose mean is off by one unit in the last place, and
# whose deviation comes out as exactly zero, all stay.
ROUNDING_TOLERANCE = 1e-12


def _join_state(values: DataFrame, state: DataFrame) -> DataFrame:
    return values.join(state, values["g"].eqNullSafe(state["sg"]))


def sigma_clip(df: DataFrame, group: str, value: Column, k: float = 3.0) -> DataFrame:
    """(group, kept, removed, mean, stddev, rounds) after clipping each group.

    ``rounds`` counts the rounds that removed at least one row; mean and
    stddev are those of the final kept values.  Rows whose value is null
    or NaN take no part.
    """
    work_dir(df.sparkSession)
    values = (df.select(F.col(group).alias("g"), value.alias("x"))
              .filter(F.col("x").isNotNull() & ~F.isnan("x"))
              .checkpoint())
    first = values.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    state = first.select(
        F.col("g").alias("sg"), F.col("n").alias("total"), "n", "m", "s",
        F.lit(0).alias("rounds"),
        F.array(F.struct(F.col("m"), F.col("s"))).alias("bounds"),
        F.lit(False).alias("done"),
    ).checkpoint()
    # Ends by itself: each round removes a row of a group or closes the group.
    while True:
        active = state.filter(~F.col("done"))
        if active.isEmpty():
            break
        inside = F.forall("bounds", lambda b: F.abs(F.col("x") - b["m"]) <= F.greatest(
            F.lit(k) * b["s"], F.abs(b["m"]) * F.lit(ROUNDING_TOLERANCE)))
        stats = (_join_state(values, active.select("sg", "bounds"))
                 .filter(inside)
                 .groupBy(F.col("sg").alias("stats_g")).agg(
                     F.count(F.lit(1)).alias("n2"), F.avg("x").alias("m2"), F.stddev_pop("x").alias("s2")))
        step = active.join(stats, active["sg"].eqNullSafe(stats["stats_g"]), "left")
        removed = F.coalesce(F.col("n2"), F.lit(0)) < F.col("n")
        advanced = step.select(
            "sg", "total",
            F.when(removed, F.coalesce("n2", F.lit(0))).otherwise(F.col("n")).alias("n"),
            F.when(removed, F.col("m2")).otherwise(F.col("m")).alias("m"),
            F.when(removed, F.col("s2")).otherwise(F.col("s")).alias("s"),
            F.when(removed, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
            F.when(removed, F.array_append("bounds", F.struct(F.col("m2").alias("m"), F.col("s2").alias("s"))))
            .otherwise(F.col("bounds")).alias("bounds"),
            (~removed).alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(advanced).checkpoint()
    return state.select(
        F.col("sg").alias(group),
        F.col("n").alias("kept"),
        (F.col("total") - F.col("n")).alias("removed"),
        F.col("m").alias("mean"),
        F.col("s").alias("stddev"),
        F.col("rounds").cast("int").alias("rounds"),
    )
