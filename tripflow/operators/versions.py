"""Choosing one row per key: the newest version of a trip, the change a
merge applies, the first landing of a ride, the current vehicle record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = True,
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest (or, with ``latest=False``,
    the smallest) value of the ``order`` columns, with all its columns.

    Planned as one aggregation whose partial step keeps a single candidate
    row per key in every task before the shuffle, so repeats and many
    versions of one key are reduced where they are read, and a very frequent
    key does not gather its rows in one task.  ``extra`` aggregates are
    computed in the same pass and appended as columns.
    """
    others = [c for c in df.columns if c not in keys]
    # Nulls in an order column rank last either way: a flag that sorts a
    # null below every value for the greatest, above every value for the smallest.
    flags = [(F.col(c).isNotNull() if latest else F.col(c).isNull()).alias(f"__has_{i}")
             for i, c in enumerate(order)]
    rank = F.struct(*[x for pair in zip(flags, [F.col(c) for c in order]) for x in pair])
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    pick = F.max_by(row, rank) if latest else F.min_by(row, rank)
    picked = df.groupBy(*keys).agg(pick.alias("__row"), *extra)
    extra_names = [c for c in picked.columns if c not in keys and c != "__row"]
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"__row.`{c}`").alias(c) for c in df.columns],
        *extra_names,
    )


def latest_trip_versions(trips: DataFrame) -> DataFrame:
    """The newest published version of every trip, repeats removed.

    Rows that share trip_id and record_updated_at are identical, so the
    choice is fixed, and a late landing of an older version never wins.
    """
    return pick_per_key(trips, ["trip_id"], ["record_updated_at"])


def latest_change_per_trip(changes: DataFrame) -> DataFrame:
    """The change with the greatest change_seq per trip, with ``superseded``,
    the number of the trip's other distinct changes.

    Redelivered changes are identical rows; they are collapsed per
    (trip_id, change_id) before the per-trip step.
    """
    distinct_changes = pick_per_key(changes, ["trip_id", "change_id"], ["change_seq"])
    superseded = (F.count(F.lit(1)) - 1).alias("superseded")
    return pick_per_key(distinct_changes, ["trip_id"], ["change_seq"], extra=[superseded])


def first_landing_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null key: the first by ``order`` ascending.

    Rows with a null key form one group that is removed after the
    aggregation, by a condition on an aggregate.  A filter on the key itself
    would be pushed below the projections that derive the key and evaluate
    their expressions again inside the predicate, which is costly when the
    key comes from parsing text.
    """
    present = F.count(F.col(key)).alias("__key_rows")
    picked = pick_per_key(df, [key], order, latest=False, extra=[present])
    return picked.filter(F.col("__key_rows") > 0).drop("__key_rows")
