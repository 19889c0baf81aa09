"""Joining facts with the record that was in force at their time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.versions import pick_per_key


def join_as_of(facts: DataFrame, history: DataFrame, key: str, at: str, since: str,
               columns: Mapping[str, str]) -> DataFrame:
    """Every fact once, with the latest record of its key from ``since`` at or before its time ``at``.

    ``columns`` maps columns of the history to their names in the result; they
    are null for a fact without such a record.  Of several records with equal
    key and ``since`` the greatest by its values counts, so the choice is fixed.

    Each record is in force until the key's next one, and these spans don't
    overlap, so a fact meets at most one of them in a join by key.  The history
    is sorted per key, the facts never are; a key with very many facts is split
    by adaptive execution.
    """
    values = [c for c in columns if c != since]
    records = history.filter(F.col(key).isNotNull() & F.col(since).isNotNull()).select(key, since, *values)
    records = pick_per_key(records.select("*", *[F.col(v).alias(f"__by_{v}") for v in values]),
                           [key, since], [f"__by_{v}" for v in values]) if values else records.distinct()
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    spans = records.select(F.col(key).alias("__key"), F.col(since).alias("__from"), until.alias("__until"),
                           *[F.col(c).alias(f"__value_{c}") for c in columns])
    in_force = ((F.col(key) == F.col("__key")) & (F.col(at) >= F.col("__from"))
                & (F.col("__until").isNull() | (F.col(at) < F.col("__until"))))
    return facts.join(spans, in_force, "left").select(
        *[F.col(f"`{c}`") for c in facts.columns], *[F.col(f"__value_{c}").alias(name) for c, name in columns.items()])
