"""Validation and cleaning of typed trip rows.

Each rule is a boolean column that is true when a row passes.  The same
rule columns drive cleaning, the quarantine of rejected rows, the rule
counts and the daily quality summary, so those reports always agree with
what cleaning keeps.  Everything here is a narrow transformation (filters
and projections), so cleaning never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.expressions import all_present, is_missing, safe_ratio
from tripflow.operators.columns import drop_columns
from tripflow.schemas import CLEANING_DROPPED_COLUMNS

MAX_MPH = 100.0

# Cleaning rules in the order they are checked; a rejected row is reported
# under the first one it fails.
RULE_ORDER = ("incomplete", "time_order", "miles", "fare", "seconds", "speed")


def reported_speed(df: DataFrame) -> Column:
    """Miles per hour from the reported trip_seconds; null when undefined."""
    return safe_ratio(df["trip_miles"], df["trip_seconds"] / 3600)


def rule_checks(df: DataFrame, columns: Iterable[str] | None = None,
                max_mph: float = MAX_MPH) -> dict[str, Column]:
    """Rule name to a column that is true exactly when the row passes the rule.

    ``columns`` are those that must all hold a value (default: every column).
    A comparison with null is not a pass, so each check is wrapped in
    ``coalesce(..., false)``.  Comparisons follow Spark's ordering, where
    NaN is above every number: NaN passes the positive checks and fails the
    speed limit, so NaN is only rejected as missing by ``incomplete``, which
    covers every column unless ``columns`` narrows it.
    """
    passes = {
        "incomplete": all_present(df, columns),
        "time_order": df["start_timestamp"] < df["end_timestamp"],
        "miles": df["trip_miles"] > 0,
        "fare": df["fare"] > 0,
        "seconds": df["trip_seconds"] > 0,
        "speed": reported_speed(df) <= max_mph,
    }
    return {name: F.coalesce(check, F.lit(False)) for name, check in passes.items()}


def reject_reason(df: DataFrame, columns: Iterable[str] | None = None,
                  max_mph: float = MAX_MPH) -> Column:
    """The first rule a row fails, or null when it passes them all."""
    checks = rule_checks(df, columns, max_mph)
    reason = F.lit(None).cast("string")
    for name in reversed(RULE_ORDER):
        reason = F.when(~checks[name], F.lit(name)).otherwise(reason)
    return reason


def drop_incomplete_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns (default: all)."""
    return df.filter(all_present(df, subset))


def require_not_null(df: DataFrame, columns: Iterable[str] = (
        "start_timestamp", "end_timestamp", "trip_seconds", "trip_miles")) -> DataFrame:
    """Keep rows where each of the columns is not null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_ordered_times(df: DataFrame) -> DataFrame:
    """Keep trips that start strictly before they end."""
    return df.filter(df["start_timestamp"] < df["end_timestamp"])


def keep_positive_miles(df: DataFrame) -> DataFrame:
    return df.filter(df["trip_miles"] > 0)


def keep_positive_fare(df: DataFrame) -> DataFrame:
    return df.filter(df["fare"] > 0)


def keep_positive_seconds(df: DataFrame) -> DataFrame:
    return df.filter(df["trip_seconds"] > 0)


def keep_plausible_speed(df: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Keep trips whose reported speed is at most ``max_mph`` (the limit included)."""
    return df.filter(reported_speed(df) <= max_mph)


def valid_trips(df: DataFrame, subset: Iterable[str] | None = None,
                max_mph: float = MAX_MPH) -> DataFrame:
    """Typed rows that pass every rule, with all their columns."""
    checks = rule_checks(df, subset, max_mph)
    cond = F.lit(True)
    for name in RULE_ORDER:
        cond = cond & checks[name]
    return df.filter(cond)


def clean_trips(df: DataFrame, subset: Iterable[str] | None = None,
                max_mph: float = MAX_MPH) -> DataFrame:
    """Validated trips without the columns that cleaning discards.

    A row must hold a value in every column (``subset`` relaxes this),
    start strictly before it ends, have positive miles, fare and reported
    seconds, and a reported speed of at most ``max_mph``.  Values are not
    changed, so cleaning its own output again returns the same rows.
    """
    return drop_columns(valid_trips(df, subset, max_mph), CLEANING_DROPPED_COLUMNS)


def quarantine_invalid_trips(df: DataFrame, subset: Iterable[str] | None = None,
                             max_mph: float = MAX_MPH) -> DataFrame:
    """Every row that cleaning rejects, with all its columns and reject_reason."""
    reason = reject_reason(df, subset, max_mph)
    return df.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def cleaning_rule_counts(df: DataFrame, subset: Iterable[str] | None = None,
                         max_mph: float = MAX_MPH) -> DataFrame:
    """(rule, failing_rows): each rule tested alone, plus total and cleaned rows.

    One aggregation pass over the rows; each task sums its own rows before
    the single final merge, so the cost is a scan.
    """
    checks = rule_checks(df, subset, max_mph)
    all_pass = F.lit(True)
    for name in RULE_ORDER:
        all_pass = all_pass & checks[name]
    aggs = [F.count_if(~checks[name]).alias(name) for name in RULE_ORDER]
    aggs += [F.count(F.lit(1)).alias("total"), F.count_if(all_pass).alias("cleaned")]
    names = list(RULE_ORDER) + ["total", "cleaned"]
    stack = "stack({n}, {pairs}) as (rule, failing_rows)".format(
        n=len(names), pairs=", ".join(f"'{n}', `{n}`" for n in names))
    return df.agg(*aggs).selectExpr(stack)


def filter_outliers(df: DataFrame, bounds: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Keep rows whose bounded columns all lie within inclusive bounds.

    Null or NaN in a bounded column drops the row; other columns play no part.
    """
    bounds = DEFAULT_OUTLIER_BOUNDS if bounds is None else bounds
    cond = F.lit(True)
    for column, (lo, hi) in bounds.items():
        cond = cond & ~is_missing(df, column) & F.col(column).between(lo, hi)
    return df.filter(F.coalesce(cond, F.lit(False)))


# Default plausible ranges: distance in miles, fare in dollars and reported
# duration in seconds (up to twelve hours).
DEFAULT_OUTLIER_BOUNDS = {
    "trip_miles": (0.1, 200.0),
    "fare": (2.5, 1000.0),
    "trip_seconds": (30, 43200),
}
