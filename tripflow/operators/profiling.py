"""Profiling of raw sources: missing values, repeated rows, empty columns,
dirty company names and corrected trip versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.expressions import null_safe_differs
from tripflow.functions.text import company_key


# Leading bits of a row's hash that choose a 64-bit word of marks for repeated rows.
REPEATED_WORD_BITS = 20


def null_counts(df: DataFrame) -> DataFrame:
    """One row holding, under each column's name, the number of its nulls.

    NaN is a value and is not counted.  On an empty input every count is 0.
    One scan; each task counts its own rows before a single merge.
    """
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def duplicate_rows(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Each whole row that occurs more than once, with its number of occurrences.

    Nulls in a column group together, and so do NaNs.  Two passes over the
    input: the first counts hashes of the rows, the second groups only rows whose
    hash may be repeated, so rows that occur once aren't shuffled whole.  Which
    those are is told by a bitmap of fixed size, which is what every task gets.
    It tells fewer rows apart once there are tens of millions of repeated ones;
    the counts are exact in any case.
    """
    if count_col in df.columns:
        raise ValueError(f"the input already has a column named {count_col!r}")
    columns = [F.col(f"`{c}`") for c in df.columns]
    word = F.shiftrightunsigned(F.xxhash64(*columns), 64 - REPEATED_WORD_BITS)
    mark = F.expr("shiftleft(1L, CAST(__hash & 63 AS INT))")
    repeated = (df.select(F.xxhash64(*columns).alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .groupBy(F.shiftrightunsigned("__hash", 64 - REPEATED_WORD_BITS).alias("__word")).agg(F.bit_or(mark).alias("__marks")))
    bit = F.xxhash64(*columns).bitwiseAND(63).cast("int")
    marked = F.getbit(F.col("__marks"), bit) == 1
    # At most 2^20 rows of two numbers, whatever the input.
    candidates = df.join(F.broadcast(repeated), (word == F.col("__word")) & marked, "left_semi")
    counts = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return counts.filter(F.col(count_col) > 1)


def null_columns_per_group(df: DataFrame, group: str, columns: list[str] | None = None) -> DataFrame:
    """(group, column_name) for every column that is null in all rows of a group.

    One aggregation counts the values of every column per group; the counts
    are then turned into rows and the zero ones kept.
    """
    cols = columns if columns is not None else [c for c in df.columns if c != group]
    counts = df.groupBy(group).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = counts.selectExpr(f"`{group}`", f"stack({len(cols)}, {pairs}) as (column_name, n_values)")
    return long.filter(F.col("n_values") == 0).select(group, "column_name")


def all_null_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no value in any row.

    One aggregation; only its single row of counts reaches the driver.  An
    empty input has no all-null column, so it keeps its schema.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    if counts["__rows"] == 0:
        return []
    return [c for c in df.columns if counts[c] == 0]


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows without every column that is null in all of them, except ``keep``."""
    empty = [c for c in all_null_columns(df) if c not in keep]
    return df.drop(*empty) if empty else df


def company_name_variants(df: DataFrame, column: str = "company") -> DataFrame:
    """(company_key, spellings, rows) for keys written in two or more ways.

    The key trims and single-spaces the name and lower-cases it.  Rows are
    first counted per exact spelling, so the second aggregation only sees
    one row per distinct spelling and never gathers the rows themselves.
    """
    per_spelling = (df.filter(F.col(column).isNotNull())
                    .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    per_key = per_spelling.groupBy(company_key(column).alias("company_key")).agg(
        F.sort_array(F.collect_list(column)).alias("spellings"),
        F.sum("n").alias("rows"),
    )
    return per_key.filter(F.size("spellings") >= 2)


def conflicting_versions(df: DataFrame, key: str = "trip_id", version: str = "record_updated_at",
                         value: str = "fare") -> DataFrame:
    """Keys published in two or more distinct versions.

    (key, versions, first_updated_at, last_updated_at, <value>_changed):
    the value of the last version is compared with that of the first; two
    nulls or two NaNs count as equal.  Exact repeats of a version are
    combined in the first aggregation, before the rows of a key meet.  Both
    steps are hash aggregations with fixed-size buffers (``min_by`` keeps a
    null value when it belongs to the earliest version).
    """
    per_version = df.groupBy(key, version).agg(F.first(value).alias(value))
    per_key = per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(version).alias("first_updated_at"),
        F.max(version).alias("last_updated_at"),
        F.min_by(value, version).alias("first_value"),
        F.max_by(value, version).alias("last_value"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        key, "versions", "first_updated_at", "last_updated_at",
        null_safe_differs(F.col("first_value"), F.col("last_value")).alias(f"{value}_changed"),
    )
