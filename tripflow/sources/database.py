"""Database sources: parallel range reads of a bookings table and report
queries sent to the warehouse.

A large table is read as several range queries over a numeric key, one
task per range, so no single connection carries the whole table.  The
ranges cover every value: the first is open below, the last open above,
and null keys go with the first, so rows outside the bounds are read too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_ranges: int,
                     quoted: str | None = None) -> list[str]:
    """SQL predicates splitting ``column`` into ``num_ranges`` ranges.

    Together they match every row exactly once: the inner boundaries are
    evenly spaced between ``lower`` and ``upper``; the first range also
    takes nulls and everything below, the last everything above.
    ``quoted`` is the column as the target database quotes it (default:
    ANSI double quotes).
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    num_ranges = min(num_ranges, max(upper - lower, 1))
    if num_ranges == 1:
        return ["1 = 1"]
    bounds = [lower + (upper - lower) * i // num_ranges for i in range(1, num_ranges)]
    quoted = quoted or f'"{column}"'
    preds = [f"{quoted} < {bounds[0]} OR {quoted} IS NULL"]
    preds += [f"{quoted} >= {lo} AND {quoted} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{quoted} >= {bounds[-1]}")
    return preds


def read_database_table(spark: SparkSession, url: str, table: str, column: str, lower: int,
                        upper: int, num_ranges: int,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC as parallel range queries on ``column``.

    The column is quoted the way the database's dialect quotes identifiers.
    """
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    preds = range_predicates(column, lower, upper, num_ranges, dialect.quoteIdentifier(column))
    return spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))


def read_export_in_ranges(df: DataFrame, column: str, lower: int, upper: int,
                          num_ranges: int) -> DataFrame:
    """Read a table exported as files by the same key ranges as the database.

    Each range is its own scan with its predicate pushed into the file
    reader, so row groups outside a range are skipped; the union holds
    every row exactly once.  The skipping needs an export ordered by the
    key, as a dump by primary key is; an unordered export is better read
    with a single scan, since every range would then read every row group.
    """
    preds = range_predicates(column, lower, upper, num_ranges, f"`{column}`")
    return reduce(DataFrame.unionByName, [df.where(p) for p in preds])


def read_warehouse_query(spark: SparkSession, sql: str,
                         jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """Run report SQL where the warehouse lives and read back the result.

    With ``jdbc_options`` the SQL is sent to the external database as a
    query and only its result travels back; otherwise the warehouse is the
    session's catalog and the SQL runs there.
    """
    if jdbc_options is not None:
        return spark.read.format("jdbc").options(**jdbc_options).option("query", sql).load()
    return spark.sql(sql)
