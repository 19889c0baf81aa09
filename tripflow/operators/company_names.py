"""One name per company, learned from how its name is usually written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import company_key


def usual_spellings(rows: DataFrame, column: str = "company") -> DataFrame:
    """(company_key, spelling): the most frequent spelling of every company name.

    Spellings belong together if they differ only in case and white space.  Of
    equally frequent ones the smallest by code point counts.  Rows are counted
    per exact spelling first, so a company with a large share of them is reduced
    where it is read.
    """
    spellings = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    usual = F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column)))
    return spellings.groupBy(company_key(column).alias("company_key")).agg(usual.alias("spelling"))


def normalize_company_names(trips: DataFrame, spellings: DataFrame, column: str = "company") -> DataFrame:
    """Trips with the usual spelling as company and the text before the change as ``company_raw``.

    A spelling that was never seen still gets its company's usual one; the name
    of an unknown company, or a null, stays as it is.
    """
    raw = f"{column}_raw"
    keyed = trips.withColumns({raw: F.col(column), "__company_key": company_key(column)})
    known = spellings.select(F.col("company_key").alias("__company_key"), F.col("spelling").alias("__spelling"))
    return keyed.join(known, "__company_key", "left").select(
        *[F.coalesce("__spelling", column).alias(c) if c == column else F.col(f"`{c}`") for c in trips.columns], raw)
