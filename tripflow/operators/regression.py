"""Ordinary least squares with two features, fitted in one aggregation.

The fit needs only means, variances and covariances, which Spark
aggregates with numerically stable mergeable states; each task reduces
its rows to one state, so the fit costs one scan whatever the data size.
The normal equations are then solved in closed form as column
expressions, without bringing rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.expressions import all_present


def linear_fit(df: DataFrame, label: str, first: str, second: str) -> DataFrame:
    """One row: intercept, coef_first, coef_second, r2, n_rows.

    Minimises the sum of squared residuals of
    label - (intercept + coef_first * first + coef_second * second), without
    regularisation or scaling.  r2 is 1 - residual / total sum of squares.
    Rows with a null or NaN in any of the three columns are left out.
    """
    rows = df.select(label, first, second).filter(all_present(df.select(label, first, second)))
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(first).alias("m1"), F.avg(second).alias("m2"), F.avg(label).alias("my"),
        F.var_pop(first).alias("v11"), F.var_pop(second).alias("v22"),
        F.covar_pop(first, second).alias("v12"),
        F.covar_pop(first, label).alias("c1"), F.covar_pop(second, label).alias("c2"),
        F.var_pop(label).alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = F.try_divide(F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12"), det)
    b2 = F.try_divide(F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12"), det)
    fitted = stats.select("*", b1.alias("b1"), b2.alias("b2"))
    return fitted.select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias(f"coef_{first}"),
        F.col("b2").alias(f"coef_{second}"),
        F.try_divide(F.col("b1") * F.col("c1") + F.col("b2") * F.col("c2"), F.col("vy")).alias("r2"),
        F.col("n").alias("n_rows"),
    )


def fare_linear_model(trips: DataFrame) -> DataFrame:
    """(intercept, per_mile, per_second, r2, n_rows) of fare on miles and reported seconds."""
    fit = linear_fit(trips.withColumn("trip_seconds", F.col("trip_seconds").cast("double")),
                     "fare", "trip_miles", "trip_seconds")
    return fit.select("intercept", F.col("coef_trip_miles").alias("per_mile"),
                      F.col("coef_trip_seconds").alias("per_second"), "r2", "n_rows")
