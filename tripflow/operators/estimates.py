"""Approximate counts, quantiles and samples for dashboards and bounds.

All are single aggregations with fixed-size partial states (HyperLogLog++
registers, quantile summaries), so a group with a third of all rows costs
the same memory as a small one, and the final merge only sees one state
per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.timestamps import utc_date
from tripflow.operators.reports import fare_per_mile

# Sizes of the distinct-count sketches, as powers of two.  They list few ids
# exactly and only then turn to registers, so small groups have no error to speak of.
TAXI_SKETCH_BITS = 14
TRIP_SKETCH_BITS = 16

# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: Sequence[str], column: str, name: str,
                              sketch_bits: int) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group; 0 where there are none."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))
    return df.groupBy(*group).agg(F.coalesce(estimate, F.lit(0)).alias(name))


def approx_distinct_taxis_per_company(trips: DataFrame, sketch_bits: int = TAXI_SKETCH_BITS) -> DataFrame:
    """(company, approx_taxis): estimated distinct taxis per company."""
    return approx_distinct_per_group(trips, ["company"], "taxi_id", "approx_taxis", sketch_bits)


def approx_distinct_trips_per_day(trips: DataFrame, sketch_bits: int = TRIP_SKETCH_BITS) -> DataFrame:
    """(start_date, approx_trips): estimated distinct trip ids per start date."""
    dated = trips.filter(F.col("start_timestamp").isNotNull()).withColumn(
        "start_date", utc_date("start_timestamp"))
    return approx_distinct_per_group(dated, ["start_date"], "trip_id", "approx_trips", sketch_bits)


def approx_quantiles_per_group(df: DataFrame, group: Sequence[str], value, quantiles: Sequence[float],
                               names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count n and approximate quantiles of ``value`` per group.

    Each returned quantile is a value of the group whose rank lies within
    n / accuracy of the exact rank ceil(q * n).
    """
    q = df.groupBy(*group).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("__q"),
    )
    return q.select(*group, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def approx_fare_per_mile_quantiles(trips: DataFrame) -> DataFrame:
    """(company, n, p50, p90, p99) of fare per mile."""
    return approx_quantiles_per_group(trips, ["company"], fare_per_mile(trips), [0.5, 0.9, 0.99],
                                      ["p50", "p90", "p99"])


# A prime modulus for turning a 64-bit hash into a uniform draw.
SAMPLE_MODULUS = 1_000_000_007


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Spark's own sampler: the same seed gives the same rows as long as the
    input is split into the same partitions.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_rows_by_key(df: DataFrame, key: Sequence[str], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its key.

    ``key`` must identify an input row, such as its file and row index; the
    decision then depends only on the seed and the row, never on how the
    input is split, so reruns and retries keep the same rows.  Narrow: no
    shuffle.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(SAMPLE_MODULUS))
    return df.filter(draw < F.lit(int(fraction * SAMPLE_MODULUS)))
