"""Approximate reports, sampling, sigma clipping and the fare model,
checked against exact or brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tripflow.operators import cleaning, enrich, estimates
from tripflow.operators.regression import fare_linear_model, linear_fit
from tripflow.operators.reports import fare_per_mile
from tripflow.operators.sigma_clip import sigma_clip
from tripflow.plans import jobs
from tripflow.sources.trips import read_trip_files


@pytest.fixture(scope="module")
def trips(spark):
    return read_trip_files(spark, data_dir() + "/trip_records.parquet")


@pytest.fixture(scope="module")
def curated(trips):
    return enrich.enrich_trips(cleaning.clean_trips(trips)).cache()


def test_approx_taxis_within_five_percent(trips):
    cleaned = cleaning.clean_trips(trips)
    exact = {r[0]: r[1] for r in cleaned.groupBy("company").agg(F.count_distinct("taxi_id")).collect()}
    approx = {r[0]: r[1] for r in estimates.approx_distinct_taxis_per_company(cleaned).collect()}
    assert set(approx) == set(exact)
    for company, n in exact.items():
        assert abs(approx[company] - n) <= round(0.05 * n), (company, approx[company], n)


def test_approx_trips_per_day_within_two_percent(trips):
    dated = trips.filter(F.col("start_timestamp").isNotNull())
    exact = {r[0]: r[1] for r in dated.groupBy(F.to_date("start_timestamp")).agg(F.count_distinct("trip_id")).collect()}
    approx = {r[0]: r[1] for r in estimates.approx_distinct_trips_per_day(trips).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n, (day, approx[day], n)


def test_quantiles_are_values_of_the_right_rank(curated):
    ratios = curated.select("company", fare_per_mile(curated).alias("x")).toPandas()
    result = estimates.approx_fare_per_mile_quantiles(curated).toPandas()
    assert len(result) == ratios["company"].nunique(dropna=False)
    for _, row in result.iterrows():
        xs = np.sort(ratios.loc[ratios["company"].isna() if row["company"] is None
                                else ratios["company"] == row["company"], "x"].to_numpy())
        n = len(xs)
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = np.nonzero(xs == row[name])[0] + 1
            assert len(ranks) and any(abs(r - target) <= slack for r in ranks), (row["company"], name)


def test_sample_is_repeatable_and_bounded(spark):
    a = jobs.sample_trips_job(spark, data_dir())
    b = jobs.sample_trips_job(spark, data_dir())
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    n = jobs.clean_trips_job(spark, data_dir()).count()
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    cleaned = {tuple(r) for r in jobs.clean_trips_job(spark, data_dir()).collect()}
    assert all(tuple(r) in cleaned for r in rows_a)


def brute_force_clip(values: np.ndarray, k: float = 3.0):
    x = values.copy()
    rounds = 0
    while True:
        m, s = x.mean(), x.std()
        keep = np.abs(x - m) <= k * s
        if keep.all():
            return len(x), m, s, rounds
        x = x[keep]
        rounds += 1


def test_sigma_clip_matches_brute_force(spark):
    # Made-up values: a large group with a few far outliers that need
    # several rounds, a single-row group, a constant group and a null group.
    rng = np.random.default_rng(7)
    big = list(rng.normal(5.0, 1.0, 3000)) + [60.0, 45.0, 30.0, 20.0, 14.0, 12.0]
    rows = [("big", float(v)) for v in big] + [("one", 4.0)] + [("flat", 2.0)] * 5
    rows += [(None, float(v)) for v in rng.normal(3.0, 0.5, 200)] + [(None, 40.0)]
    df = spark.createDataFrame(rows, "company string, x double")
    got = {r["company"]: r for r in sigma_clip(df, "company", F.col("x")).collect()}
    pdf = pd.DataFrame(rows, columns=["company", "x"])
    for company, grp in pdf.groupby("company", dropna=False):
        key = None if isinstance(company, float) else company
        n, m, s, rounds = brute_force_clip(grp["x"].to_numpy())
        r = got[key]
        assert (r["kept"], r["removed"], r["rounds"]) == (n, len(grp) - n, rounds), key
        assert math.isclose(r["mean"], m, rel_tol=1e-9) and math.isclose(r["stddev"], s, rel_tol=1e-9, abs_tol=1e-12)
    assert got["big"]["rounds"] >= 2


def test_sigma_clip_job_matches_brute_force(spark, curated):
    result = {r["company"]: r for r in jobs.sigma_clip_fare_per_mile_job(spark, data_dir()).collect()}
    pdf = curated.select("company", fare_per_mile(curated).alias("x")).toPandas()
    for company, grp in pdf.groupby("company", dropna=False):
        n, m, s, rounds = brute_force_clip(grp["x"].to_numpy())
        r = result[company]
        assert (r["kept_trips"], r["removed_trips"], r["rounds"]) == (n, len(grp) - n, rounds)
        assert math.isclose(r["mean_fare_per_mile"], m, rel_tol=1e-9)


def test_linear_model_matches_least_squares(curated):
    got = fare_linear_model(curated).first()
    pdf = curated.select("fare", "trip_miles", "trip_seconds").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf["trip_miles"], pdf["trip_seconds"].astype(float)])
    y = pdf["fare"].to_numpy()
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got["n_rows"] == len(pdf)
    for value, want in zip([got["intercept"], got["per_mile"], got["per_second"], got["r2"]], [*coef, r2]):
        assert math.isclose(value, want, rel_tol=1e-6, abs_tol=1e-9)


def test_linear_fit_recovers_exact_plane(spark):
    # Made-up rows on an exact plane y = 2 + 3a - 0.5b, plus a row with a NaN.
    rows = [(2 + 3 * a - 0.5 * b, float(a), float(b)) for a in range(5) for b in range(0, 50, 7)]
    rows.append((float("nan"), 1.0, 1.0))
    fit = linear_fit(spark.createDataFrame(rows, "y double, a double, b double"), "y", "a", "b").first()
    assert fit["n_rows"] == len(rows) - 1
    assert math.isclose(fit["intercept"], 2, abs_tol=1e-9)
    assert math.isclose(fit["coef_a"], 3, abs_tol=1e-9)
    assert math.isclose(fit["coef_b"], -0.5, abs_tol=1e-9)
    assert math.isclose(fit["r2"], 1.0, abs_tol=1e-9)


def test_trips_by_fuel_type_matches_pandas_join(spark, trips):
    from tripflow.operators.reports import trips_by_fuel_type

    # Made-up registry: one taxi of the data with a fuel, one unknown taxi.
    cleaned = cleaning.clean_trips(trips)
    some_taxi = cleaned.select("taxi_id").first()[0]
    registry = spark.createDataFrame([(some_taxi, "electric", True), ("not-a-taxi", "gas", None)],
                                     "taxi_id string, fuel string, accessible boolean")
    got = {(r.fuel, r.accessible): (r.trips, r.taxis) for r in trips_by_fuel_type(cleaned, registry).collect()}
    pdf = cleaned.select("taxi_id").toPandas()
    mine = pdf["taxi_id"] == some_taxi
    assert got == {("electric", True): (int(mine.sum()), 1),
                   (None, None): (int((~mine).sum()), int(pdf.loc[~mine, "taxi_id"].nunique()))}


def test_sample_does_not_depend_on_partitioning(spark):
    first = sorted(map(tuple, jobs.sample_trips_job(spark, data_dir()).collect()), key=str)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        again = jobs.sample_trips_job(spark, data_dir())
        assert again.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, again.collect()), key=str) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_small_groups_are_counted_within_five_percent(spark):
    rows = spark.range(3000 * 9).selectExpr("CAST(id % 3000 AS STRING) AS company", "sha2(CAST(id AS STRING), 256) AS taxi_id")
    rows = rows.union(spark.createDataFrame([("none", None)], "company string, taxi_id string"))
    counts = {r.company: r.approx_taxis for r in estimates.approx_distinct_taxis_per_company(rows).collect()}
    assert counts.pop("none") == 0
    assert len(counts) == 3000 and set(counts.values()) == {9}
