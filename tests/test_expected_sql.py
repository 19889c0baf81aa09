"""Each trip job returns what its DuckDB statement says, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck
from conftest import data_dir
from tripflow.plans import jobs
from tripflow.plans.duckdb_sql import EXPECTED_SQL

ORDERED = {"preview_trips", "raw_top_pickup_areas", "top_pickup_areas", "avg_fare_by_weekday"}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir())


# Streaming queries need landed files; their statements are checked with the entry points.
BATCH = sorted(n for n in EXPECTED_SQL if hasattr(jobs, f"{n}_job"))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, con, name):
    job = getattr(jobs, f"{name}_job")
    result = job(spark, data_dir())
    assert_same_rows(result, con, EXPECTED_SQL[name], ordered=name in ORDERED)


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con():
    return duck(ODD)


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no folder of odd tables next to the scale folders")
@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql_on_odd_rows(spark, odd_con, name):
    # The odd tables hold nulls, repeated rows and repeated keys.
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, ODD), odd_con, EXPECTED_SQL[name], ordered=name in ORDERED)
