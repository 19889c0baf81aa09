"""Every runnable job runs on the smallest data folder."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tripflow.plans.run_job import available_jobs


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs(spark, name):
    result = available_jobs()[name](spark, data_dir("sf0.001"))
    assert result.count() >= 0 and result.columns
