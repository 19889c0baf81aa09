"""The daily ETL, warehouse loads, staging, report exports and views."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from conftest import data_dir
from tripflow.operators.columns import cast_columns, drop_columns, rename_columns
from tripflow.operators.enrich import add_load_ts
from tripflow.operators.reports import query_view, table_view
from tripflow.plans import pipeline
from tripflow.schemas import WAREHOUSE_TRIP_COLUMNS

SOURCE = os.path.join(data_dir("sf0.001"), "trip_records.parquet")


def content(df):
    return sorted(map(lambda r: tuple(str(v) for v in r), df.drop("load_ts").collect()))


def test_pipeline_reruns_to_the_same_table(spark, scratch):
    at = dt.datetime(2024, 5, 1, 8)
    first = pipeline.run_pipeline(spark, SOURCE, scratch, "etl_test_trips", at=at)
    assert first.columns == WAREHOUSE_TRIP_COLUMNS
    assert first.select("load_ts").distinct().count() == 1
    rows = content(first)
    again = pipeline.run_pipeline(spark, SOURCE, scratch, "etl_test_trips", at=at)
    assert content(again) == rows
    assert spark.read.parquet(os.path.join(scratch, "cleaned")).count() == len(rows)
    assert {f for f in os.listdir(scratch)} >= {"cleaned", "curated", "quarantine", "warehouse"}


def test_pipeline_applies_extra_steps(spark, scratch):
    out = pipeline.run_pipeline(spark, SOURCE, scratch, "etl_test_extra",
                                extra_steps=[lambda df: df.filter(F.col("fare") > 20)])
    assert out.filter(F.col("fare") <= 20).count() == 0 and out.count() > 0


def test_export_reports_manifest(spark, scratch):
    warehouse = pipeline.run_pipeline(spark, SOURCE, os.path.join(scratch, "etl"), "etl_test_export")
    manifest = pipeline.export_reports(warehouse, os.path.join(scratch, "exports"))
    rows = {(r.report, r.format): r for r in manifest.collect()}
    assert len(rows) == 6
    for (report, fmt), r in rows.items():
        reader = spark.read.option("header", True).csv if fmt == "csv" else spark.read.json
        assert reader(r.path).count() == r.row_count
    assert rows[("top_pickup_areas", "csv")].row_count == 10
    again = pipeline.export_reports(warehouse, os.path.join(scratch, "exports"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))


def test_staging_casts_and_drops_empty_columns(spark, scratch):
    # Made-up batch: one convertible row, one row of junk text, and a column that is always empty.
    batch = spark.createDataFrame([("1", "2024-03-01 10:00:00", None), ("x", "junk", None)],
                                  "n string, ts string, empty string")
    staged = pipeline.load_staging(batch, "staging_test", os.path.join(scratch, "stg"),
                                   types={"n": "int", "ts": "timestamp"})
    assert staged.columns == ["n", "ts"]
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(
        [(1, dt.datetime(2024, 3, 1, 10)), (None, None)], key=str)


def test_column_helpers_ignore_absent_names(spark):
    df = spark.createDataFrame([("1.5", "3")], "a string, `Trip Miles` string")
    df = rename_columns(df, {"Trip Miles": "trip_miles", "missing": "x"})
    assert df.columns == ["a", "trip_miles"]
    assert drop_columns(df, ["missing", "a"]).columns == ["trip_miles"]
    cast = cast_columns(df, {"a": "double", "trip_miles": "float", "missing": "int"}).first()
    assert cast.a == 1.5 and cast.trip_miles == 3.0
    assert cast_columns(spark.createDataFrame([("1.5",)], "a string"), {"a": "int"}).first().a is None


def test_views_and_load_stamp(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert query_view(df, "tiny", "SELECT count(*) AS n FROM tiny").first().n == 2
    stamped = add_load_ts(df, dt.datetime(2024, 1, 1))
    assert stamped.select("load_ts").distinct().count() == 1
    assert add_load_ts(df).select("load_ts").distinct().count() == 1


def test_job_runner_writes_a_result(spark, scratch):
    from tripflow.plans import run_job

    assert "top_pickup_areas" in run_job.available_jobs()
    out = os.path.join(scratch, "top")
    assert run_job.run("top_pickup_areas", data_dir("sf0.001"), out) == 10
    assert spark.read.parquet(out).count() == 10


def test_naive_load_stamp_is_utc(spark):
    df = add_load_ts(spark.createDataFrame([(1,)], "k int"), dt.datetime(2024, 1, 1))
    secs = df.select(F.unix_seconds("load_ts")).first()[0]
    assert secs == int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def test_staging_keeps_requested_columns(spark, scratch):
    batch = spark.createDataFrame([("a", None, None)], "trip_id string, record_updated_at timestamp, empty string")
    staged = pipeline.load_staging(batch, "staging_keep_test", os.path.join(scratch, "stg"),
                                   keep=["trip_id", "record_updated_at"])
    assert staged.columns == ["trip_id", "record_updated_at"]


def test_export_with_no_reports(spark, scratch):
    df = spark.createDataFrame([("c", 1.0, 1.0, 1)], "company string, fare double, trip_miles double, pickup_community_area int")
    assert pipeline.export_reports(df, os.path.join(scratch, "exp"), reports={}).count() == 0


def test_daily_entry_rejects_negative_retries():
    import pytest
    from tripflow.plans.daily import run_daily

    with pytest.raises(ValueError):
        run_daily("unused", "unused", "unused", retries=-1)


def test_a_later_application_replaces_the_outputs_of_an_earlier_one(spark, scratch):
    """Two applications with the same output folder leave one copy of each zone."""
    code = ("import sys; from tripflow.session import build_session; from tripflow.plans import jobs; "
            "spark = build_session('local[2]', conf={'spark.tripflow.output.dir': sys.argv[1], 'spark.sql.shuffle.partitions': '2'}); "
            "print(spark.sparkContext.applicationId, jobs.clean_trips_job(spark, sys.argv[2]).count())")
    printed = [subprocess.run([sys.executable, "-c", code, f"{scratch}/outputs", data_dir("sf0.001")], cwd=scratch, check=True, timeout=300,
                              env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True).stdout.split() for _ in range(2)]
    assert printed[0][0] != printed[1][0] and printed[0][1] == printed[1][1]
    assert os.listdir(f"{scratch}/outputs") == ["zones"] and os.listdir(f"{scratch}/outputs/zones") == ["cleaned"]
    assert spark.read.parquet(f"{scratch}/outputs/zones/cleaned").count() == int(printed[0][1])
