"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from tripflow.operators import cleaning, enrich, reports, versions
from tripflow.operators.merge import upsert_changes
from tripflow.plans import jobs
from tripflow.schemas import CHANGED_TRIP_COLUMNS


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.fixture(scope="module")
def trips(spark):
    return jobs._trips(spark, data_dir())


def test_cleaning_and_enrichment_are_narrow_and_stay_in_the_jvm(trips):
    plan = executed_plan(enrich.enrich_trips(cleaning.clean_trips(trips)))
    assert shuffles(plan) == 0
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_read_only_the_columns_they_use(trips):
    plan = executed_plan(reports.rides_per_company(trips))
    assert re.search(r"FileScan parquet \[company#\d+\]", plan), plan
    assert shuffles(plan) == 1 and "HashAggregate" in plan


def test_top_areas_use_a_bounded_top_k(trips):
    plan = executed_plan(reports.top_pickup_areas(trips))
    assert "TakeOrderedAndProject" in plan


def test_company_filter_reaches_the_scan(spark, trips, scratch):
    path = scratch + "/trips"
    trips.write.parquet(path)
    plan = executed_plan(reports.rides_per_company(spark.read.parquet(path), "Prairie Taxi"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(company,Prairie Taxi\)", plan), plan


def test_upsert_shuffles_each_side_once(spark, trips):
    target = versions.latest_trip_versions(trips)
    merged = upsert_changes(target, jobs._changes(spark, data_dir()), update_columns=CHANGED_TRIP_COLUMNS)
    plan = executed_plan(merged)
    assert shuffles(plan) == 2
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_small_registry_is_sent_to_every_task(spark, trips):
    plan = executed_plan(jobs.trips_by_fuel_type_job(spark, data_dir()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_profiles_aggregate_once(trips):
    assert shuffles(executed_plan(cleaning.cleaning_rule_counts(trips))) == 1
    from tripflow.operators.profiling import null_counts

    assert shuffles(executed_plan(null_counts(trips))) == 1


def test_only_repeated_rows_are_shuffled_whole(spark):
    from tripflow.operators.profiling import duplicate_rows

    rows = spark.range(20_000).selectExpr("id % 19990 AS k", "repeat(CAST(id % 19990 AS STRING), 9) AS v")
    result = duplicate_rows(rows)
    assert {(r.k, r["count"]) for r in result.collect()} == {(k, 2) for k in range(10)}
    metrics = []
    node = result._jdf.queryExecution().executedPlan()
    def visit(n):
        if "Exchange" in n.nodeName() and n.metrics().contains("shuffleRecordsWritten") and "v#" in n.output().mkString(","):
            metrics.append(n.metrics().apply("shuffleRecordsWritten").value())
        children = n.children() if n.nodeName() != "AdaptiveSparkPlan" else None
        for child in ([n.executedPlan()] if children is None else [children.apply(i) for i in range(children.size())]):
            visit(child)
        if "QueryStage" in n.nodeName():
            visit(n.plan())
    visit(node)
    assert metrics and max(metrics) <= 100
