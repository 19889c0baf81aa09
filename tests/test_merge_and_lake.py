"""Merges, version selection, profiling edge cases and the partitioned lake layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripflow.operators.merge import merge_newer_versions, upsert_changes
from tripflow.operators.profiling import (
    company_name_variants,
    conflicting_versions,
    drop_null_columns,
    duplicate_rows,
    null_columns_per_group,
    null_counts,
)
from tripflow.operators.reports import order_by_labels, top_k
from tripflow.operators.versions import latest_change_per_trip, pick_per_key
from tripflow.plans.lake import write_partitioned

NAN = float("nan")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_updates_deletes_inserts_and_replays(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep"), (3, "c", "keep")], "k int, v string, w string")
    staged = spark.createDataFrame(
        [(2, "x", 1, "upsert"), (2, "y", 2, "upsert"), (3, None, 1, "delete"), (4, "d", 1, "upsert"),
         (5, None, 1, "delete"), (2, "y", 2, "upsert")],
        "k int, v string, seq int, op string")
    merged = upsert_changes(target, staged, "k", "seq", "op", ["v"])
    assert rows(merged) == [(1, "a", "keep"), (2, "y", "keep"), (4, "d", None)]
    assert rows(upsert_changes(merged, staged, "k", "seq", "op", ["v"])) == rows(merged)


def test_merge_newer_versions_is_order_free(spark):
    schema = "k int, version int, v string"
    base = spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], schema)
    batch1 = spark.createDataFrame([(1, 2, "a2"), (2, 3, "old"), (3, 1, "c")], schema)
    batch2 = spark.createDataFrame([(1, 1, "a"), (3, 1, "c")], schema)
    one = merge_newer_versions(merge_newer_versions(base, batch1, "k", "version"), batch2, "k", "version")
    other = merge_newer_versions(merge_newer_versions(base, batch2, "k", "version"), batch1, "k", "version")
    assert rows(one) == rows(other) == [(1, 2, "a2"), (2, 5, "b"), (3, 1, "c")]


def test_pick_per_key_first_and_last(spark):
    df = spark.createDataFrame([("r", 2, "f1", 1), ("r", 1, "f2", 9), ("r", 1, "f1", 3), ("s", 1, "f", 1)],
                               "id string, landed int, file string, line int")
    first = {r.id: (r.landed, r.file, r.line) for r in pick_per_key(df, ["id"], ["landed", "file", "line"], latest=False).collect()}
    assert first == {"r": (1, "f1", 3), "s": (1, "f", 1)}


def test_latest_change_counts_superseded_distinct_changes(spark):
    changes = spark.createDataFrame(
        [(10, "t", "upsert", 1, 1.0), (11, "t", "upsert", 2, 2.0), (11, "t", "upsert", 2, 2.0), (12, "u", "delete", 3, None)],
        "change_id long, trip_id string, op string, change_seq long, fare double")
    out = {r.trip_id: (r.change_id, r.superseded) for r in latest_change_per_trip(changes).collect()}
    assert out == {"t": (11, 1), "u": (12, 0)}


def test_null_counts_and_duplicates(spark):
    df = spark.createDataFrame([(None,), (NAN,), (1.0,)], "x double")
    assert null_counts(df).first()["x"] == 1
    assert null_counts(df.limit(0)).first()["x"] == 0
    dup = spark.createDataFrame([(1, None, 0.0)] * 3 + [(2, "b", 0.0)] + [(3, None, NAN)] * 2, "k int, v string, x double")
    found = {(r.k, r["count"]) for r in duplicate_rows(dup).collect()}
    assert found == {(1, 3), (3, 2)}


def test_null_columns(spark):
    df = spark.createDataFrame([(1, None, "a", NAN), (2, None, None, None)], "id int, empty string, part string, x double")
    assert drop_null_columns(df).columns == ["id", "part", "x"]
    assert drop_null_columns(df.limit(0)).columns == df.columns
    per = spark.createDataFrame([("f1", None, 1), ("f1", None, None), ("f2", "v", None)], "file string, a string, b int")
    assert sorted(map(tuple, null_columns_per_group(per, "file").collect())) == [("f1", "a"), ("f2", "b")]


def test_company_variants_and_versions(spark):
    names = spark.createDataFrame([(c,) for c in ["Cab Co", "Cab Co ", "CAB  CO", "Cab Co", "Solo", None]], "company string")
    out = {r.company_key: (r.spellings, r.rows) for r in company_name_variants(names).collect()}
    assert out == {"cab co": (["CAB  CO", "Cab Co", "Cab Co "], 4)}
    t = dt.datetime
    versions = spark.createDataFrame(
        [("a", t(2024, 3, 1), 5.0), ("a", t(2024, 3, 1), 5.0), ("a", t(2024, 3, 4), None), ("b", t(2024, 3, 1), NAN),
         ("b", t(2024, 3, 2), NAN), ("c", t(2024, 3, 1), 1.0)],
        "trip_id string, record_updated_at timestamp, fare double")
    got = {r.trip_id: (r.versions, r.fare_changed) for r in conflicting_versions(versions).collect()}
    assert got == {"a": (2, True), "b": (2, False)}


def test_top_k_and_label_order(spark):
    areas = spark.createDataFrame([(a, 1) for a in range(1, 13)] + [(None, 2)], "area int, n int")
    counts = areas.groupBy("area").agg(F.sum("n").alias("c"))
    assert [r.area for r in top_k(counts, "c", 10, ["area"]).collect()] == [None, *range(1, 10)]
    days = spark.createDataFrame([("Monday",), ("Sunday",), ("Other",)], "d string")
    assert [r.d for r in order_by_labels(days, "d", ["Sunday", "Monday"]).collect()] == ["Other", "Sunday", "Monday"]


def test_partitioned_rewrite_replaces_only_touched_dates(spark, scratch):
    d = dt.date
    df = spark.createDataFrame([(1, d(2024, 3, 1)), (2, d(2024, 3, 1)), (3, d(2024, 3, 2)), (4, None)],
                               "id int, start_date date")
    path = os.path.join(scratch, "lake")
    assert rows(write_partitioned(df, path, "start_date", max_rows_per_file=1)) == rows(df)
    assert all(f.endswith(".parquet") for _, _, fs in os.walk(path) for f in fs if not f.startswith((".", "_")))
    files = [f for root, _, fs in os.walk(os.path.join(path, "start_date=2024-03-01")) for f in fs if f.endswith(".parquet")]
    assert len(files) == 2
    assert os.path.isdir(os.path.join(path, "start_date=__HIVE_DEFAULT_PARTITION__"))
    update = spark.createDataFrame([(9, d(2024, 3, 2))], "id int, start_date date")
    after = write_partitioned(update, path, "start_date")
    assert rows(after) == sorted([(1, d(2024, 3, 1)), (2, d(2024, 3, 1)), (9, d(2024, 3, 2)), (4, None)], key=str)


def test_fare_per_mile_is_a_mean_of_ratios(spark):
    from tripflow.operators.reports import avg_fare_per_mile_by_company

    df = spark.createDataFrame([("c", 10.0, 1.0), ("c", 10.0, 5.0), ("c", 10.0, 0.0)],
                               "company string, fare double, trip_miles double")
    assert avg_fare_per_mile_by_company(df).first().avg_fare_per_mile == 6.0


def test_combine_sources_aligns_by_name(spark):
    from tripflow.operators.combine import combine_sources

    a = spark.createDataFrame([(1, "x1")], "k int, x string")
    b = spark.createDataFrame([(2, "y2")], "k int, y string")
    out = combine_sources({"a": a, "b": b})
    assert out.columns == ["k", "x", "y", "source"]
    assert rows(out) == [(1, "x1", None, "a"), (2, None, "y2", "b")]


def test_rides_per_company_sum_to_the_row_count(spark):
    from conftest import data_dir
    from tripflow.operators.reports import rides_per_company
    from tripflow.sources.trips import read_trip_files

    trips = read_trip_files(spark, data_dir() + "/trip_records.parquet")
    assert rides_per_company(trips).agg(F.sum("total_rides")).first()[0] == trips.count()


def test_generic_upsert_by_version_with_delete_flag(spark):
    from tripflow.operators.merge import upsert

    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    staged = spark.createDataFrame(
        [(2, "x", 1, False), (2, "y", 2, False), (3, None, 1, True), (4, "d", 1, False), (5, None, 1, True)],
        "k int, v string, version int, is_deleted boolean")
    merged = upsert(target, staged, "k", "version", "is_deleted")
    assert rows(merged) == [(1, "a"), (2, "y"), (4, "d")]
    assert rows(upsert(merged, staged, "k", "version", "is_deleted")) == rows(merged)


def test_generic_upsert_matches_composite_keys_null_safely(spark):
    from tripflow.operators.merge import upsert

    target = spark.createDataFrame([("a", None, 1), ("a", "x", 2)], "k1 string, k2 string, v int")
    staged = spark.createDataFrame([("a", None, 9)], "k1 string, k2 string, v int")
    assert rows(upsert(target, staged, ["k1", "k2"])) == rows(spark.createDataFrame(
        [("a", None, 9), ("a", "x", 2)], "k1 string, k2 string, v int"))


def test_changes_without_key_sequence_or_known_op_are_ignored(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    changes = spark.createDataFrame(
        [("a", None, 5, 9.0), (None, "upsert", 6, 7.0), ("b", "upsert", None, 8.0), ("n", "DELETE", 1, None)],
        "k string, op string, seq int, v double")
    merged = upsert_changes(target, changes, "k", "seq", "op", ["v"])
    assert rows(merged) == [("a", 1.0), ("b", 2.0)]
    assert rows(upsert_changes(merged, changes, "k", "seq", "op", ["v"])) == rows(merged)


def test_range_predicates_for_a_span_of_one():
    from tripflow.sources.database import range_predicates

    assert range_predicates("k", 0, 1, 4) == ["1 = 1"]
    assert range_predicates("k", 5, 5, 3) == ["1 = 1"]


def test_sigma_clip_keeps_equal_values(spark):
    from tripflow.operators.sigma_clip import sigma_clip

    df = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 0.7)] * 7, "g string, x double")
    got = {r.g: (r.kept, r.removed, r.rounds) for r in sigma_clip(df, "g", F.col("x")).collect()}
    assert got == {"a": (3, 0, 0), "b": (7, 0, 0)}


def test_per_key_selection_ranks_nulls_last(spark):
    df = spark.createDataFrame([("r", None, "n"), ("r", 5, "five"), ("r", 7, "seven")], "k string, o int, v string")
    first = pick_per_key(df, ["k"], ["o"], latest=False).first()
    last = pick_per_key(df, ["k"], ["o"], latest=True).first()
    assert (first.v, last.v) == ("five", "seven")


def test_combine_sources_guards(spark):
    import pytest
    from tripflow.operators.combine import combine_sources

    with pytest.raises(ValueError):
        combine_sources({})
    with pytest.raises(ValueError):
        combine_sources({"a": spark.createDataFrame([(1, "x")], "k int, source string")})
