"""Overlapping trips, records in force, merged production, usual names and column types, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from test_brute_force import fleet_rows
from test_cleaning import base_row
from tripflow.operators.as_of import join_as_of
from tripflow.operators.company_names import normalize_company_names, usual_spellings
from tripflow.operators.overlaps import overlapping_intervals
from tripflow.operators.reports import table_view
from tripflow.plans import jobs, pipeline
from tripflow.plans.duckdb_sql import RUN_PRODUCTION_ETL_SQL
from tripflow.schemas import RAW_TRIP_SCHEMA, TRIP_CHANGE_SCHEMA
from tripflow.sources.files import discover_schema, text_column_types, write_csv
from tripflow.sources.trips import type_trip_rows

NOON = dt.datetime(2024, 3, 1, 12)


def at(minutes: int | None) -> dt.datetime | None:
    return None if minutes is None else NOON + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("block_seconds", [600, 86_400])
def test_overlaps_agree_with_all_pairs(spark, block_seconds):
    draw = random.Random(1)
    trips = [(f"r{i}", draw.choice(["busy", "busy", "busy", "b", None]), s, s + draw.choice([-5, 0, 1, 5, 30, 3000]))
             for i, s in enumerate(draw.randrange(0, 4000) for _ in range(500))]
    # Touching trips, equal trips, a trip without an end.
    trips += [("a1", "c", 0, 15), ("a2", "c", 15, 30), ("a3", "d", 0, 15), ("a4", "d", 0, 15), ("a5", "d", 0, None)]
    timed = [t for t in trips if t[1] and t[3] is not None and t[2] < t[3]]
    want = {}
    for trip, taxi, start, end in timed:
        others = sum(t == taxi and s < end and start < e for i, t, s, e in timed if i != trip)
        if others:
            want[trip] = others
    df = spark.createDataFrame([(i, t, at(s), at(e)) for i, t, s, e in trips],
                               "trip_id string, taxi_id string, start_timestamp timestamp, end_timestamp timestamp")
    got = {r.trip_id: r.overlapping_trips for r in overlapping_intervals(df, block_seconds=block_seconds).collect()}
    assert got == want and "a1" not in got and got["a3"] == 1


def test_each_fact_meets_the_record_in_force(spark):
    history = [("t", at(0), "first"), ("t", at(60), None), ("t", at(120), "third"), ("t", at(120), "second"), ("u", at(30), "u"), (None, at(0), "x"), ("t", None, "y")]
    facts = [("t", -1), ("t", 0), ("t", 59), ("t", 60), ("t", 500), ("t", 500), ("u", 29), ("u", 30), ("v", 99), (None, 5), ("t", None)]
    joined = join_as_of(spark.createDataFrame([(k, at(m), "own") for k, m in facts], "k string, time timestamp, value string"),
                        spark.createDataFrame(history, "k string, since timestamp, value string"),
                        "k", "time", "since", {"since": "found_since", "value": "found"})
    got = Counter((r.k, r.time, r.value, r.found_since, r.found) for r in joined.collect())
    record = {("t", 0): (0, "first"), ("t", 59): (0, "first"), ("t", 60): (60, None), ("t", 500): (120, "third"), ("u", 30): (30, "u")}
    assert got == Counter((k, at(m), "own", at(record.get((k, m), (None, None))[0]), record.get((k, m), (None, None))[1]) for k, m in facts)


def test_trips_get_their_registry_record(spark):
    records = {}
    for r in fleet_rows():
        records.setdefault(r["taxi_id"], []).append(r)
    result = jobs.trips_with_registry_record_job(spark, data_dir())
    curated = jobs.enrich_trips_job(spark, data_dir())
    own = result.select(*curated.columns)
    assert own.exceptAll(curated).isEmpty() and curated.exceptAll(own).isEmpty()
    found = 0
    for trip in result.collect():
        earlier = [r for r in records.get(trip.taxi_id, []) if r["exported_at"] <= trip.start_timestamp]
        want = max(earlier, key=lambda r: r["exported_at"]) if earlier else {}
        found += bool(earlier)
        assert all(trip[name] == want.get(c) for c, name in jobs.REGISTRY_COLUMNS.items())
    assert 0 < found < result.count()


def test_production_run_matches_sql_and_survives_a_stop(spark, scratch, monkeypatch):
    trips, changes = jobs._trips(spark, data_dir()), jobs._changes(spark, data_dir())
    run = lambda: pipeline.run_production_pipeline(trips, changes, scratch, "stopped_production_trips")
    for step in ("clean_trips", "enrich_trips", "load_trip_warehouse"):
        with monkeypatch.context() as patch:
            patch.setattr(pipeline, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run()
    for _ in range(2):
        loaded = run()
        assert loaded.select("load_ts").distinct().count() == 1
        rows = assert_same_rows(loaded.drop("load_ts"), duck(data_dir()), RUN_PRODUCTION_ETL_SQL)
        assert rows == loaded.select("trip_id").distinct().count()


def test_production_keeps_deleted_trips_for_matching(spark, scratch):
    day = dt.datetime(2024, 1, 8)
    trips = type_trip_rows(spark.createDataFrame(
        [base_row(trip_id=t, taxi_id=x, record_updated_at=day) for t, x in (("a", "x"), ("b", "y"))], RAW_TRIP_SCHEMA))
    changes = [(1, "a", "delete", 1, day, None, None, None, None, None), (2, "new", "upsert", 1, day, 9.0, 1.0, 10.0, "New Cab", "Cash")]
    loaded = pipeline.run_production_pipeline(trips, spark.createDataFrame(changes, TRIP_CHANGE_SCHEMA), scratch, "tombstone_trips")
    assert [r.trip_id for r in loaded.collect()] == ["b"]
    found = {r.trip_id: (r.taxi_id, r.start_timestamp) for r in pipeline.published_trips(spark, scratch).collect()}
    starts = {r.trip_id: (r.taxi_id, r.start_timestamp) for r in trips.collect()}
    assert found == {**starts, "new": (None, None)}


def test_a_view_follows_its_table(spark, scratch):
    for n in (3, 5):
        pipeline.overwrite_table(spark.range(n).withColumn("v", F.lit("a")), "viewed_rows", f"{scratch}/viewed")
        if n == 3:
            view = table_view(spark, "default.viewed_rows", "rows_view")
            assert view.columns == ["id", "v"]
        assert spark.table("rows_view").count() == n
    assert table_view(spark, "viewed_rows", "rows_view").count() == 5


def test_companies_get_their_usual_spelling(spark):
    rows = ["Blue Cab"] * 3 + ["blue cab "] * 2 + ["RED", "Red", "Blue  Taxi", None, None, None, ""]
    spellings = usual_spellings(spark.createDataFrame([(c,) for c in rows], "company string"))
    trips = spark.createDataFrame([(i, c) for i, c in enumerate(["BLUE CAB", "blue cab ", "red", "Blue  Taxi", "New", None, ""])], "trip int, company string")
    got = sorted((r.trip, r.company, r.company_raw) for r in normalize_company_names(trips, spellings).collect())
    assert got == [(0, "Blue Cab", "BLUE CAB"), (1, "Blue Cab", "blue cab "), (2, "RED", "red"), (3, "Blue  Taxi", "Blue  Taxi"), (4, "New", "New"), (5, None, None), (6, "", "")]


def test_column_types_come_from_all_values(spark, scratch):
    many = 3000
    columns = {
        "all int": (["7", "-12", "+3", "2147483647"], "int"), "bigint": (["7", "2147483648"], "bigint"), "wide": (["1", "9" * 30], "double"),
        "double": (["1", "-.5", "2.", "1.0E-4", "NaN", "-Infinity"], "double"), "suffix": (["1", "2d"], "string"), "padded": (["1", " 2"], "string"),
        "time": (["2024-03-01T10:00:00", "2024-03-01 10:00", "2024-03-01T10:00:00.123456Z"], "timestamp"), "no time": (["2024-03-01T10:00:00", "2024-13-01T10:00:00"], "string"),
        "day": (["2024-03-01"], "string"), "12-hour": (["03/01/2024 10:00:00 AM"], "string"), "mixed": (["5", "2024-03-01T10:00:00"], "string"), "blank": (["1", " "], "string"), "none": ([], "string"),
        # One odd value at the very end.
        "late, \"odd\"": (["1"] * (many - 1) + ["x"], "string"), "a.b": (["1"] * (many - 1) + ["1.5"], "double"),
    }
    values = [[*v, *[None, ""] * many][:many] for v, _ in columns.values()]
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.createDataFrame(list(zip(*values)), schema)
    want = [(i + 1, c, t) for i, (c, (_, t)) in enumerate(columns.items())]
    assert sorted(map(tuple, text_column_types(rows.repartition(7)).collect())) == want
    write_csv(rows.coalesce(2), f"{scratch}/types")
    assert sorted(map(tuple, discover_schema(spark, f"{scratch}/types").collect())) == want


def test_column_types_of_odd_rows(spark):
    def types(values, schema):
        return [tuple(r) for r in text_column_types(spark.createDataFrame(values, schema)).collect()]

    assert types([], "a string, b string") == types([(None, ""), ("", None)], "a string, b string") == [(1, "a", "string"), (2, "b", "string")]
    # Limits of 32 and 64 bits, twice each, and a number that is followed by a time.
    limits = [("-2147483648", "-2147483649", "9223372036854775807", "9223372036854775808", "1.5")] * 2
    later = [("2147483647", None, "-9223372036854775808", "", "2024-03-01T10:00:00")]
    assert types(limits + later, "a string, b string, c string, d string, e string") == [
        (1, "a", "int"), (2, "b", "bigint"), (3, "c", "bigint"), (4, "d", "double"), (5, "e", "string")]
    # Headers that repeat keep their order.
    twice = text_column_types(spark.createDataFrame([("1", "x")], "a string, b string").toDF("a", "a")).collect()
    assert [tuple(r) for r in twice] == [(1, "a", "int"), (2, "a", "string")]


def test_more_columns_need_no_more_type_tests(spark):
    def tests(columns):
        rows = spark.createDataFrame([("1",) * columns], ", ".join(f"c{i} string" for i in range(columns)))
        return text_column_types(rows)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    assert 0 < tests(1) == tests(5)


def test_column_types_of_the_trip_export(spark, scratch):
    """Python's own parsers agree with the types found in the trip export."""
    table = pq.read_table(data_dir("sf0.001") + "/trip_records.parquet")
    raw = spark.read.parquet(data_dir("sf0.001") + "/trip_records.parquet").drop("record_updated_at", "landed_at")
    write_csv(raw, f"{scratch}/trips")
    for row in discover_schema(spark, f"{scratch}/trips").collect():
        values = [str(v) for v in table[row.column_name].to_pylist() if v not in (None, "")]
        whole = all(re.fullmatch(r"[+-]?\d+", v) for v in values)
        number = not any(re.search("[^0-9eE.+naifty-]", v) for v in values)
        want = "string" if not number or not values else "double" if not whole else "int" if all(abs(int(v)) < 2**31 for v in values) else "bigint"
        assert row.data_type == want, row
