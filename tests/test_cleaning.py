"""Cleaning rules on hand-built edge rows, and the reports that share them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators import cleaning, enrich
from tripflow.operators.cleaning import RULE_ORDER
from tripflow.schemas import RAW_TRIP_SCHEMA
from tripflow.sources.trips import type_trip_rows

NAN = float("nan")


def base_row(**changes):
    """A complete made-up trip: Sunday 2024-01-07, 10:00 to 10:15, 900 s, 5 miles, fare 15."""
    row = dict(
        trip_id="t", taxi_id="x", trip_start_timestamp="01/07/2024 10:00:00 AM",
        trip_end_timestamp="01/07/2024 10:15:00 AM", trip_seconds=900, trip_miles=5.0,
        pickup_census_tract=17031081500, dropoff_census_tract=17031081600, pickup_community_area=8,
        dropoff_community_area=32, fare=15.0, tips=1.0, tolls=0.0, extras=0.0, trip_total=16.0,
        payment_type="Cash", company="Cab Co", pickup_centroid_latitude=41.9,
        pickup_centroid_longitude=-87.6, dropoff_centroid_latitude=41.8, dropoff_centroid_longitude=-87.6,
        record_updated_at=dt.datetime(2024, 1, 8), source_file="f.csv", landed_at=dt.datetime(2024, 1, 8))
    row.update(changes)
    return row


# (label, changes, kept, first failing rule)
EDGE_ROWS = [
    ("base", {}, True, None),
    ("tract null", {"pickup_census_tract": None}, False, "incomplete"),
    ("fare NaN", {"fare": NAN}, False, "incomplete"),
    ("end equals start", {"trip_end_timestamp": "01/07/2024 10:00:00 AM"}, False, "time_order"),
    ("end before start", {"trip_end_timestamp": "01/07/2024 09:45:00 AM"}, False, "time_order"),
    ("zero miles", {"trip_miles": 0.0}, False, "miles"),
    ("negative miles", {"trip_miles": -1.0}, False, "miles"),
    ("zero fare", {"fare": 0.0}, False, "fare"),
    ("negative fare", {"fare": -5.0}, False, "fare"),
    ("zero seconds", {"trip_seconds": 0}, False, "seconds"),
    ("negative seconds", {"trip_seconds": -60}, False, "seconds"),
    ("exactly 100 mph", {"trip_miles": 25.0}, True, None),
    ("101 mph", {"trip_miles": 25.25}, False, "speed"),
    ("short derived duration", {"trip_end_timestamp": "01/07/2024 10:01:00 AM"}, True, None),
    ("afternoon text", {"trip_start_timestamp": "01/07/2024 12:45:00 PM",
                        "trip_end_timestamp": "01/07/2024 01:00:00 PM"}, True, None),
    ("year end", {"trip_start_timestamp": "12/31/2023 11:45:00 PM",
                  "trip_end_timestamp": "01/01/2024 12:00:00 AM"}, True, None),
    ("ISO text", {"trip_start_timestamp": "2024-01-07T10:00:00",
                  "trip_end_timestamp": "2024-01-07 10:15:00"}, True, None),
    ("junk start", {"trip_start_timestamp": "junk"}, False, "incomplete"),
    ("padded start", {"trip_start_timestamp": " 01/07/2024 10:00:00 AM"}, False, "incomplete"),
    ("month 13", {"trip_start_timestamp": "13/07/2024 10:00:00 AM"}, False, "incomplete"),
    ("company padded", {"company": "Cab Co "}, True, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [base_row(trip_id=label, **changes) for label, changes, _, _ in EDGE_ROWS]
    return type_trip_rows(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))


def test_clean_trips_keeps_exactly_the_valid_rows(edge):
    kept = {r["trip_id"] for r in cleaning.clean_trips(edge).collect()}
    assert kept == {label for label, _, ok, _ in EDGE_ROWS if ok}


def test_cleaning_drops_seven_columns_and_changes_no_value(edge):
    cleaned = cleaning.clean_trips(edge)
    assert len(cleaned.columns) == 17
    assert "tolls" not in cleaned.columns and "pickup_centroid_latitude" not in cleaned.columns
    padded = cleaned.filter(F.col("trip_id") == "company padded").first()
    assert padded["company"] == "Cab Co "


def test_cleaning_twice_is_cleaning_once(edge):
    once = cleaning.clean_trips(edge)
    twice = cleaning.clean_trips(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_quarantine_reports_the_first_failing_rule(edge):
    reasons = {r["trip_id"]: r["reject_reason"] for r in cleaning.quarantine_invalid_trips(edge).collect()}
    assert reasons == {label: rule for label, _, ok, rule in EDGE_ROWS if not ok}


def test_rule_counts_test_each_rule_alone(edge, spark):
    # A row failing two rules counts under both.
    both = type_trip_rows(spark.createDataFrame(
        [base_row(trip_id="two", fare=0.0, trip_miles=0.0)], RAW_TRIP_SCHEMA))
    counts = {r["rule"]: r["failing_rows"] for r in cleaning.cleaning_rule_counts(both).collect()}
    assert counts == {"incomplete": 0, "time_order": 0, "miles": 1, "fare": 1, "seconds": 0,
                      "speed": 0, "total": 1, "cleaned": 0}
    counts = {r["rule"]: r["failing_rows"] for r in cleaning.cleaning_rule_counts(edge).collect()}
    assert counts["total"] == len(EDGE_ROWS)
    assert counts["cleaned"] == sum(ok for _, _, ok, _ in EDGE_ROWS)
    assert list(counts) == [*RULE_ORDER, "total", "cleaned"]


def test_enrichment_uses_timestamps_not_reported_seconds(edge):
    rows = {r["trip_id"]: r for r in enrich.enrich_trips(cleaning.clean_trips(edge)).collect()}
    assert rows["base"]["trip_duration"] == 900 and rows["base"]["avg_speed"] == 20.0
    assert rows["short derived duration"]["trip_duration"] == 60
    assert rows["short derived duration"]["avg_speed"] == pytest.approx(300.0)
    assert rows["year end"]["trip_duration"] == 900


def test_raw_enrichment_never_fails(spark):
    rows = [base_row(trip_id="same", trip_end_timestamp="01/07/2024 10:00:00 AM"),
            base_row(trip_id="nan", trip_miles=NAN),
            base_row(trip_id="null", trip_start_timestamp=None)]
    out = {r["trip_id"]: r for r in enrich.enrich_trips(
        type_trip_rows(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))).collect()}
    assert out["same"]["trip_duration"] == 0 and out["same"]["avg_speed"] is None
    assert out["nan"]["avg_speed"] != out["nan"]["avg_speed"]
    assert out["null"]["trip_duration"] is None and out["null"]["avg_speed"] is None


def test_each_single_rule_filter(edge):
    assert {r.trip_id for r in cleaning.keep_ordered_times(edge).collect()} >= {"base", "year end"}
    assert "end equals start" not in {r.trip_id for r in cleaning.keep_ordered_times(edge).collect()}
    assert "zero miles" not in {r.trip_id for r in cleaning.keep_positive_miles(edge).collect()}
    assert "zero fare" not in {r.trip_id for r in cleaning.keep_positive_fare(edge).collect()}
    assert "zero seconds" not in {r.trip_id for r in cleaning.keep_positive_seconds(edge).collect()}
    speed = {r.trip_id for r in cleaning.keep_plausible_speed(edge).collect()}
    assert "exactly 100 mph" in speed and "101 mph" not in speed
    assert "junk start" not in {r.trip_id for r in cleaning.require_not_null(edge).collect()}
    assert "tract null" in {r.trip_id for r in cleaning.drop_incomplete_rows(edge, ["trip_id"]).collect()}


def test_filter_outliers_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 10.0, 11.0, None, NAN]], "x double")
    kept = sorted(r.x for r in cleaning.filter_outliers(df, {"x": (1, 10)}).collect())
    assert kept == [1.0, 10.0]
