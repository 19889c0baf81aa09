"""Matched bookings, all rides in one table, open data, reported revenue and forecasts, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from conftest import data_dir
from tripflow.operators.history import forecast_area_pickups, revenue_as_reported
from tripflow.operators import versions
from tripflow.operators.matching import match_nearest
from tripflow.operators.privacy import publish_private_trips
from tripflow.plans import jobs
from tripflow.schemas import DISPATCH_SCHEMA, RAW_TRIP_SCHEMA

NOON = dt.datetime(2024, 3, 1, 12)
DAY = dt.timedelta(days=1)


def plain_matches(left: list[tuple], right: list[tuple], most: float) -> dict:
    """(id, owner, time) rows of both sides, paired nearest first."""
    by_owner = defaultdict(list)
    for r in right:
        if r[1] is not None and r[2] is not None:
            by_owner[r[1]].append(r)
    pairs = sorted((abs((a[2] - b[2]).total_seconds()), a[0], b[0].encode(), (a[2] - b[2]).total_seconds())
                   for a in left if a[2] is not None for b in by_owner.get(a[1], ()) if abs((a[2] - b[2]).total_seconds()) <= most)
    found, taken = {}, set()
    for _, a, b, gap in pairs:
        if a not in found and b not in taken:
            found[a] = (b.decode(), gap)
            taken.add(b)
    return found


@pytest.mark.parametrize("block_seconds", [1200, 86_400])
def test_nearest_records_match_first(spark, block_seconds):
    draw = random.Random(4)
    row = lambda i: (i, draw.choice(["a", "a", "b", None]), draw.choice([None] + [NOON + dt.timedelta(seconds=60 * draw.randrange(-800, 800))] * 30))
    left, right = [row(i) for i in range(250)], [(f"t{i}", *row(i)[1:]) for i in range(250)]
    # A chain in which every match depends on the one before, and exact ties.
    left += [(1000 + i, "chain", NOON + dt.timedelta(seconds=i * 1000 - i * i * 10)) for i in range(12)]
    right += [(f"c{i}", "chain", NOON + dt.timedelta(seconds=i * 1000 - i * i * 10 + 495 - i * 10)) for i in range(12)]
    left += [(2000 + i, "tie", NOON) for i in range(3)]
    right += [(f"e{i}", "tie", NOON + dt.timedelta(seconds=900 * s)) for i, s in enumerate([1, -1, 1, -1])] + [("far", "tie", NOON + dt.timedelta(seconds=901))]
    got = match_nearest(spark.createDataFrame(left, "id long, owner string, at timestamp"),
                        spark.createDataFrame(right, "id string, owner string, at timestamp"), block_seconds=block_seconds)
    assert {r.left_id: (r.right_id, r.gap_seconds) for r in got.collect()} == plain_matches(left, right, 900)


def wall_time(at: dt.datetime | None) -> dt.datetime | None:
    return at and at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Chicago")).replace(tzinfo=None)


@pytest.fixture(scope="module")
def rides(spark):
    """Completed bookings and trips of the test data, and the bookings' matches."""
    bookings = [r for r in jobs._dispatch(spark, data_dir()).collect() if r.status == "completed"]
    trips = jobs.latest_trip_versions_job(spark, data_dir()).collect()
    return bookings, trips, plain_matches([(b.dispatch_id, b.taxi_id, wall_time(b.pickup_at)) for b in bookings],
                                          [(t.trip_id, t.taxi_id, t.start_timestamp) for t in trips], 900)


def test_bookings_match_trips(spark, rides):
    bookings, _, matches = rides
    got = {r.dispatch_id: (r.taxi_id, r.trip_id, r.start_gap_seconds) for r in jobs.match_bookings_to_trips_job(spark, data_dir()).collect()}
    assert got == {b.dispatch_id: (b.taxi_id, *matches.get(b.dispatch_id, (None, None))) for b in bookings} and matches


def test_all_rides_are_loaded_once(spark, rides):
    bookings, _, matches = rides
    loaded = jobs.run_all_sources_etl_job(spark, data_dir()).collect()
    portal = {r.trip_id: r for r in jobs.run_production_etl_job(spark, data_dir()).collect()}

    def good(start, end, miles, fare) -> bool:
        if None in (start, end, miles, fare) or math.isnan(miles) or math.isnan(fare) or not (start < end and miles > 0 and fare > 0):
            return False
        seconds = math.floor(end.timestamp()) - math.floor(start.timestamp())
        return seconds > 0 and miles / (seconds / 3600) <= 100

    want = {("portal", t): r.start_timestamp for t, r in portal.items()}
    for r in jobs.distinct_partner_rides_job(spark, data_dir()).collect():
        if good(r.start_time, r.end_time, r.miles, r.fare):
            want["partner", r.ride_id] = r.start_time
    for b in bookings:
        start = wall_time(b.pickup_at)
        end = start and b.dropoff_at and b.dropoff_at + (start - b.pickup_at)
        if good(start, end, b.trip_miles, b.fare) and matches.get(b.dispatch_id, ("",))[0] not in portal:
            want["dispatch", str(b.dispatch_id)] = start
    assert {(r.source, r.source_trip_id): r.start_timestamp for r in loaded} == want
    assert len(loaded) == len(want) and len({r.load_ts for r in loaded}) == 1 and len({s for s, _ in want}) == 3


def test_published_trips_hide_in_groups(spark):
    k, levels = 3, {"tract": (0, 1, 2, 3), "area": (2, 3), "time": ()}
    trips = jobs.latest_trip_versions_job(spark, data_dir()).collect()
    rows = []
    for t in trips:
        if t.start_timestamp:
            quarter = t.start_timestamp.replace(minute=t.start_timestamp.minute // 15 * 15, second=0, microsecond=0)
            rows.append((quarter, (t.pickup_census_tract, t.dropoff_census_tract, t.pickup_community_area, t.dropoff_community_area),
                         (t.trip_seconds, t.trip_miles, t.fare, t.tips, t.payment_type)))
    want = Counter()
    for level, own in levels.items():
        group = lambda r: None if None in (places := [r[1][i] for i in own]) else (r[0], *places)
        sizes = Counter(map(group, rows))
        published = [r for r in rows if group(r) and sizes[group(r)] >= k]
        want.update(repr((level, r[0], *[p if i in own else None for i, p in enumerate(r[1])], *r[2])) for r in published)
        rows = [r for r in rows if not (group(r) and sizes[group(r)] >= k)]
    got = jobs.publish_private_trips_job(spark, data_dir()).collect()
    assert Counter(repr(tuple(r)) for r in got) == want and {r.level for r in got} >= {"area", "time"} and rows
    assert min(Counter(tuple(r)[1:6] for r in got).values()) >= k
    assert publish_private_trips(spark.createDataFrame([], spark.table("warehouse_production_trips").schema).selectExpr("*", "1L AS pickup_census_tract", "1L AS dropoff_census_tract")).isEmpty()


def test_revenue_as_it_was_known(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    # Made up: a correction, one that moves a trip, an old version that lands late, repeats, missing values.
    rows = [("a", at(1), at(1, 5), 10.1, at(2)), ("a", at(1), at(1, 5), 10.1, at(2)), ("a", at(1), at(1, 6), 12.3, at(5)), ("a", at(1), at(1, 4), 1.0, at(6)),
            ("b", at(1), at(1), 0.2, at(2)), ("b", at(3), at(2), 0.7, at(6)), ("c", None, at(1), 5.0, at(2)), ("d", at(1), at(1), math.nan, at(9)), ("e", at(2), at(1), None, at(9)), ("f", at(2), at(2), math.inf, at(9))]
    draw = random.Random(6)
    for i in range(400):
        version = draw.randrange(4)
        rows.append((f"x{i % 150}", at(1 + (i % 150 + version) % 9), at(10, version), float(i % 150 + version) / 7, at(10 + draw.randrange(8))))
    got = revenue_as_reported(spark.createDataFrame(rows, "trip_id string, start_timestamp timestamp, record_updated_at timestamp, fare double, landed_at timestamp")).collect()
    want = {}
    for landing in sorted({r[4] for r in rows}):
        known = {}
        for r in rows:
            if r[4] <= landing and (r[0] not in known or r[2] > known[r[0]][2]):
                known[r[0]] = r
        for start in {r[1] for r in known.values() if r[1]}:
            fares = [r[3] for r in known.values() if r[1] == start]
            want[start.date(), landing.date()] = (len(fares), math.fsum(f for f in fares if f is not None and math.isfinite(f)))
    assert {(r.start_date, r.landing_date): (r.trips, pytest.approx(r.fare_total, abs=1e-9)) for r in got} == want and len(got) == len(want)


def test_last_reported_revenue_is_that_of_the_latest_versions(spark):
    reported = jobs.revenue_as_reported_job(spark, data_dir()).collect()
    last = max(r.landing_date for r in reported)
    trips = Counter(t.start_timestamp.date() for t in jobs.latest_trip_versions_job(spark, data_dir()).collect() if t.start_timestamp)
    assert {r.start_date: r.trips for r in reported if r.landing_date == last} == trips


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_plain_mean(spark, scale):
    trips = [t for t in jobs.latest_trip_versions_job(spark, data_dir(scale)).select("start_timestamp", "pickup_community_area").collect()
             if t.start_timestamp and t.pickup_community_area is not None]
    first = max(t.start_timestamp for t in trips).date() - 6 * DAY
    days = (first - min(t.start_timestamp for t in trips).date()).days
    earlier = [t for t in trips if t.start_timestamp.date() < first]
    plain = Counter((t.pickup_community_area, t.start_timestamp.hour) for t in earlier)
    actual = Counter((t.pickup_community_area, t.start_timestamp.replace(minute=0, second=0, microsecond=0)) for t in trips)
    got = jobs.forecast_area_pickups_job(spark, data_dir(scale)).collect()
    assert {(r.pickup_community_area, r.hour_start) for r in got} == {
        (a, dt.datetime.combine(first, dt.time()) + dt.timedelta(hours=h)) for a in {t.pickup_community_area for t in earlier} for h in range(168)}
    assert len(got) == len({(r.pickup_community_area, r.hour_start) for r in got})
    assert all(r.actual_pickups == actual[r.pickup_community_area, r.hour_start] and 0 <= r.expected_pickups < math.inf for r in got)
    error = sum((r.actual_pickups - r.expected_pickups)**2 for r in got)
    plain_error = sum((r.actual_pickups - plain[r.pickup_community_area, r.hour_start.hour] / days)**2 for r in got)
    print(scale, error / plain_error)
    assert error <= 1.05 * plain_error


def test_forecast_ignores_later_trips(spark):
    trips = jobs.latest_trip_versions_job(spark, data_dir("sf0.001")).select("start_timestamp", "pickup_community_area")
    first = dt.date(2024, 4, 1)
    forecasts = [{(r.pickup_community_area, r.hour_start): r.expected_pickups for r in forecast_area_pickups(t, first).collect()}
                 for t in (trips, trips.filter("start_timestamp < TIMESTAMP '2024-04-03 05:00:00'"))]
    assert forecasts[0] == forecasts[1] and forecasts[0]
    assert forecast_area_pickups(trips.limit(0)).isEmpty()


def test_matching_shuffles_only_the_columns_it_needs(spark, scratch, monkeypatch):
    for name, schema in (("trip_records", RAW_TRIP_SCHEMA), ("dispatch_trips", DISPATCH_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    seen = []
    latest = versions.latest_trip_versions
    monkeypatch.setattr(versions, "latest_trip_versions", lambda trips: seen.append(set(trips.columns)) or latest(trips))
    assert jobs.match_bookings_to_trips_job(spark, scratch).count() == 0
    assert seen == [{"trip_id", "taxi_id", "start_timestamp", "record_updated_at"}]
