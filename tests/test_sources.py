"""Sources: partner JSON lines, registry XML, CSV and JSON files, range reads, lake files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripflow.schemas import FLEET_FILE_SCHEMA, PARTNER_LINE_SCHEMA, RAW_TRIP_SCHEMA
from tripflow.sources import fleet, partner
from tripflow.sources.database import range_predicates, read_export_in_ranges
from tripflow.sources.files import discover_schema, read_json, read_raw_files, read_xml, write_csv, write_json
from tripflow.sources.lake import files_with_suffix, lake_file_inventory
from tripflow.sources.trips import read_trip_csv, read_trip_files

LANDED = dt.datetime(2024, 3, 2, 9, 0)

# Made-up partner lines, well formed and malformed.
GOOD = '{"ride_id": "R-1", "vendor": "Caf\\u00e9 Cab", "start_time": "2024-03-01T06:46:25", "end_time": "2024-03-01T07:00:19", "miles": 2.25, "fare": 11, "payment": {"type": "cash", "tip": 0.0, "total": 11.0}, "pickup_area": 50, "dropoff_area": null, "shared": false, "extra": [1]}'
LINES = [
    ("good", GOOD),
    ("padded", "  \t" + GOOD + "  "),
    ("string miles", GOOD.replace('"miles": 2.25', '"miles": "2.25"')),
    ("float area", GOOD.replace('"pickup_area": 50', '"pickup_area": 50.0')),
    ("literal unicode", GOOD.replace("Caf\\u00e9", "Café")),
    ("truncated", GOOD[:60]),
    ("trailing garbage", GOOD + " junk"),
    ("two objects", GOOD + GOOD),
    ("closing bracket", GOOD + "]"),
    ("array", "[" + GOOD + "]"),
    ("bare value", "5"),
    ("json null", "null"),
    ("empty", ""),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f"lake/raw/partner_rides/{label}.jsonl", 1, LANDED, body) for label, body in LINES]
    return spark.createDataFrame(rows, PARTNER_LINE_SCHEMA)


def test_only_single_objects_are_well_formed(lines):
    good = {r.file_path.split("/")[-1][:-6] for r in partner.read_partner_json(lines).collect()}
    bad = {r.file_path.split("/")[-1][:-6] for r in partner.malformed_partner_lines(lines).collect()}
    assert good == {"good", "padded", "string miles", "float area", "literal unicode"}
    assert good | bad == {label for label, _ in LINES} and not good & bad


def test_fields_are_typed_by_kind(lines):
    rides = {r.file_path.split("/")[-1][:-6]: r for r in partner.read_partner_json(lines).collect()}
    g = rides["good"]
    assert (g.ride_id, g.vendor, g.miles, g.fare, g.payment_type, g.total) == ("R-1", "Café Cab", 2.25, 11.0, "cash", 11.0)
    assert g.start_time == dt.datetime(2024, 3, 1, 6, 46, 25) and g.pickup_area == 50
    assert g.dropoff_area is None and g.shared is False and g.driver_rating is None and g.notes is None
    assert rides["string miles"].miles is None and rides["string miles"].fare == 11.0
    assert rides["float area"].pickup_area is None
    assert rides["literal unicode"].vendor == "Café Cab"


def test_discovered_schema(lines):
    found = {r.field_path: r for r in partner.discover_json_schema(partner.with_parsed_lines(lines)).collect()}
    assert found["miles"].value_kinds == ["number", "string"]
    assert found["fare"].value_kinds == ["integer"]
    assert found["payment.type"].rows_present == 5
    assert found["dropoff_area"].value_kinds == [] and found["dropoff_area"].rows_null == 5
    assert found["extra"].value_kinds == ["array"]
    assert "payment" in found and found["payment"].value_kinds == ["object"]


def test_json_lines_files_are_numbered_per_file(spark, scratch):
    folder = os.path.join(scratch, "rides")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "w") as f:
        f.write(GOOD + "\n" + GOOD[:30] + "\n" + GOOD + "\n")
    lines = partner.lines_from_files(spark, folder)
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3]
    assert partner.read_partner_json(lines).count() == 2


# A made-up registry export with entities, padding, empty and missing elements.
XML = """<?xml version="1.0" encoding="UTF-8"?>
<fleet exported="2024-03-01T06:00:00">
<vehicle status="active"><taxi_id>t1</taxi_id><company>A &amp; B  </company><plate>P1</plate><model_year>2021</model_year><fuel>hybrid</fuel><accessible>true</accessible></vehicle>
<vehicle status="retired"><taxi_id>t2</taxi_id><company></company><plate>P2</plate><fuel>gas</fuel></vehicle>
<vehicle status="active"><taxi_id>t3</taxi_id><company>   </company><plate>P3</plate><model_year></model_year><fuel>gas</fuel><accessible>false</accessible></vehicle>
</fleet>"""


def test_registry_xml_rows(spark):
    files = spark.createDataFrame([("f.xml", dt.datetime(2024, 3, 1, 6), XML)], FLEET_FILE_SCHEMA)
    rows = {r.taxi_id: r for r in fleet.vehicles_from_xml(files).collect()}
    assert (rows["t1"].company, rows["t1"].model_year, rows["t1"].accessible, rows["t1"].status) == ("A & B", 2021, True, "active")
    assert rows["t2"].company is None and rows["t2"].model_year is None and rows["t2"].accessible is None
    assert rows["t3"].company is None and rows["t3"].accessible is False and rows["t2"].status == "retired"


def test_snapshot_diff_and_current_registry(spark):
    second = XML.replace("2024-03-01", "2024-03-22").replace("<plate>P1</plate>", "<plate>P9</plate>")
    second = second.replace('<vehicle status="retired"><taxi_id>t2</taxi_id><company></company><plate>P2</plate><fuel>gas</fuel></vehicle>',
                            '<vehicle status="active"><taxi_id>t4</taxi_id><plate>P4</plate></vehicle>')
    files = spark.createDataFrame([("a.xml", dt.datetime(2024, 3, 1, 6), XML),
                                   ("b.xml", dt.datetime(2024, 3, 22, 6), second)], FLEET_FILE_SCHEMA)
    vehicles = fleet.vehicles_from_xml(files)
    diff = {(r.taxi_id, r.change) for r in fleet.fleet_snapshot_diff(vehicles).collect()}
    assert diff == {("t1", "update"), ("t2", "delete"), ("t4", "insert")}
    current = {r.taxi_id: r for r in fleet.current_fleet_registry(vehicles).collect()}
    assert current["t1"].plate == "P9" and current["t2"].status == "retired"


def test_xml_files_with_row_tag(spark, scratch):
    path = os.path.join(scratch, "fleet.xml")
    with open(path, "w") as f:
        f.write(XML)
    df = read_xml(spark, path, "vehicle")
    assert df.count() == 3 and "taxi_id" in df.columns


def test_range_predicates_cover_every_row(spark):
    rows = [(i,) for i in [None, -5, 0, 1, 9, 10, 11, 50, 99, 100, 1000]]
    df = spark.createDataFrame(rows, "k long")
    for lower, upper, n in [(0, 100, 4), (10, 20, 3), (0, 3, 8), (5, 5, 2), (0, 100, 1)]:
        got = read_export_in_ranges(df, "k", lower, upper, n).collect()
        assert sorted(got, key=lambda r: (r.k is not None, r.k)) == sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert len(range_predicates("k", 0, 100, 4)) == 4


def test_trip_csv_round_trip_with_portal_headers(spark, scratch):
    from conftest import data_dir
    from tripflow.sources.trips import PORTAL_HEADER_NAMES

    typed = read_trip_files(spark, data_dir("sf0.001") + "/trip_records.parquet")
    raw = spark.read.schema(RAW_TRIP_SCHEMA).parquet(data_dir("sf0.001") + "/trip_records.parquet")
    portal = raw.withColumnsRenamed({v: k for k, v in PORTAL_HEADER_NAMES.items()}).withColumn("Extra", F.lit("x"))
    path = os.path.join(scratch, "csv")
    write_csv(portal, path)
    back = read_trip_csv(spark, path)
    assert back.columns == typed.columns + ["Extra"]
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    # CSV cannot tell an empty string from null, so compare text with empty as null.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in typed.dtypes]
    assert sorted(map(key, back.drop("Extra").select(*norm).collect())) == sorted(map(key, typed.select(*norm).collect()))
    types = {r.column_name: r.data_type for r in discover_schema(spark, path).collect()}
    assert types["Trip Seconds"] == "int" and types["Trip Start Timestamp"] == "string"


def test_json_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "k int, s string, x double")
    path = os.path.join(scratch, "json")
    write_json(df, path)
    back = read_json(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_raw_files_and_inventory(spark, scratch):
    base = os.path.join(scratch, "lake", "raw", "other", "finance", "fares", "2024-03-01")
    os.makedirs(base)
    # Made-up file contents: only the magic bytes of a spreadsheet and a PDF, and an empty file.
    for name, data in [("a.xlsx", b"PK\x03\x04"), ("b.XLSX", b""), ("c.pdf", b"%PDF")]:
        with open(os.path.join(base, name), "wb") as f:
            f.write(data)
    files = read_raw_files(spark, os.path.join(scratch, "lake"))
    assert files.count() == 3
    assert [r.length for r in files_with_suffix(files).collect()] == [4]
    inv = {(r.folder, r.extension): r for r in lake_file_inventory(files).collect()}
    assert inv[("finance/fares", "XLSX")].empty_files == 1
    assert inv[("finance/fares", "pdf")].total_bytes == 4


def test_xml_round_trip(spark, scratch):
    from tripflow.sources.files import write_xml
    from tripflow.schemas import VEHICLE_XML_SCHEMA

    # Made-up vehicle rows, one with an entity-worthy company name.
    rows = [("active", "t1", "A & B", "P1", "2021", "hybrid", "true"),
            ("retired", "t2", None, "P2", None, "gas", None)]
    df = spark.createDataFrame(rows, VEHICLE_XML_SCHEMA)
    path = os.path.join(scratch, "fleet_xml")
    write_xml(df, path, "vehicle", "fleet")
    back = read_xml(spark, path, "vehicle", VEHICLE_XML_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_parquet_zone_round_trip(spark, scratch):
    from tripflow.plans.pipeline import write_zone

    df = spark.createDataFrame([(1, float("nan"), None), (2, 1.5, "x")], "k int, x double, s string")
    back = write_zone(df, os.path.join(scratch, "zone"))
    got = sorted((r.k, repr(r.x), r.s) for r in back.collect())
    assert got == [(1, "nan", None), (2, "1.5", "x")]


def test_json_lines_numbering_across_file_splits(spark, scratch):
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    bodies = {name: [GOOD.replace("R-1", f"R-{name}-{i}") for i in range(1, n + 1)]
              for name, n in [("a.jsonl", 60), ("b.jsonl", 7)]}
    for name, lines in bodies.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = partner.lines_from_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 2
        got = {(os.path.basename(r.file_path), r.line_no): r.body for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): body for name, lines in bodies.items() for i, body in enumerate(lines)}
    assert got == want


def test_json_lines_in_subfolders(spark, scratch):
    for day in ("2024-01-01", "2024-01-02"):
        os.makedirs(os.path.join(scratch, "rides", day))
        with open(os.path.join(scratch, "rides", day, "a.jsonl"), "w") as f:
            f.write(GOOD + "\n" + GOOD + "\n")
    lines = partner.lines_from_files(spark, os.path.join(scratch, "rides"))
    assert sorted((os.path.basename(os.path.dirname(r.file_path)), r.line_no) for r in lines.collect()) == [
        ("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-02", 1), ("2024-01-02", 2)]


def test_empty_files_skip_hidden_folders_and_follow_globs(spark, scratch):
    base = os.path.join(scratch, "lake")
    # Made-up files: empty ones in a write's temporary and staging folders, an
    # upload still in progress, and two real empty files.
    for rel in ["_temporary/0/part.xlsx", ".staging/tmp.xlsx", "up.xlsx._COPYING_", "a.xlsx", "b.xls"]:
        os.makedirs(os.path.dirname(os.path.join(base, rel)), exist_ok=True)
        open(os.path.join(base, rel), "wb").close()
    got = sorted(os.path.basename(r.path) for r in read_raw_files(spark, base).collect())
    assert got == ["a.xlsx", "b.xls"]
    got = sorted(os.path.basename(r.path) for r in read_raw_files(spark, base, "*.{xlsx,xls}").collect())
    assert got == ["a.xlsx", "b.xls"]


def test_a_file_without_vehicles_is_no_export(spark):
    empty = '<?xml version="1.0"?><fleet exported="2024-03-10T06:00:00"></fleet>'
    files = spark.createDataFrame([("a.xml", dt.datetime(2024, 3, 1, 6), XML),
                                   ("b.xml", dt.datetime(2024, 3, 10, 6), empty),
                                   ("c.xml", dt.datetime(2024, 3, 22, 6), XML)], FLEET_FILE_SCHEMA)
    diff = {(r.exported_at.day, r.taxi_id, r.change)
            for r in fleet.fleet_snapshot_diff(fleet.vehicles_from_xml(files)).collect()}
    assert diff == set()


def test_snapshot_diff_over_several_exports(spark):
    # taxi -> plate in each of four exports; None: not listed.
    plates = {"a": ["1", "1", "2", "2"], "b": ["1", None, None, "1"], "c": [None, "1", None, "1"], "d": [None, None, None, "1"], "e": ["1", None, "1", None]}
    rows = [(t, None, p, None, None, None, "active", dt.datetime(2024, 3, i + 1)) for t, own in plates.items() for i, p in enumerate(own) if p]
    vehicles = spark.createDataFrame(rows, "taxi_id string, company string, plate string, model_year int, fuel string, accessible boolean, status string, exported_at timestamp")
    want = {(t, i + 1, "insert" if old is None else "delete" if new is None else "update")
            for t, own in plates.items() for i, (old, new) in enumerate(zip([None, *own], own)) if i and old != new}
    assert {(r.taxi_id, r.exported_at.day, r.change) for r in fleet.fleet_snapshot_diff(vehicles).collect()} == want


def test_last_value_of_a_repeated_key_counts_in_any_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = spark.createDataFrame([("f", 1, dt.datetime(2024, 3, 1), '{"ride_id":"r","ride_id":"q"}')], PARTNER_LINE_SCHEMA)
    assert [r.ride_id for r in partner.read_partner_json(lines).collect()] == ["q"]
    assert partner.malformed_partner_lines(lines).isEmpty()


def test_empty_files_under_a_glob_path(spark, scratch):
    for day in ("2024-03-01", "2024-03-02"):
        os.makedirs(os.path.join(scratch, "g", day))
        open(os.path.join(scratch, "g", day, "e.xlsx"), "wb").close()
    got = read_raw_files(spark, os.path.join(scratch, "g", "*")).collect()
    assert sorted(os.path.basename(os.path.dirname(r.path)) for r in got) == ["2024-03-01", "2024-03-02"]


def test_range_predicates_use_the_given_quoting():
    preds = range_predicates("id", 0, 100, 2, "`id`")
    assert preds == ["`id` < 50 OR `id` IS NULL", "`id` >= 50"]


def test_exports_with_comments_are_read(spark):
    commented = "<?xml version='1.0'?>\n<!-- nightly export (made up for the test) -->\n" + XML.split("\n", 1)[1]
    files = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), commented)], FLEET_FILE_SCHEMA)
    assert fleet.vehicles_from_xml(files).count() == 3


def test_csv_keeps_microseconds_and_standard_quotes(spark, scratch):
    from tripflow.sources.files import read_csv

    # Made-up row with a quoted, comma-holding company name.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 1, 2, 3, 456789), 'Taxi "Best", Inc', 1.5)],
                               "ts timestamp, company string, fare double")
    path = os.path.join(scratch, "csv_quotes")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"Taxi ""Best"", Inc"' in text
    assert read_csv(spark, path, df.schema).collect() == df.collect()
    # A standard CSV line written by another tool reads the same way.
    other = os.path.join(scratch, "csv_other")
    os.makedirs(other)
    with open(os.path.join(other, "a.csv"), "w") as f:
        f.write('ts,company,fare\n2024-03-01T01:02:03.456789Z,"Taxi ""Best"", Inc",1.5\n')
    assert read_csv(spark, other, df.schema).collect() == df.collect()
