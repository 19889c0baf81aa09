"""Jobs without an SQL statement, checked against plain-Python versions at sf0.01."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from conftest import data_dir
from tripflow.plans import jobs


def fleet_rows():
    table = pq.read_table(data_dir() + "/fleet_registry_xml.parquet").to_pylist()
    rows = []
    for f in table:
        for v in ET.fromstring(f["body"].encode()).iter("vehicle"):
            def text(tag):
                el = v.find(tag)
                t = (el.text or "").strip() if el is not None else ""
                return t or None
            year = text("model_year")
            acc = text("accessible")
            rows.append({
                "file_path": f["file_path"], "exported_at": f["exported_at"].replace(tzinfo=None),
                "taxi_id": text("taxi_id"), "company": text("company"), "plate": text("plate"),
                "model_year": int(year) if year and year.lstrip("-").isdigit() else None,
                "fuel": text("fuel"), "accessible": None if acc is None else acc == "true",
                "status": (v.get("status") or "").strip() or None,
            })
    return rows


def key(row, cols):
    return tuple(str(row[c]) for c in cols)


def test_read_fleet_xml(spark):
    cols = ["file_path", "exported_at", "taxi_id", "company", "plate", "model_year", "fuel", "accessible", "status"]
    got = sorted(key(r.asDict(), cols) for r in jobs.read_fleet_xml_job(spark, data_dir()).collect())
    assert got == sorted(key(r, cols) for r in fleet_rows())


def test_current_registry_and_snapshot_diff(spark):
    rows = [r for r in fleet_rows() if r["taxi_id"] is not None]
    attrs = ["company", "plate", "model_year", "fuel", "accessible", "status"]
    latest = {}
    for r in rows:
        if r["taxi_id"] not in latest or r["exported_at"] > latest[r["taxi_id"]]["exported_at"]:
            latest[r["taxi_id"]] = r
    got = {r.taxi_id: r.asDict() for r in jobs.current_fleet_registry_job(spark, data_dir()).collect()}
    assert set(got) == set(latest)
    assert all(key(got[t], attrs + ["exported_at"]) == key(latest[t], attrs + ["exported_at"]) for t in got)

    exports = sorted({r["exported_at"] for r in rows})
    want = set()
    for prev, cur in zip(exports, exports[1:]):
        old = {r["taxi_id"]: r for r in rows if r["exported_at"] == prev}
        new = {r["taxi_id"]: r for r in rows if r["exported_at"] == cur}
        for t in new.keys() - old.keys():
            want.add((cur, t, "insert"))
        for t in old.keys() - new.keys():
            want.add((cur, t, "delete"))
        for t in new.keys() & old.keys():
            if key(new[t], attrs) != key(old[t], attrs):
                want.add((cur, t, "update"))
    got = {(r.exported_at, r.taxi_id, r.change) for r in jobs.fleet_snapshot_diff_job(spark, data_dir()).collect()}
    assert got == want and want


def json_kind(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    return "object" if isinstance(value, dict) else "array"


def walk(obj, prefix, found):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        entry = found.setdefault(path, [set(), 0, 0])
        entry[1] += 1
        if v is None:
            entry[2] += 1
        else:
            entry[0].add(json_kind(v))
        if isinstance(v, dict):
            walk(v, path, found)


def single_object(text):
    try:
        value = json.loads(text.strip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_discover_json_schema(spark):
    found = {}
    for line in pq.read_table(data_dir() + "/partner_rides_json.parquet").column("body").to_pylist():
        obj = single_object(line)
        if obj is not None:
            walk(obj, "", found)
    want = {p: (sorted(k), n, z) for p, (k, n, z) in found.items()}
    got = {r.field_path: (r.value_kinds, r.rows_present, r.rows_null)
           for r in jobs.discover_json_schema_job(spark, data_dir()).collect()}
    assert got == want


def test_every_line_is_typed_or_quarantined_once(spark):
    lines = pq.read_table(data_dir() + "/partner_rides_json.parquet").to_pylist()
    good = {(r["file_path"], r["line_no"]) for r in lines if single_object(r["body"]) is not None}
    rides = {(r.file_path, r.line_no) for r in jobs.read_partner_json_job(spark, data_dir()).collect()}
    bad = {(r.file_path, r.line_no) for r in jobs.malformed_partner_lines_job(spark, data_dir()).collect()}
    assert rides == good and not rides & bad and len(rides) + len(bad) == len(lines)
