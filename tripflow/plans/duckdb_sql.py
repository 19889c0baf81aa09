"""DuckDB statements of what the trip jobs return.

Each constant states one job's result in plain SQL over the landed tables
(``trip_records``, ``trip_changes``, ``dispatch_trips``, ``lake_objects``
...), so a test can compare the Spark job with an independent engine.
Timestamps are returned as instants (TIMESTAMPTZ) and dates as UTC dates.
"""

from __future__ import annotations

from tripflow.operators.cleaning import DEFAULT_OUTLIER_BOUNDS, MAX_MPH
from tripflow.plans.jobs import DEFAULT_COMPANY, DEFAULT_LANDING_DATE
from tripflow.plans.lake import LATE_AFTER_DAYS


def _parse(col: str) -> str:
    """Wall-clock text in one of the three export layouts, read as UTC."""
    return f"""timezone('UTC', CASE
      WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]')
        THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p')
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')
    END)"""


TRIP_COLUMNS = """trip_id, taxi_id, start_timestamp, end_timestamp, trip_seconds, trip_miles,
  pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
  fare, tips, tolls, extras, trip_total, payment_type, company,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude,
  dropoff_centroid_longitude, record_updated_at, source_file, landed_at"""

CLEAN_COLUMNS = """trip_id, taxi_id, start_timestamp, end_timestamp, trip_seconds, trip_miles,
  pickup_community_area, dropoff_community_area, fare, tips, extras, trip_total, payment_type,
  company, record_updated_at, source_file, landed_at"""

TYPED_TRIPS = f"""
SELECT trip_id, taxi_id,
  {_parse('trip_start_timestamp')} AS start_timestamp,
  {_parse('trip_end_timestamp')} AS end_timestamp,
  trip_seconds, trip_miles, pickup_census_tract, dropoff_census_tract,
  pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
  payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
  dropoff_centroid_latitude, dropoff_centroid_longitude, record_updated_at, source_file, landed_at
FROM trip_records"""

_DOUBLES = ["trip_miles", "fare", "tips", "tolls", "extras", "trip_total", "pickup_centroid_latitude",
            "pickup_centroid_longitude", "dropoff_centroid_latitude", "dropoff_centroid_longitude"]
_ALL = [c.strip() for c in TRIP_COLUMNS.replace("\n", " ").split(",")]
COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLES else "") for c in _ALL)

# Each rule as "passes" (true) or not; null comparisons do not pass.
RULES = {
    "incomplete": f"({COMPLETE})",
    "time_order": "coalesce(start_timestamp < end_timestamp, false)",
    "miles": "coalesce(trip_miles > 0, false)",
    "fare": "coalesce(fare > 0, false)",
    "seconds": "coalesce(trip_seconds > 0, false)",
    "speed": f"coalesce(trip_miles / nullif(trip_seconds / 3600, 0) <= {MAX_MPH}, false)",
}
ALL_RULES = " AND ".join(RULES.values())
REASON = "CASE " + " ".join(f"WHEN NOT {v} THEN '{k}'" for k, v in RULES.items()) + " END"

WITH_TRIPS = f"WITH trips AS ({TYPED_TRIPS})"
CLEANED = f"{WITH_TRIPS}, cleaned AS (SELECT {CLEAN_COLUMNS} FROM trips WHERE {ALL_RULES})"
DURATION = "CAST(epoch(end_timestamp) AS BIGINT) - CAST(epoch(start_timestamp) AS BIGINT)"
CURATED = f"""{CLEANED}, curated AS (
  SELECT *, {DURATION} AS trip_duration,
         trip_miles / nullif(({DURATION}) / 3600, 0) AS avg_speed
  FROM cleaned)"""

READ_TRIP_FILES_SQL = f"{WITH_TRIPS} SELECT * FROM trips"

CLEAN_TRIPS_SQL = f"{CLEANED} SELECT * FROM cleaned"

ENRICH_TRIPS_SQL = f"{CURATED} SELECT * FROM curated"

ENRICH_RAW_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT *, {DURATION} AS trip_duration,
       trip_miles / nullif(({DURATION}) / 3600, 0) AS avg_speed
FROM trips"""

QUARANTINE_INVALID_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT *, {REASON} AS reject_reason FROM trips WHERE NOT ({ALL_RULES})"""

CLEANING_RULE_COUNTS_SQL = f"""{WITH_TRIPS}
{" UNION ALL ".join(f"SELECT '{k}' AS rule, CAST(count_if(NOT {v}) AS BIGINT) AS failing_rows FROM trips"
                    for k, v in RULES.items())}
UNION ALL SELECT 'total', CAST(count(*) AS BIGINT) FROM trips
UNION ALL SELECT 'cleaned', CAST(count_if({ALL_RULES}) AS BIGINT) FROM trips"""

DAILY_CLEANING_SUMMARY_SQL = f"""{WITH_TRIPS}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
       coalesce({REASON}, 'kept') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM trips GROUP BY ALL"""

FILTER_OUTLIERS_SQL = f"""{WITH_TRIPS}
SELECT * FROM trips
WHERE {" AND ".join(f"{c} BETWEEN {lo} AND {hi}" + (f" AND NOT isnan({c})" if c in _DOUBLES else "")
                    for c, (lo, hi) in DEFAULT_OUTLIER_BOUNDS.items())}"""

PREVIEW_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT * FROM trips ORDER BY trip_id, record_updated_at LIMIT 20"""

PROFILE_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}"
    for c in TRIP_COLUMNS.replace("start_timestamp", "trip_start_timestamp")
    .replace("end_timestamp", "trip_end_timestamp").replace("\n", " ").split(", ")
    if c.strip()) + " FROM trip_records"

FIND_DUPLICATE_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS count FROM trip_records
GROUP BY ALL HAVING count(*) > 1"""

AVG_FARE_BY_WEEKDAY_SQL = f"""{WITH_TRIPS}
SELECT dayname(CAST(timezone('UTC', start_timestamp) AS DATE)) AS day_of_week, avg(fare) AS avg_fare
FROM trips WHERE start_timestamp IS NOT NULL AND fare > 0
GROUP BY 1, dayofweek(CAST(timezone('UTC', start_timestamp) AS DATE))
ORDER BY dayofweek(CAST(timezone('UTC', start_timestamp) AS DATE))"""

RAW_AVG_FARE_PER_MILE_BY_COMPANY_SQL = f"""{WITH_TRIPS}
SELECT company, avg(fare / nullif(trip_miles, 0)) AS avg_fare_per_mile FROM trips GROUP BY company"""

RAW_TOP_PICKUP_AREAS_SQL = f"""{WITH_TRIPS}
SELECT pickup_community_area, CAST(count(*) AS BIGINT) AS pickup_count FROM trips
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

RAW_RIDES_PER_COMPANY_SQL = f"""{WITH_TRIPS}
SELECT company, CAST(count(*) AS BIGINT) AS total_rides FROM trips GROUP BY company"""

AVG_FARE_PER_MILE_BY_COMPANY_SQL = f"""{CURATED}
SELECT company, avg(fare / nullif(trip_miles, 0)) AS avg_fare_per_mile FROM curated GROUP BY company"""

TOP_PICKUP_AREAS_SQL = f"""{CURATED}
SELECT pickup_community_area, CAST(count(*) AS BIGINT) AS pickup_count FROM curated
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

RIDES_PER_COMPANY_SQL = f"""{CURATED}
SELECT company, CAST(count(*) AS BIGINT) AS total_rides FROM curated GROUP BY company"""

CLEANED_RIDES_PER_COMPANY_SQL = f"""{CLEANED}
SELECT company, CAST(count(*) AS BIGINT) AS total_rides FROM cleaned GROUP BY company"""

RIDES_FOR_ONE_COMPANY_SQL = f"""{CURATED}
SELECT company, CAST(count(*) AS BIGINT) AS total_rides FROM curated
WHERE company = '{DEFAULT_COMPANY}' GROUP BY company"""

LATEST_TRIP_VERSIONS_SQL = f"""{WITH_TRIPS}
SELECT DISTINCT ON (trip_id) * FROM trips ORDER BY trip_id, record_updated_at DESC"""

CONFLICTING_TRIP_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT trip_id, record_updated_at, fare FROM trip_records)
SELECT trip_id, CAST(count(*) AS BIGINT) AS versions,
       min(record_updated_at) AS first_updated_at, max(record_updated_at) AS last_updated_at,
       (arg_min({'v': fare}, record_updated_at).v
          IS DISTINCT FROM arg_max({'v': fare}, record_updated_at).v) AS fare_changed
FROM v GROUP BY trip_id HAVING count(*) >= 2"""

PARTITIONS_TOUCHED_BY_BATCH_SQL = f"""{WITH_TRIPS}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
       CAST(timezone('UTC', start_timestamp) AS DATE) AS start_date,
       CAST(count(*) AS BIGINT) AS row_count
FROM trips GROUP BY ALL"""

WRITE_TRIPS_BY_START_DATE_SQL = f"""{WITH_TRIPS}
SELECT *, CAST(timezone('UTC', start_timestamp) AS DATE) AS start_date FROM trips"""

INGEST_FILE_AUDIT_SQL = f"""
WITH t AS (SELECT *, {_parse('trip_start_timestamp')} AS start_ts FROM trip_records)
SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_trip_ids,
       CAST(count_if(trip_start_timestamp IS NOT NULL AND start_ts IS NULL) AS BIGINT) AS unparsed_start,
       CAST(count_if(CAST(timezone('UTC', start_ts) AS DATE)
                     <= CAST(timezone('UTC', landed_at) AS DATE) - {LATE_AFTER_DAYS}) AS BIGINT) AS late_rows
FROM t GROUP BY source_file"""

NULL_COLUMNS_PER_FILE_SQL = f"""{WITH_TRIPS}
SELECT source_file, column_name FROM (
  UNPIVOT (SELECT source_file, {", ".join(f"count({c}) AS {c}" for c in _ALL if c != "source_file")}
           FROM trips GROUP BY source_file)
  ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE n_values)
WHERE n_values = 0"""

COMPANY_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT company, count(*) AS n FROM trip_records WHERE company IS NOT NULL GROUP BY company)
SELECT lower(regexp_replace(regexp_replace(company, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS company_key,
       list_sort(list(company)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY 1 HAVING count(*) >= 2"""

LATEST_CHANGE_PER_TRIP_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_changes),
     r AS (SELECT *, count(*) OVER (PARTITION BY trip_id) - 1 AS superseded,
                  row_number() OVER (PARTITION BY trip_id ORDER BY change_seq DESC) AS rn FROM d)
SELECT change_id, trip_id, op, change_seq, changed_at, fare, tips, trip_total, company, payment_type,
       CAST(superseded AS BIGINT) AS superseded
FROM r WHERE rn = 1"""

UPSERT_TRIP_CHANGES_SQL = f"""{WITH_TRIPS},
target AS (SELECT DISTINCT ON (trip_id) * FROM trips ORDER BY trip_id, record_updated_at DESC),
staged AS (SELECT DISTINCT ON (trip_id) * FROM trip_changes
           WHERE trip_id IS NOT NULL AND change_seq IS NOT NULL AND op IN ('upsert', 'delete')
           ORDER BY trip_id, change_seq DESC)
SELECT t.* REPLACE (
    CASE WHEN s.trip_id IS NULL THEN t.fare ELSE s.fare END AS fare,
    CASE WHEN s.trip_id IS NULL THEN t.tips ELSE s.tips END AS tips,
    CASE WHEN s.trip_id IS NULL THEN t.trip_total ELSE s.trip_total END AS trip_total,
    CASE WHEN s.trip_id IS NULL THEN t.payment_type ELSE s.payment_type END AS payment_type,
    CASE WHEN s.trip_id IS NULL THEN t.company ELSE s.company END AS company)
FROM target t LEFT JOIN staged s USING (trip_id)
WHERE s.op IS DISTINCT FROM 'delete'
UNION ALL
SELECT s.trip_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, s.fare, s.tips, NULL, NULL,
       s.trip_total, s.payment_type, s.company, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM staged s ANTI JOIN target t USING (trip_id) WHERE s.op = 'upsert'"""

# The loaded rows without load_ts: curated as ever, but from the merged production trips.
RUN_PRODUCTION_ETL_SQL = CURATED.replace(TYPED_TRIPS, UPSERT_TRIP_CHANGES_SQL) + " SELECT * FROM curated"

OVERLAPPING_TAXI_TRIPS_SQL = f"""{WITH_TRIPS},
latest AS (SELECT DISTINCT ON (trip_id) * FROM trips ORDER BY trip_id, record_updated_at DESC),
timed AS (SELECT trip_id, taxi_id, start_timestamp, end_timestamp FROM latest WHERE start_timestamp < end_timestamp)
SELECT a.*, CAST(count(*) AS BIGINT) AS overlapping_trips
FROM timed a JOIN timed b ON a.taxi_id = b.taxi_id AND a.trip_id <> b.trip_id
  AND a.start_timestamp < b.end_timestamp AND b.start_timestamp < a.end_timestamp
GROUP BY ALL"""

NORMALIZE_COMPANY_NAMES_SQL = CURATED + r""",
spelled AS (SELECT company, count(*) AS n,
  lower(regexp_replace(regexp_replace(company, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS key
  FROM trip_records WHERE company IS NOT NULL GROUP BY company),
usual AS (SELECT DISTINCT ON (key) key, company AS name FROM spelled ORDER BY key, n DESC, company)
SELECT c.* REPLACE (u.name AS company), c.company AS company_raw
FROM curated c JOIN spelled s ON c.company = s.company JOIN usual u ON s.key = u.key"""

DROP_NULL_COLUMNS_SQL = """
SELECT dispatch_id, company, requested_at, pickup_community_area, status, updated_at
FROM dispatch_trips WHERE status = 'cancelled'"""

LOAD_TRIP_STAGING_SQL = f"""{WITH_TRIPS}
SELECT * FROM trips WHERE CAST(timezone('UTC', landed_at) AS DATE) = DATE '{DEFAULT_LANDING_DATE}'"""

_TRIMMED = "trim(body, ' ' || chr(9) || chr(10) || chr(13))"
# The trimmed line when it is valid JSON, else null, so JSON functions never see bad text.
_LINE = f"CASE WHEN json_valid({_TRIMMED}) THEN {_TRIMMED} END"


def _json_field(path: str, kind: str) -> str:
    """A partner field typed only when its JSON kind fits the declared type."""
    jt = f"json_type(t, '{path}')"
    if kind == "string":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(t, '{path}') END"
    if kind == "timestamp":
        return (f"CASE WHEN {jt} = 'VARCHAR' THEN timezone('UTC', coalesce("
                f"try_strptime(json_extract_string(t, '{path}'), '%Y-%m-%dT%H:%M:%S'), "
                f"try_strptime(json_extract_string(t, '{path}'), '%Y-%m-%d %H:%M:%S'))) END")
    if kind == "double":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '{path}') AS DOUBLE) END"
    if kind == "int":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '{path}') AS INTEGER) END"
    return f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(json_extract(t, '{path}') AS BOOLEAN) END"


_RIDE_FIELDS = [("ride_id", "$.ride_id", "string"), ("vendor", "$.vendor", "string"),
                ("start_time", "$.start_time", "timestamp"), ("end_time", "$.end_time", "timestamp"),
                ("miles", "$.miles", "double"), ("fare", "$.fare", "double"),
                ("payment_type", "$.payment.type", "string"), ("tip", "$.payment.tip", "double"),
                ("total", "$.payment.total", "double"), ("pickup_area", "$.pickup_area", "int"),
                ("dropoff_area", "$.dropoff_area", "int"), ("shared", "$.shared", "boolean"),
                ("driver_rating", "$.driver_rating", "double"), ("notes", "$.notes", "string")]

_WELL_FORMED = "coalesce(json_type(t) = 'OBJECT', false)"

PARTNER_RIDES = f"""
WITH lines AS (SELECT *, {_LINE} AS t FROM partner_rides_json),
rides AS (
  SELECT file_path, line_no, landed_at,
         {", ".join(f"{_json_field(p, k)} AS {n}" for n, p, k in _RIDE_FIELDS)}
  FROM lines WHERE {_WELL_FORMED})"""

READ_PARTNER_JSON_SQL = f"{PARTNER_RIDES} SELECT * FROM rides"

MALFORMED_PARTNER_LINES_SQL = f"""
WITH lines AS (SELECT *, {_LINE} AS t FROM partner_rides_json)
SELECT file_path, line_no, landed_at, body FROM lines WHERE NOT coalesce({_WELL_FORMED}, false)"""

DISTINCT_PARTNER_RIDES_SQL = f"""{PARTNER_RIDES}
SELECT DISTINCT ON (ride_id) * FROM rides WHERE ride_id IS NOT NULL
ORDER BY ride_id, landed_at, file_path, line_no"""

LIST_LAKE_FILES_SQL = "SELECT * FROM lake_objects WHERE ends_with(path, '.xlsx')"

LAKE_FILE_INVENTORY_SQL = r"""
SELECT regexp_extract(path, '^(?:.*/)?lake/raw/other/(.+)/[^/]+/[^/]+$', 1) AS folder,
       regexp_extract(path, '\.([^./]*)$', 1) AS extension,
       CAST(count(*) AS BIGINT) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
       CAST(count_if(length = 0) AS BIGINT) AS empty_files, max(modified_at) AS last_modified
FROM lake_objects GROUP BY ALL"""

READ_DISPATCH_TABLE_SQL = "SELECT * FROM dispatch_trips"

COMBINE_TRIP_SOURCES_SQL = f"""{PARTNER_RIDES}, {TYPED_TRIPS.replace("SELECT", "trips AS (SELECT", 1)})
SELECT *, 'portal' AS source FROM trips
UNION ALL BY NAME SELECT *, 'partner' AS source FROM rides
UNION ALL BY NAME SELECT *, 'dispatch' AS source FROM dispatch_trips"""

CONFORM_TRIP_SOURCES_SQL = f"""{PARTNER_RIDES}, {TYPED_TRIPS.replace("SELECT", "trips AS (SELECT", 1)}),
latest AS (SELECT DISTINCT ON (trip_id) * FROM trips ORDER BY trip_id, record_updated_at DESC),
firsts AS (SELECT DISTINCT ON (ride_id) * FROM rides WHERE ride_id IS NOT NULL ORDER BY ride_id, landed_at, file_path, line_no)
SELECT 'portal' AS source, trip_id AS source_trip_id, start_timestamp, end_timestamp, trip_miles, fare, tips, trip_total,
       payment_type, company, pickup_community_area, dropoff_community_area FROM latest
UNION ALL
SELECT 'partner', ride_id, start_time, end_time, miles, fare, tip, total, payment_type, vendor, pickup_area, dropoff_area FROM firsts
UNION ALL
SELECT 'dispatch', CAST(dispatch_id AS VARCHAR), pickup_at, dropoff_at, trip_miles, fare, NULL, NULL,
       payment_type, company, pickup_community_area, dropoff_community_area FROM dispatch_trips WHERE status = 'completed'"""

FARE_LINEAR_MODEL_SQL = f"""{CURATED},
s AS (SELECT count(*) AS n, avg(trip_miles) AS m1, avg(trip_seconds) AS m2, avg(fare) AS my,
             var_pop(trip_miles) AS v11, var_pop(trip_seconds) AS v22,
             covar_pop(trip_miles, trip_seconds) AS v12, covar_pop(trip_miles, fare) AS c1,
             covar_pop(trip_seconds, fare) AS c2, var_pop(fare) AS vy FROM curated),
b AS (SELECT *, (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS b1,
                (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS b2 FROM s)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS per_mile, b2 AS per_second,
       (b1 * c1 + b2 * c2) / vy AS r2, CAST(n AS BIGINT) AS n_rows FROM b"""

_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', start_timestamp)))"

HOURLY_PICKUPS_SQL = f"""{CLEANED}
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS trips
FROM cleaned GROUP BY 1, 2"""

REJECTS_BY_COMPANY_SQL = f"""{WITH_TRIPS}
SELECT company, coalesce({REASON}, 'kept') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM trips GROUP BY ALL"""

PARTNER_VS_PORTAL_DAILY_SQL = f"""{PARTNER_RIDES}, {TYPED_TRIPS.replace("SELECT", "trips AS (SELECT", 1)}),
first_rides AS (SELECT DISTINCT ON (ride_id) * FROM rides WHERE ride_id IS NOT NULL
                ORDER BY ride_id, landed_at, file_path, line_no),
p AS (SELECT CAST(timezone('UTC', start_timestamp) AS DATE) AS start_date, count(*) AS n
      FROM trips WHERE start_timestamp IS NOT NULL GROUP BY 1),
q AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS start_date, count(*) AS n
      FROM first_rides WHERE start_time IS NOT NULL GROUP BY 1)
SELECT coalesce(p.start_date, q.start_date) AS start_date,
       CAST(coalesce(p.n, 0) AS BIGINT) AS portal_trips, CAST(coalesce(q.n, 0) AS BIGINT) AS partner_rides
FROM p FULL OUTER JOIN q ON p.start_date = q.start_date"""

TAXI_UTILISATION_DAILY_SQL = f"""{CURATED}
SELECT taxi_id, CAST(timezone('UTC', start_timestamp) AS DATE) AS start_date, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_duration) / 3600 AS hours_driven, sum(trip_miles) AS miles
FROM curated GROUP BY 1, 2"""

COMPANY_DAILY_REVENUE_SQL = f"""{CLEANED}
SELECT company, CAST(timezone('UTC', start_timestamp) AS DATE) AS start_date, CAST(count(*) AS BIGINT) AS trips,
       sum(fare) AS fare, sum(tips) AS tips, sum(extras) AS extras, sum(trip_total) AS trip_total
FROM cleaned GROUP BY 1, 2"""

PAYMENT_MIX_BY_AREA_SQL = f"""{CLEANED},
c AS (SELECT pickup_community_area, payment_type, count(*) AS trips FROM cleaned GROUP BY 1, 2)
SELECT pickup_community_area, payment_type, CAST(trips AS BIGINT) AS trips,
       trips / sum(trips) OVER (PARTITION BY pickup_community_area) AS share
FROM c"""

# Query name to the statement of its result.
EXPECTED_SQL = {
    "read_trip_files": READ_TRIP_FILES_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "enrich_trips": ENRICH_TRIPS_SQL,
    "enrich_raw_trips": ENRICH_RAW_TRIPS_SQL,
    "quarantine_invalid_trips": QUARANTINE_INVALID_TRIPS_SQL,
    "cleaning_rule_counts": CLEANING_RULE_COUNTS_SQL,
    "daily_cleaning_summary": DAILY_CLEANING_SUMMARY_SQL,
    "filter_outliers": FILTER_OUTLIERS_SQL,
    "preview_trips": PREVIEW_TRIPS_SQL,
    "profile_null_counts": PROFILE_NULL_COUNTS_SQL,
    "find_duplicate_rows": FIND_DUPLICATE_ROWS_SQL,
    "avg_fare_by_weekday": AVG_FARE_BY_WEEKDAY_SQL,
    "raw_avg_fare_per_mile_by_company": RAW_AVG_FARE_PER_MILE_BY_COMPANY_SQL,
    "raw_top_pickup_areas": RAW_TOP_PICKUP_AREAS_SQL,
    "raw_rides_per_company": RAW_RIDES_PER_COMPANY_SQL,
    "avg_fare_per_mile_by_company": AVG_FARE_PER_MILE_BY_COMPANY_SQL,
    "top_pickup_areas": TOP_PICKUP_AREAS_SQL,
    "rides_per_company": RIDES_PER_COMPANY_SQL,
    "rides_for_one_company": RIDES_FOR_ONE_COMPANY_SQL,
    "latest_trip_versions": LATEST_TRIP_VERSIONS_SQL,
    "conflicting_trip_versions": CONFLICTING_TRIP_VERSIONS_SQL,
    "partitions_touched_by_batch": PARTITIONS_TOUCHED_BY_BATCH_SQL,
    "write_trips_by_start_date": WRITE_TRIPS_BY_START_DATE_SQL,
    "ingest_file_audit": INGEST_FILE_AUDIT_SQL,
    "null_columns_per_file": NULL_COLUMNS_PER_FILE_SQL,
    "company_name_variants": COMPANY_NAME_VARIANTS_SQL,
    "latest_change_per_trip": LATEST_CHANGE_PER_TRIP_SQL,
    "upsert_trip_changes": UPSERT_TRIP_CHANGES_SQL,
    "overlapping_taxi_trips": OVERLAPPING_TAXI_TRIPS_SQL,
    "normalize_company_names": NORMALIZE_COMPANY_NAMES_SQL,
    "conform_trip_sources": CONFORM_TRIP_SOURCES_SQL,
    "drop_null_columns": DROP_NULL_COLUMNS_SQL,
    "load_trip_staging": LOAD_TRIP_STAGING_SQL,
    "read_partner_json": READ_PARTNER_JSON_SQL,
    "malformed_partner_lines": MALFORMED_PARTNER_LINES_SQL,
    "distinct_partner_rides": DISTINCT_PARTNER_RIDES_SQL,
    "list_lake_files": LIST_LAKE_FILES_SQL,
    "lake_file_inventory": LAKE_FILE_INVENTORY_SQL,
    "read_dispatch_table": READ_DISPATCH_TABLE_SQL,
    "combine_trip_sources": COMBINE_TRIP_SOURCES_SQL,
    "fare_linear_model": FARE_LINEAR_MODEL_SQL,
    "rejects_by_company": REJECTS_BY_COMPANY_SQL,
    "partner_vs_portal_daily": PARTNER_VS_PORTAL_DAILY_SQL,
    "taxi_utilisation_daily": TAXI_UTILISATION_DAILY_SQL,
    "company_daily_revenue": COMPANY_DAILY_REVENUE_SQL,
    "payment_mix_by_area": PAYMENT_MIX_BY_AREA_SQL,
}
