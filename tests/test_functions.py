"""Column functions: time parsing and dates do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions import company_key, parse_utc_wall_time, utc_date

TEXTS = [
    "03/10/2024 02:30:00 AM",   # a local time that the spring clock change skips
    "03/09/2024 11:59:59 PM",
    "2024-03-10T02:30:00",
    "2024-03-10 23:30:00",
    "3/10/2024 02:30:00 AM",
    "03/10/2024 02:30:00 AM ",
    "2024-02-30T00:00:00",
    "N/A",
    "",
    None,
]


def parsed(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
        ts = parse_utc_wall_time("s")
        return [(r.secs, r.day) for r in df.select(
            F.unix_seconds(ts).alias("secs"), utc_date(ts).alias("day")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parsing_ignores_the_session_time_zone(spark):
    utc = parsed(spark, "UTC")
    assert parsed(spark, "America/New_York") == utc == parsed(spark, "Asia/Kolkata")
    epoch = lambda *a: int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp())
    assert utc[0] == (epoch(2024, 3, 10, 2, 30), dt.date(2024, 3, 10))
    assert utc[1] == (epoch(2024, 3, 9, 23, 59, 59), dt.date(2024, 3, 9))
    assert utc[2][0] == utc[0][0] and utc[3] == (epoch(2024, 3, 10, 23, 30), dt.date(2024, 3, 10))
    assert all(v == (None, None) for v in utc[4:])


def test_company_key(spark):
    df = spark.createDataFrame([(" Cab\tCo  Inc ",), ("CAB CO INC",), (None,)], "c string")
    assert [r.k for r in df.select(company_key("c").alias("k")).collect()] == ["cab co inc", "cab co inc", None]
