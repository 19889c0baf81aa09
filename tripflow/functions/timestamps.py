"""Time parsing and calendar dates that do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts of the trip export: 12-hour with AM/PM, ISO with a
# 'T', and ISO with a space.
TRIP_TIME_PATTERNS = (
    "MM/dd/yyyy hh:mm:ss a",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
)

SECONDS_PER_DAY = 86400


def parse_utc_wall_time(text: Column | str, patterns: Sequence[str] = TRIP_TIME_PATTERNS) -> Column:
    """Parse wall-clock text as a UTC instant, trying each pattern in turn.

    A zero offset is appended to the text and parsed with it, so the result
    does not depend on the session time zone, and a local time that a clock
    change skips still parses.  The parser is strict: padded text, a wrong
    number of digits, trailing text and impossible dates give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    stamped = F.concat(text, F.lit(" +0000"))
    return F.coalesce(*[F.try_to_timestamp(stamped, F.lit(p + " Z")) for p in patterns])


def local_wall_time(ts: Column | str, time_zone: str) -> Column:
    """The wall-clock time of an instant in a time zone, kept as a UTC instant."""
    return F.from_utc_timestamp(ts, time_zone)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
