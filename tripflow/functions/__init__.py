"""Column expressions shared by the trip jobs: all built-in Spark functions."""

from tripflow.functions.expressions import (
    all_present,
    is_missing,
    null_safe_differs,
    safe_ratio,
)
from tripflow.functions.text import company_key, normalize_space
from tripflow.functions.timestamps import local_wall_time, parse_utc_wall_time, utc_date

__all__ = [
    "all_present",
    "company_key",
    "is_missing",
    "local_wall_time",
    "normalize_space",
    "null_safe_differs",
    "parse_utc_wall_time",
    "safe_ratio",
    "utc_date",
]
