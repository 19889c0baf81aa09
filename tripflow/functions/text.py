"""Text normalisation for dirty company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_space(text: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " ")


def company_key(text: Column | str) -> Column:
    """The comparison key of a company name: trimmed, single-spaced, lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(normalize_space(text))
