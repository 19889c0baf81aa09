"""Other files of the raw lake: spreadsheets, PDFs, text and the like.

They are taken in undecoded, one row per file (path, modified_at, length,
content), either from a listing table or straight from storage with
``tripflow.sources.files.read_raw_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAKE_OTHER_PREFIX = "lake/raw/other/"


def files_with_suffix(objects: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Files whose path ends with ``suffix`` (case-sensitive), unchanged."""
    return objects.filter(F.col("path").endswith(F.lit(suffix)))


def lake_file_inventory(objects: DataFrame) -> DataFrame:
    """(folder, extension, files, total_bytes, empty_files, last_modified).

    folder is the part of the path between ``lake/raw/other/`` and the date
    folder; extension is the text after the file name's last '.', case kept.
    """
    folder = F.regexp_extract("path", r"^(?:.*/)?lake/raw/other/(.+)/[^/]+/[^/]+$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    extension = F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    return objects.groupBy(folder.alias("folder"), extension.alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
        F.max("modified_at").alias("last_modified"),
    )
