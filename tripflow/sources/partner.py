"""The partner portal's JSON-lines ride files.

Lines are parsed into Spark's VARIANT type inside the JVM, which keeps
each value's JSON kind.  A field is typed only when its kind is the one the
declared schema expects, so a number sent as a string gives null for that
field alone instead of a silent conversion.

A line counts as well formed only when, after trimming white space, it is
exactly one JSON object.  The JSON parser stops after the first complete
value, so the line is parsed inside a two-element array whose second
element is a hash of the line itself; text after the object then either
breaks the array or displaces the hash, and the line is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.timestamps import parse_utc_wall_time
from tripflow.schemas import PARTNER_LINE_SCHEMA
from tripflow.session import work_dir

JSON_WHITESPACE = " \t\r\n"

# ISO local layouts of the partner's start and end times.
PARTNER_TIME_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")

# Typed ride fields: (output column, JSON path, declared type).
RIDE_FIELDS = [
    ("ride_id", "$.ride_id", "string"),
    ("vendor", "$.vendor", "string"),
    ("start_time", "$.start_time", "timestamp"),
    ("end_time", "$.end_time", "timestamp"),
    ("miles", "$.miles", "double"),
    ("fare", "$.fare", "double"),
    ("payment_type", "$.payment.type", "string"),
    ("tip", "$.payment.tip", "double"),
    ("total", "$.payment.total", "double"),
    ("pickup_area", "$.pickup_area", "int"),
    ("dropoff_area", "$.dropoff_area", "int"),
    ("shared", "$.shared", "boolean"),
    ("driver_rating", "$.driver_rating", "double"),
    ("notes", "$.notes", "string"),
]

# Whole numbers as variant types: text without '.', 'e' or 'E' gives an integer
# type, or a decimal of scale 0 when it is too wide for a long.
INTEGER_TYPES = r"TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((19|[2-9]\d),0\)"

# Variant types of the JSON kind that a declared type accepts.
ACCEPTED_TYPES = {
    "string": "STRING",
    "timestamp": "STRING",
    "double": INTEGER_TYPES + r"|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT",
    "int": INTEGER_TYPES,
    "boolean": "BOOLEAN",
}


def kind_of_type(t: Column) -> Column:
    """The JSON kind named by a ``schema_of_variant`` type string.

    Kinds: string, integer, number, boolean, object, array, or null for
    JSON null.  integer is number text without '.', 'e' or 'E'.  The parser
    keeps such text as an integer type, or as a decimal of scale 0 when it
    is too wide for a long; a narrower decimal of scale 0 comes from text
    such as ``50.0`` and is a number.
    """
    return (F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.rlike(f"^({INTEGER_TYPES})$"), F.lit("integer"))
            .otherwise(F.lit("number")))


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant value (see ``kind_of_type``); null when missing."""
    return kind_of_type(F.schema_of_variant(v))


def typed_value(v: Column, dtype: str) -> Column:
    """A field value of the declared type: null when missing, JSON null, or of another kind."""
    if dtype == "timestamp":
        value = parse_utc_wall_time(F.try_variant_get(v, "$", "string"), PARTNER_TIME_PATTERNS)
    else:
        value = F.try_variant_get(v, "$", dtype)
    return F.when(F.schema_of_variant(v).rlike(f"^({ACCEPTED_TYPES[dtype]})$"), value)


def with_parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines plus ``__obj``, the parsed object, or null unless the line is exactly one JSON object.

    An object may repeat a key; its last value counts.  Spark reads that choice
    from the session, so it is set there.

    Exploding an array of one keeps Spark from copying the parser into later
    filters on ``__obj``, where it would run several times for each line.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.btrim("body", F.lit(JSON_WHITESPACE))
    tag = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), tag, F.lit('"]')))
    first = F.try_variant_get(F.col("__wrapped"), "$[0]", "variant")
    whole = ((F.try_variant_get(F.col("__wrapped"), "$[1]", "string") == F.col("__tag"))
             & F.schema_of_variant(first).startswith("OBJECT"))
    return lines.withColumns({"__tag": tag, "__wrapped": wrapped}).select(
        *lines.columns, F.explode(F.array(F.when(F.coalesce(whole, F.lit(False)), first))).alias("__obj"))


def typed_rides(parsed: DataFrame) -> DataFrame:
    """Typed ride rows of the well-formed lines of ``with_parsed_lines``."""
    keep = ["file_path", "line_no", "landed_at"]
    # Each field is extracted once, in a projection of its own.
    fields = parsed.filter(F.col("__obj").isNotNull()).select(*keep, *[
        F.try_variant_get(F.col("__obj"), path, "variant").alias(name) for name, path, _ in RIDE_FIELDS])
    return fields.select(*keep, *[typed_value(F.col(name), dtype).alias(name) for name, _, dtype in RIDE_FIELDS])


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines of ``with_parsed_lines`` that are not a single JSON object, unchanged."""
    return parsed.filter(F.col("__obj").isNull()).select(*[f.name for f in PARTNER_LINE_SCHEMA.fields])


def read_partner_json(lines: DataFrame) -> DataFrame:
    """Typed partner rides from JSON lines (file_path, line_no, landed_at, body)."""
    return typed_rides(with_parsed_lines(lines))


def malformed_partner_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that are not exactly one JSON object."""
    return malformed_lines(with_parsed_lines(lines))


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as (file_path, line_no, landed_at, body) rows.

    Files under ``path`` (searched recursively) are read as text in
    splits, so a large file is read by many tasks.  Line numbers are counted
    per file without gathering a file: every split's line count and first
    row id are aggregated (one small row per split), a running sum over a
    file's splits gives each split's first line number, and a line's number
    is that plus its position within the split.  The scanned lines are
    checkpointed first, so both uses see the same splits and row ids.
    landed_at is the file's modification time.
    """
    work_dir(spark)
    text = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("row_id"),
    ).checkpoint()
    blocks = text.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("row_id").alias("first_row_id"))
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block_start", "first_row_id",
        F.coalesce(F.sum("block_lines").over(in_file), F.lit(0)).alias("lines_before"))
    numbered = text.join(offsets, ["file_path", "block_start"])
    line_no = F.col("lines_before") + (F.col("row_id") - F.col("first_row_id")) + 1
    return numbered.select("file_path", line_no.cast(T.IntegerType()).alias("line_no"), "landed_at", "body")


def discover_json_schema(parsed: DataFrame) -> DataFrame:
    """Field paths present in the well-formed objects, with their value kinds.

    (field_path, value_kinds, rows_present, rows_null): a path is a top-level
    key, or parent.key inside an object value, to any depth.

    Objects of the same shape (keys and types, to any depth) have the same
    paths and kinds, so the lines are first counted per shape, with one object as
    its example.  Only the examples are then unnested, one level per step, and
    only their object values are carried on to the next one.
    """
    work_dir(parsed.sparkSession)
    level = (parsed.filter(F.col("__obj").isNotNull()).groupBy(F.schema_of_variant("__obj").alias("shape"))
             .agg(F.first("__obj").alias("value"), F.count(F.lit(1)).alias("n"))
             .select(F.lit(None).cast("string").alias("prefix"), "value", "n").checkpoint())
    counts = []
    while not level.isEmpty():
        members = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
        fields = level.select("prefix", "n", F.explode(members).alias("key", "v")).select(
            F.when(F.col("prefix").isNull(), F.col("key"))
            .otherwise(F.concat_ws(".", "prefix", "key")).alias("field_path"),
            "n", "v", json_kind(F.col("v")).alias("kind"))
        counts.append(fields.groupBy("field_path", "kind").agg(F.sum("n").alias("n")))
        level = fields.filter(F.col("kind") == "object").select(
            F.col("field_path").alias("prefix"), F.col("v").alias("value"), "n").checkpoint()
    if not counts:
        return parsed.sparkSession.createDataFrame(
            [], "field_path string, value_kinds array<string>, rows_present long, rows_null long")
    return reduce(DataFrame.union, counts).groupBy("field_path").agg(
        F.array_sort(F.collect_set("kind")).alias("value_kinds"),
        F.sum("n").alias("rows_present"),
        F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).alias("rows_null"),
    )
