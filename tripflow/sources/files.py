"""File sources and sinks of the raw lake and of report exports.

Readers take a declared schema where one is known; schema discovery is a
separate, explicit step for exploring new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """CSV files with a header line; empty fields read as null.

    Quotes inside quoted values are doubled, as in standard CSV.  With a
    schema the data is read once.  Without one, types are inferred,
    which costs an extra pass over the files and is meant for exploration.
    """
    reader = spark.read.option("header", True).option("escape", '"').options(**options)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def discover_schema(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Column types found by a distributed pass over the files.

    One row per column: position (1-based), column_name, data_type.  For CSV see
    ``text_column_types``; other formats know their types or infer them.
    """
    if fmt == "csv":
        return text_column_types(spark.read.option("header", True).option("escape", '"').csv(path))
    schema = spark.read.format(fmt).load(path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# Types that a column of text can have, in the order they are tried, and the form of their values.
TEXT_FORMS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|Infinity)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$",
}


def first_fitting_type(text: Column) -> Column:
    """Position in ``TEXT_FORMS`` of the first type that fits a text, their number if none does, null for an empty text."""
    def fits(name: str) -> Column:
        # A cast that fails is slow, so 64-bit numbers are not cast to 32 bits but compared.
        value = text.try_cast("bigint").between(-2**31, 2**31 - 1) if name == "int" else text.try_cast(name).isNotNull()
        return text.rlike(TEXT_FORMS[name]) & value

    return F.when(text != "", F.coalesce(*[F.when(fits(name), i) for i, name in enumerate(TEXT_FORMS)], F.lit(len(TEXT_FORMS))))


def text_column_types(rows: DataFrame) -> DataFrame:
    """(position, column_name, data_type) of text columns, from their values alone.

    A type fits a column if it fits every non-empty value: int (32 bits), bigint,
    double (any number, NaN and infinities included) or timestamp (ISO date and
    time), tried in this order.  Else, or without any value, the column is a
    string.  Each value is only tried until a type fits: wider numbers fit it
    too, other types don't.  So the first and the last of these types decide, and
    tasks need no order and one odd value anywhere counts.
    """
    schema = "position int, column_name string, data_type string"
    if not rows.columns:
        return rows.sparkSession.createDataFrame([], schema)
    names = rows.columns
    # Positions as names: headers may repeat or hold any character.
    rows = rows.toDF(*[f"c{i}" for i in range(len(names))])
    # A row without values gives every column a group, also when there are no rows.
    rows = rows.union(rows.sparkSession.range(0, 1, 1, 1).select(*[F.lit(None).cast("string") for _ in names]))
    types = (rows.select(F.posexplode(F.array(*rows.columns)).alias("i", "text"))
             .select("i", first_fitting_type(F.col("text")).alias("type"))
             .groupBy("i").agg(F.min("type").alias("first"), F.max("type").alias("last")))
    time = list(TEXT_FORMS).index("timestamp")
    mixed = (F.col("last") == time) & (F.col("first") < time)
    data_type = F.when(~mixed, F.get(F.array(*map(F.lit, TEXT_FORMS)), F.col("last")))
    return types.coalesce(1).orderBy("i").select(
        (F.col("i") + 1).alias("position"), F.get(F.array(*map(F.lit, names)), F.col("i")).alias("column_name"),
        F.coalesce(data_type, F.lit("string")).alias("data_type"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line.  Overwrite replaces a previous run's files.

    Text is written as is: the writer's default trimming of leading and
    trailing white space is turned off, so padded values survive; quotes
    inside values are doubled, as in standard CSV; timestamps keep their
    microseconds.  CSV cannot tell an empty text from a missing one: both
    read back as null.
    """
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row; null fields are left out of the object."""
    df.write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines files of the raw lake."""
    reader = spark.read
    return (reader.schema(schema) if schema is not None else reader).json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str,
             schema: T.StructType | None = None) -> DataFrame:
    """XML files of the raw lake, one row per ``row_tag`` element."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    return (reader.schema(schema) if schema is not None else reader).load(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows",
              mode: str = "overwrite") -> None:
    """XML files with one ``row_tag`` element per row inside a ``root_tag`` element.

    Element names cannot hold spaces, so name columns accordingly first.
    """
    df.write.mode(mode).format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


def read_raw_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Any files of the lake, one row per file with path, modified_at, length, content.

    Contents stay undecoded bytes, so spreadsheets and other formats Spark
    cannot parse are still taken in.  Spark's file scan skips files of
    length zero, so those are added from a listing of file metadata.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", True).load(path)
    files = df.select(
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )
    empty = _empty_files(spark, path, glob)
    if not empty:
        return files
    listed = spark.createDataFrame(empty, "path string, modified_ms long").select(
        "path", F.timestamp_millis("modified_ms").alias("modified_at"),
        F.lit(0).cast("long").alias("length"), F.lit(b"").cast("binary").alias("content"))
    return files.unionByName(listed)


def _empty_files(spark: SparkSession, path: str, glob: str | None) -> list[tuple[str, int]]:
    """(path, modification millis) of the zero-length files under a folder.

    Like Spark's own listing, files inside hidden or underscore folders
    (``_temporary``, ``.staging``), hidden files and uploads still in
    progress are skipped; ``glob`` is a Hadoop glob on the file name.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name_filter = jvm.org.apache.hadoop.fs.GlobFilter(glob) if glob else None
    found = []
    # The path may itself be a glob, as Spark's readers allow.
    for root_status in fs.globStatus(pattern) or []:
        root = root_status.getPath()
        root_uri = root.toString().rstrip("/")
        it = fs.listFiles(root, True)
        while it.hasNext():
            status = it.next()
            file_path = status.getPath()
            relative = file_path.toString()[len(root_uri):].strip("/").split("/")
            hidden = (any(part.startswith((".", "_")) for part in relative if part)
                      or file_path.getName().endswith("._COPYING_"))
            if status.getLen() == 0 and not hidden and (name_filter is None or name_filter.accept(file_path)):
                found.append((file_path.toString(), status.getModificationTime()))
    return found
