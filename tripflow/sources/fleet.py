"""Vehicle registry exports (XML) and the fleet's current state.

Each export file holds one ``<fleet>`` element with a ``<vehicle>`` row
element per taxi.  The XML is parsed in the JVM with a declared schema in
which ``vehicle`` is the row element; entities are decoded and surrounding
white space removed by the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.expressions import null_safe_differs
from tripflow.operators.versions import pick_per_key
from tripflow.schemas import VEHICLE_COLUMNS, VEHICLE_XML_SCHEMA
from tripflow.session import work_dir

FLEET_XML_SCHEMA = T.StructType([T.StructField("vehicle", T.ArrayType(VEHICLE_XML_SCHEMA))])


def _text(c: str) -> F.Column:
    """Element text with empty values as null."""
    return F.nullif(F.trim(F.col(c)), F.lit(""))


def vehicles_from_xml(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per vehicle element, with the other columns of its file.

    Element texts taxi_id, company, plate and fuel, model_year as int,
    accessible as boolean (true for 'true'), and the status attribute; a
    missing or empty element gives null.
    """
    keep = [c for c in files.columns if c != body]
    parsed = files.select(*keep, F.explode(F.from_xml(F.col(body), FLEET_XML_SCHEMA).vehicle).alias("v"))
    v = parsed.select(*keep, "v.*")
    accessible = _text("accessible")
    return v.select(
        *keep,
        _text("taxi_id").alias("taxi_id"),
        _text("company").alias("company"),
        _text("plate").alias("plate"),
        _text("model_year").try_cast("int").alias("model_year"),
        _text("fuel").alias("fuel"),
        F.when(accessible.isNotNull(), accessible == "true").alias("accessible"),
        _text("_status").alias("status"),
    )


def current_fleet_registry(vehicles: DataFrame) -> DataFrame:
    """Each taxi's record from the latest export that lists it."""
    rows = vehicles.filter(F.col("taxi_id").isNotNull()).select(*VEHICLE_COLUMNS, "exported_at")
    return pick_per_key(rows, ["taxi_id"], ["exported_at"])


def fleet_snapshot_diff(vehicles: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between consecutive full exports.

    (exported_at, taxi_id, change): each export after the first is compared
    with the export just before it.  Exports are what the vehicles' exported_at
    tell apart; a file without vehicles isn't one.

    The vehicles are parsed once and numbered by export.  Each taxi's own records
    are then compared in order: a gap in the numbers means that the taxi was
    missing in between.
    """
    work_dir(vehicles.sparkSession)
    rows = vehicles.filter(F.col("taxi_id").isNotNull()).select(*VEHICLE_COLUMNS, "exported_at").checkpoint()
    # One row per export.
    exports = rows.select("exported_at").distinct().select(
        "exported_at", F.row_number().over(Window.orderBy("exported_at")).alias("number"),
        F.lead("exported_at").over(Window.orderBy("exported_at")).alias("next_at"))
    attributes = F.struct(*[c for c in VEHICLE_COLUMNS if c != "taxi_id"])
    of_taxi = Window.partitionBy("taxi_id").orderBy("number")
    compared = rows.join(exports, "exported_at").select(
        "taxi_id", "exported_at", "number", "next_at", attributes.alias("now"),
        F.lag("number").over(of_taxi).alias("number_before"), F.lag(attributes).over(of_taxi).alias("before"),
        F.lead("number").over(of_taxi).alias("number_after"))
    seen_before = F.coalesce(F.col("number_before") == F.col("number") - 1, F.lit(False))
    seen_after = F.coalesce(F.col("number_after") == F.col("number") + 1, F.lit(False))
    change = (F.when((F.col("number") > 1) & ~seen_before, F.lit("insert"))
              .when(seen_before & null_safe_differs(F.col("now"), F.col("before")), F.lit("update")))
    gone = F.when(F.col("next_at").isNotNull() & ~seen_after, F.lit("delete"))
    return compared.select("taxi_id", F.explode(F.array(
        F.struct("exported_at", change.alias("change")), F.struct(F.col("next_at").alias("exported_at"), gone.alias("change")),
    )).alias("c")).filter(F.col("c.change").isNotNull()).select("c.exported_at", "taxi_id", "c.change")
