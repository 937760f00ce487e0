"""Ingest, audit and repair the WKT column ``geometry``. All steps keep the other columns and shuffle nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions import planar, wkt
from placelake.functions.text import has_text
from placelake.geometry.udfs import validate_shape, to_wkb
from placelake.runtime import limit_batch_bytes, with_expensive_column

MULTIPOLYGON = "MULTIPOLYGON"
COLLECTION = "GEOMETRYCOLLECTION"


def parse_geometry(df: DataFrame, validated: bool = False) -> DataFrame:
    """Add ``geometry_type`` and the coordinates as ``shape``; both are null if the WKT cannot be parsed.

    Set ``validated`` to skip the syntax check when every value is known to be null or parseable.
    Shapes vary widely in size, so the Arrow batches sent to Python workers are limited by byte size.
    """
    limit_batch_bytes(df.sparkSession)
    text = F.col("geometry")
    typed_df = with_expensive_column(
        df,
        "geometry_type",
        wkt.geometry_keyword(text) if validated else wkt.parse_geometry_type(text),
    )
    return typed_df.withColumn("shape", wkt.parse_shape(text, F.col("geometry_type")))


def ingest_geometry(df: DataFrame) -> DataFrame:
    """Add ``status`` (missing, readable or unreadable) and, if readable, ``geometry_type``, ``points`` and ``wkb``."""
    is_readable = F.col("geometry_type").isNotNull()
    columns = {
        "status": F.when(is_readable, "readable")
        .when(has_text("geometry"), "unreadable")
        .otherwise("missing"),
        "points": F.when(is_readable, wkt.count_points(F.col("geometry"))),
        "wkb": to_wkb(F.col("shape"), F.col("geometry_type")),
    }
    return parse_geometry(df).withColumns(columns).drop("shape")


def audit_geometry(df: DataFrame, validated: bool = False) -> DataFrame:
    """Run :func:`parse_geometry` and add ``is_valid``, ``is_simple``, ``needs_repair`` and ``repaired_type``.

    ``area`` measures the region enclosed under the even-odd rule. For an invalid polygon, ``region`` holds
    that region as valid ``polygons`` and their ``text``. The repaired type is COLLAPSED if no area remains,
    GEOMETRYCOLLECTION if collapsed edges such as spikes remain, and otherwise POLYGON or MULTIPOLYGON.
    All added columns are null if the WKT cannot be parsed.
    """
    geometry_type = F.col("geometry_type")
    validation = F.col("found")
    dimension = wkt.dimension(geometry_type)
    validation_df = with_expensive_column(
        parse_geometry(df, validated),
        "found",
        F.when(geometry_type.isNotNull(), validate_shape(F.col("shape"), dimension)),
    )
    repaired_type = (
        F.when(validation["is_valid"] | (dimension < 2), geometry_type)
        .when(F.size(validation["region"].polygons) == 0, "COLLAPSED")
        .when(validation["has_strays"], COLLECTION)
        .when(F.size(validation["region"].polygons) > 1, MULTIPOLYGON)
        .otherwise(geometry_type)
    )
    columns = {
        "is_valid": validation["is_valid"],
        "is_simple": validation["is_simple"],
        "needs_repair": ~(validation["is_valid"] & validation["is_simple"]),
        "repaired_type": repaired_type,
        "region": F.when(~validation["is_valid"], validation["region"]),
        "area": validation["area"],
    }
    return validation_df.withColumns(columns).drop("found")


def repair_geometry(df: DataFrame, validated: bool = False) -> DataFrame:
    """Replace each repairable polygon with its even-odd region, as a valid multipolygon.

    ``repair`` holds the repair type: MULTIPOLYGON for self-intersecting, overlapping and nested rings,
    or GEOMETRYCOLLECTION, which also drops collapsed edges. A shape that would collapse or remain a
    single polygon is left unchanged. ``geometry_type``, ``shape``, ``is_valid`` and ``area`` describe the
    output, with a null area for invalid shapes; ``needs_repair`` describes the input. ``is_snapped``
    flags the rare repairs that moved nearly coincident vertices by more than rounding error.
    """
    repair_type = F.when(
        ~F.col("is_valid") & F.col("repaired_type").isin(MULTIPOLYGON, COLLECTION),
        F.col("repaired_type"),
    )
    is_repaired = F.col("repair").isNotNull()
    columns = {
        "geometry": F.when(
            is_repaired, F.concat(F.lit("MULTIPOLYGON "), "region.text")
        ).otherwise(F.col("geometry")),
        "geometry_type": F.when(is_repaired, MULTIPOLYGON).otherwise(
            F.col("geometry_type")
        ),
        "shape": F.when(is_repaired, F.col("region.polygons")).otherwise(
            F.col("shape")
        ),
        "is_valid": F.col("is_valid") | is_repaired,
        "is_snapped": is_repaired & F.col("region.is_snapped"),
        "area": F.when(F.col("is_valid") | is_repaired, F.col("area")),
    }
    audited_df = audit_geometry(df, validated).withColumn("repair", repair_type)
    return audited_df.withColumns(columns).drop("is_simple", "repaired_type", "region")


def repaired_rows(df: DataFrame, repair_type: str) -> DataFrame:
    """Return the rows changed by ``repair_type``, with the resulting ``polygons``, ``area`` and ``perimeter``."""
    metrics = {
        "polygons": F.size("shape").cast("long"),
        "perimeter": planar.total(F.col("shape"), planar.part_length),
    }
    return (
        repair_geometry(df).filter(F.col("repair") == repair_type).withColumns(metrics)
    )
