"""Reports on the size and quality of each dataset's current geometries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions.text import has_text
from placelake.geometry.repair import ingest_geometry, repair_geometry
from placelake.geometry.subdivide import MAX_POINTS
from placelake.operators.editions import current_rows
from placelake.runtime import ensure_parallelism

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERCENTILE_ACCURACY = 10_000


def geometry_quality_by_publisher(
    entities: DataFrame, organisations: DataFrame
) -> DataFrame:
    """Count missing, unreadable, sound, repairable and unrepairable geometries per dataset and publisher."""
    quality = (
        F.when(~has_text("geometry"), "missing")
        .when(F.col("geometry_type").isNull(), "unreadable")
        .when(~F.col("needs_repair"), "sound")
        .when(F.col("repair").isNotNull(), "repairable")
        .otherwise("unrepairable")
    )
    grades = ["missing", "unreadable", "sound", "repairable", "unrepairable"]
    counts = (
        repair_geometry(ensure_parallelism(current_rows(entities)))
        .withColumn("grade", quality)
        .fillna({"organisation_entity": ""})
        .groupBy("dataset", "organisation_entity")
        .agg(
            F.count("*").alias("entities"),
            *(F.count_if(F.col("grade") == grade).alias(grade) for grade in grades),
        )
    )
    organisation_codes = (
        organisations.filter(has_text("entity"))
        .groupBy(F.col("entity").alias("organisation_entity"))
        .agg(F.min("organisation").alias("organisation"))
    )
    enriched = counts.join(organisation_codes, "organisation_entity", "left")
    return enriched.select(
        "dataset", "organisation_entity", "organisation", "entities", *grades
    )


def approx_geometry_sizes(
    entities: DataFrame, point_limit: int = MAX_POINTS
) -> DataFrame:
    """Summarise points per geometry to decide which datasets to subdivide. Only the percentiles are approximate."""
    geometries = ingest_geometry(current_rows(entities)).filter(
        F.col("geometry_type").isNotNull()
    )
    percentiles = F.percentile_approx(
        "points", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return geometries.groupBy("dataset").agg(
        F.count("*").alias("shapes"),
        F.count_if(F.col("points") > point_limit).alias("over_limit"),
        F.max("points").alias("max_points"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )
