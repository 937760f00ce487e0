"""Geometry jobs over the entity snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.geometry import repair, subdivide, zones
from placelake.operators.editions import current_rows
from placelake.plans import dataset_load
from placelake.reports import geometry as reports
from placelake.runtime import ensure_parallelism
from placelake.schemas import COMPLEX_DATASETS, EDITION_KEY, FLOOD_ZONES
from placelake.sinks.target import Target
from placelake.sources.parquet import read_registers, read_table

_KEY = [*EDITION_KEY, "entity"]
_REPAIRED_COLUMNS = [*_KEY, "geometry", "polygons", "area", "perimeter"]


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_entity")


def _read_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read_entities(spark, data_dir).select(*_KEY, "geometry"))


def _split_entities_and_flood_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    current_df = current_rows(_read_entities(spark, data_dir))
    is_flood_zone = F.col("dataset") == FLOOD_ZONES
    return ensure_parallelism(current_df.filter(~is_flood_zone)), ensure_parallelism(
        current_df.filter(is_flood_zone)
    )


def ingest_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's geometry as hex-encoded WKB, or a status explaining why it is missing."""
    ingested_df = repair.ingest_geometry(_read_geometries(spark, data_dir))
    return ingested_df.select(
        *_KEY, "status", "geometry_type", "points", F.hex("wkb").alias("wkb_hex")
    )


def audit_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each parseable geometry is valid and simple, and the type it would have after repair."""
    audit_df = repair.audit_geometry(_read_geometries(spark, data_dir)).filter(
        F.col("geometry_type").isNotNull()
    )
    return audit_df.select(
        *_KEY, "geometry_type", "is_valid", "is_simple", "needs_repair", "repaired_type"
    )


def repair_multipolygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair self-intersecting, overlapping and nested polygons."""
    return repair.repaired_rows(
        _read_geometries(spark, data_dir), repair.MULTIPOLYGON
    ).select(_REPAIRED_COLUMNS)


def repair_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair polygons with spikes or shared edges."""
    return repair.repaired_rows(
        _read_geometries(spark, data_dir), repair.COLLECTION
    ).select(_REPAIRED_COLUMNS)


def geometry_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each geometry into single-part geometries."""
    parts_df = subdivide.geometry_parts(_read_geometries(spark, data_dir))
    return parts_df.select(
        *_KEY, "part_no", "geometry_type", "geometry", "rings", "points", "length"
    )


def subdivide_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subdivide each valid geometry into pieces of at most 256 vertices."""
    subdivided_df = subdivide.subdivide_geometries(_read_geometries(spark, data_dir))
    return subdivided_df.select(
        *_KEY, "pieces", "was_cut", "piece_count", "max_points", "area"
    )


def rebuild_subdivided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the subdivided geometry table from the complex datasets' current rows, and return it."""
    target = Target.scratch(spark)
    complex_df = _read_entities(spark, data_dir).filter(
        F.col("snapshot").isin(*COMPLEX_DATASETS)
    )
    dataset_load.rebuild_subdivided(
        repair.repair_geometry(ensure_parallelism(current_rows(complex_df))), target
    )
    return target.entity_subdivided.read()


def points_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entity's point to flood zones with a point-in-polygon join."""
    return zones.points_in_zones(*_split_entities_and_flood_zones(spark, data_dir))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each entity's area intersects each flood zone."""
    return zones.zone_overlaps(*_split_entities_and_flood_zones(spark, data_dir))


def geometry_quality_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geometry quality by publisher and dataset."""
    organisations = read_registers(spark, data_dir)["organisation"]
    return reports.geometry_quality_by_publisher(
        _read_entities(spark, data_dir), organisations
    )


def approx_geometry_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of geometry size for each dataset."""
    return reports.approx_geometry_sizes(_read_entities(spark, data_dir))
