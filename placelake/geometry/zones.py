"""Spatial joins against search zones: point-in-polygon tests and site overlap areas.

Both results are sums over edges with overlapping x ranges. Rings are therefore split into *strips*: short
runs of edges whose bounding box spans the run's x range and the whole ring's y range. Strips are matched with a
grid join and the sums are ordinary aggregations. No vertices are created, so no coordinates are rounded, and
the work per pair of rows is bounded regardless of shape size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelake.functions import planar, wkt
from placelake.geometry.box_join import box, join_boxes
from placelake.geometry.edges import DETERMINANT_ERROR
from placelake.geometry.repair import repair_geometry
from placelake.geometry.udfs import exact_orientations
from placelake.runtime import join_skewed, materialize, with_expensive_column

MIN_SHARE = 0.01
_STRIP_POINTS = 33
_KEY = ["dataset", "entity"]


class _Edge(NamedTuple):
    x0: Column
    y0: Column
    x1: Column
    y1: Column

    @property
    def left(self) -> Column:
        return F.least(self.x0, self.x1)

    @property
    def right(self) -> Column:
        return F.greatest(self.x0, self.x1)

    def rise_to(self, x: Column) -> Column:
        return (self.y1 - self.y0) * F.try_divide(x - self.x0, self.x1 - self.x0)


def _strips(
    entities: DataFrame, passthrough_cols: Sequence[Column | str], prefix: str
) -> DataFrame:
    """Split polygons that are valid after repair into strips with ``<prefix>_path`` and ``<prefix>_box`` columns.

    ``<prefix>_sign`` is 1 if the polygon's interior is to the left of the path, and -1 otherwise.
    ``<prefix>_strip`` is the unique strip ID.
    """
    polygons = repair_geometry(entities).filter(
        F.col("is_valid") & (wkt.dimension(F.col("geometry_type")) == 2)
    )
    ring = F.col("ring")
    path = F.col(f"{prefix}_path")
    rings = (
        polygons.select(*passthrough_cols, F.explode_outer("shape").alias("polygon"))
        .select("*", F.posexplode("polygon").alias("position", "ring"))
        .withColumn("heights", planar.axis_values(ring, 1))
    )
    sign = F.signum(planar.signed_area(ring)) * planar.ring_sign(F.col("position"))
    rings_with_bounds = rings.withColumns(
        {
            "low": F.array_min("heights"),
            "high": F.array_max("heights"),
            f"{prefix}_sign": sign,
        }
    )
    strips = (
        rings_with_bounds.withColumn(
            f"{prefix}_path", F.explode(planar.split_path(ring, _STRIP_POINTS))
        )
        .withColumn("xs", planar.axis_values(path, 0))
        .withColumn(
            f"{prefix}_box",
            box(F.array_min("xs"), F.col("low"), F.array_max("xs"), F.col("high")),
        )
        .withColumn(f"{prefix}_strip", F.monotonically_increasing_id())
    )
    return materialize(
        strips.drop("polygon", "position", "ring", "heights", "low", "high", "xs"),
        f"{prefix}-strips",
    )


def zone_strips(zones: DataFrame) -> DataFrame:
    return _strips(zones, [F.col("entity").alias("zone_entity")], "zone")


def _join_zone_strips(df: DataFrame, box_col: str, zones: DataFrame) -> DataFrame:
    """Join each row to the ``zone_strip`` IDs whose bounding boxes intersect its own, then drop the boxes.

    The grid join replicates rows to many cells, few of which match, so paths are excluded and joined back later.
    """
    return join_boxes(
        df, box_col, zones.select("zone_strip", "zone_box"), "zone_box"
    ).drop(box_col, "zone_box")


def _join_strip_pairs(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Join site strips to zone strips on bounding box intersection, keeping the columns of both."""
    id_pairs = _join_zone_strips(
        sites.select("site_strip", "site_box"), "site_box", zones
    )
    return join_skewed(join_skewed(id_pairs, sites, "site_strip"), zones, "zone_strip")


def _explode_edges(pairs: DataFrame, prefix: str) -> tuple[DataFrame, _Edge]:
    path = F.col(f"{prefix}_path")
    offset = F.col(f"{prefix}_offset")
    exploded = pairs.withColumn(
        f"{prefix}_offset", F.explode(planar.edge_start_offsets(path))
    )
    return exploded, _Edge(*(path[offset + i] for i in range(4)))


def parse_point_coordinates(entities: DataFrame) -> DataFrame:
    """Keep the rows whose ``point`` parses as a non-empty WKT point and add its ``x`` and ``y``."""
    xy = F.col("xy")
    parsed = with_expensive_column(entities, "xy", wkt.parse_point(F.col("point")))
    return (
        parsed.filter(xy.isNotNull()).withColumns({"x": xy[0], "y": xy[1]}).drop("xy")
    )


def _ray_crossing(edge: _Edge, x: Column, y: Column, side: Column) -> Column:
    """For an edge spanning ``x``, return 1 if a downward ray crosses it, 0 if not, and null if the point is on it."""
    on_edge = (side == 0) & y.between(
        F.least(edge.y0, edge.y1), F.greatest(edge.y0, edge.y1)
    )
    return F.when(
        ~on_edge, ((x < edge.right) & ((side > 0) == (edge.x0 < edge.x1))).cast("long")
    )


def points_in_zones(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each place to every ``zone_entity`` whose repaired shape covers its point, including the boundary.

    Orientation tests use floating point, falling back to exact arithmetic only for nearly collinear points.
    """
    x, y, ties = F.col("x"), F.col("y"), F.col("ties")
    points = materialize(
        parse_point_coordinates(places).select(*_KEY, x, y), "points"
    ).withColumn("point_box", box(x, y, x, y))
    strips = zone_strips(zones)
    edges, edge = _explode_edges(
        join_skewed(
            _join_zone_strips(points, "point_box", strips), strips, "zone_strip"
        ),
        "zone",
    )
    det_left = (edge.x0 - x) * (edge.y1 - y)
    det_right = (edge.y0 - y) * (edge.x1 - x)
    is_reliable = (
        F.abs(F.nanvl(det_left - det_right, F.lit(0.0)))
        > DETERMINANT_ERROR * (F.abs(det_left) + F.abs(det_right)) + 1e-300
    )
    crossing_counts = (
        edges.filter(x.between(edge.left, edge.right))
        .groupBy(*_KEY, "zone_entity")
        .agg(
            F.sum(
                F.when(
                    is_reliable, _ray_crossing(edge, x, y, det_left - det_right)
                ).otherwise(0)
            ).alias("crossings"),
            F.collect_list(F.when(~is_reliable, F.array(*edge, x, y))).alias("ties"),
        )
    )
    candidates = crossing_counts.filter(
        (F.col("crossings") % 2 == 1) | (F.size(ties) > 0)
    ).withColumn("sides", exact_orientations(ties))
    exact_crossings = F.zip_with(
        ties,
        "sides",
        lambda tie, side: _ray_crossing(
            _Edge(*(tie[i] for i in range(4))), tie[4], tie[5], side
        ),
    )
    crossings = F.aggregate(
        exact_crossings, F.col("crossings"), lambda acc, crossing: acc + crossing
    )
    return candidates.filter(F.coalesce(crossings % 2 == 1, F.lit(True))).select(
        *_KEY, "zone_entity"
    )


def zone_overlaps(
    sites: DataFrame, zones: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Match each site to every ``zone_entity`` that overlaps at least ``min_share`` of the site's area.

    On any vertical line, the intersection length of two shapes is -1/2 times the signed sum of the distances
    between their edges. Integrating each distance over x gives the intersection area without building the overlay.
    """
    pairs = _join_strip_pairs(
        _strips(sites, [*_KEY, "area"], "site"), zone_strips(zones)
    )
    pairs, zone = _explode_edges(pairs, "zone")
    pairs = pairs.filter(
        (zone.left < F.col("site_box.x_max")) & (zone.right > F.col("site_box.x_min"))
    )
    pairs, site = _explode_edges(pairs, "site")
    left = F.greatest(site.left, zone.left)
    right = F.least(site.right, zone.right)
    direction = (
        F.col("site_sign")
        * F.col("zone_sign")
        * F.signum(site.x1 - site.x0)
        * F.signum(zone.x1 - zone.x0)
    )

    def compute_vertical_gap(x: Column) -> Column:
        return (site.y0 - zone.y0) + (site.rise_to(x) - zone.rise_to(x))

    gaps = pairs.filter(left < right).withColumns(
        {
            "first": compute_vertical_gap(left),
            "last": compute_vertical_gap(right),
            "width": (right - left) * direction,
        }
    )
    left_gap = F.col("first")
    right_gap = F.col("last")
    abs_sum = F.abs(left_gap) + F.abs(right_gap)
    mean_gap = (
        F.when(
            left_gap * right_gap < 0,
            (left_gap * left_gap + right_gap * right_gap) / abs_sum,
        ).otherwise(abs_sum)
        / 2
    )
    return (
        gaps.groupBy(*_KEY, "area", "zone_entity")
        .agg((F.sum(F.col("width") * mean_gap) / -2).alias("overlap_area"))
        .withColumn("overlap_area", F.least("overlap_area", "area"))
        .withColumn("share", F.try_divide("overlap_area", "area"))
        .filter(F.col("share") >= min_share)
        .drop("area")
    )
