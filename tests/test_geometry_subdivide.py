import random
from collections import defaultdict

import pytest

from placelake.geometry.repair import repair_geometry
from placelake.operators.editions import current_rows
from placelake.queries import geometry as queries
from placelake.sources.parquet import read_table
from tests.exact_geometry import polygon_wkt
from tests.shapes import (
    jts_reader,
)
from tests.support import collect_sorted_rows


def assert_valid_subdivision(spark, row, max_points):
    """Assert that the pieces are valid polygons within `max_points` that cover the geometry and sum to its area."""
    read_wkt = jts_reader(spark)
    geom = read_wkt(row.geometry)
    pieces = [read_wkt(wkt) for wkt in row.pieces]
    assert all(
        piece.isValid() and piece.getGeometryType() == "Polygon" for piece in pieces
    ), row.geometry
    assert row.max_points == max(piece.getNumPoints() for piece in pieces) <= max_points
    assert row.piece_count == len(pieces)
    assert [row.area, sum(piece.getArea() for piece in pieces)] == pytest.approx(
        [geom.getArea()] * 2, rel=1e-8, abs=0
    )
    overlay = spark._jvm.org.locationtech.jts.operation.overlayng
    union = overlay.OverlayNGRobust.union(
        read_wkt(f"GEOMETRYCOLLECTION({','.join(row.pieces)})")
    )
    assert (
        overlay.OverlayNGRobust.overlay(
            geom, union, overlay.OverlayNG.SYMDIFFERENCE
        ).getArea()
        < 1e-8 * row.area
    )


def test_sample_part_and_subdivision_totals_match_source_geometries(spark, sample_dir):
    read_wkt = jts_reader(spark)
    join_keys = ["snapshot", "edition", "entity"]
    source_df = read_table(spark, sample_dir, "snapshot_entity").select(
        *join_keys, "geometry"
    )
    totals_df = (
        queries.geometry_parts(spark, sample_dir)
        .groupBy(join_keys)
        .sum("points", "length")
        .toDF(*join_keys, "points", "length")
    )
    rows = (
        queries.subdivide_geometries(spark, sample_dir)
        .join(source_df, join_keys)
        .join(totals_df, join_keys)
        .collect()
    )
    assert any(row.was_cut for row in rows)
    for row in rows:
        geom = read_wkt(row.geometry)
        expected = (geom.getNumPoints(), geom.getLength(), geom.getArea())
        assert (row.points, row.length, row.area) == pytest.approx(
            expected, rel=1e-9, abs=0
        )
        if row.was_cut and row.area:
            assert_valid_subdivision(spark, row, 256)


def test_subdivided_table_covers_every_valid_flood_zone(spark, sample_dir):
    read_wkt = jts_reader(spark)
    area_by_entity = defaultdict(float)
    for row in queries.rebuild_subdivided(spark, sample_dir).collect():
        piece = read_wkt(row.geometry_subdivided)
        assert (
            piece.isValid()
            and piece.getNumGeometries() == 1
            and piece.getGeometryType().startswith("Multi")
        )
        assert row.points == piece.getNumPoints() <= 256
        area_by_entity[row.entity] += row.area
    zones_df = current_rows(read_table(spark, sample_dir, "snapshot_entity")).filter(
        "dataset = 'flood-risk-zone'"
    )
    assert area_by_entity == pytest.approx(
        dict(
            collect_sorted_rows(
                repair_geometry(zones_df).filter("area > 0"), "entity", "area"
            )
        ),
        rel=1e-9,
    )
