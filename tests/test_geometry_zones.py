import json
import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from placelake.geometry.box_join import CELL_KEY, box, join_boxes, place_in_cells
from placelake.geometry.repair import repair_geometry
from placelake.geometry.zones import points_in_zones, zone_overlaps, zone_strips
from placelake.operators.editions import current_rows
from placelake.queries import geometry as queries
from placelake.sources.parquet import read_table
from tests import exact_geometry as exact
from tests.shapes import (
    star_shaped_ring,
    geometry_frame,
    grid_polygon,
    jts_reader,
    square_with_holes,
    staircase,
)
from tests.support import SQUARE, input_frame, collect_sorted_rows


def usable_shapes(df):
    """Return the repaired WKT of each geometry with a positive area, keyed by (dataset, entity)."""
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            repair_geometry(df).filter("area > 0"), "dataset", "entity", "geometry"
        )
    }


@pytest.mark.parametrize("pairs_per_key", [1_000_000, 20])
def test_box_join_returns_each_intersecting_pair_once_for_any_box_size(
    spark, pairs_per_key
):
    rng = random.Random(1)

    def generate_boxes():
        sizes = [0.0, 0.0, 1e-9, 0.125, 1.0, 2.0, 16.0, 1e6]
        corners = [
            (rng.randint(-40, 40) / 8, rng.randint(-40, 40) / 8) for _ in range(300)
        ]
        boxes = [
            (x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners
        ]
        return [*boxes, (-1e308, -1e308, 1e308, 1e308), (1e300, 0.0, 1e300, 1e-300)]

    def create_box_df(boxes, id_column):
        df = spark.createDataFrame(
            [(i, *bounds) for i, bounds in enumerate(boxes)], [id_column, *"abcd"]
        )
        return df.select(id_column, box(*map(F.col, "abcd")).alias(f"{id_column}_box"))

    left, right = generate_boxes(), generate_boxes()
    expected = [
        (i, j)
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    pairs_df = join_boxes(
        create_box_df(left, "i"),
        "i_box",
        create_box_df(right, "j"),
        "j_box",
        pairs_per_key,
    )
    assert collect_sorted_rows(pairs_df, "i", "j") == expected


def test_large_zone_join_has_low_key_skew_and_few_false_positives(spark):
    angles = [2 * math.pi * step / 30_000 for step in (*range(30_000), 0)]
    circle = ",".join(
        f"{3 + math.cos(angle)} {53 + math.sin(angle)}" for angle in angles
    )
    x, y = F.col("x"), F.col("y")
    points_df = (
        spark.range(100_000)
        .selectExpr("2 + 2 * rand(1) AS x", "52 + 2 * rand(2) AS y")
        .select(box(x, y, x, y).alias("at"))
    )
    join_args = (
        points_df,
        "at",
        zone_strips(geometry_frame(spark, [f"POLYGON(({circle}))"])),
        "zone_box",
    )
    left_counts_df, right_counts_df = (
        df.groupBy(CELL_KEY).count() for df in place_in_cells(*join_args)
    )
    candidate_counts = [
        row[-2] * row[-1]
        for row in left_counts_df.join(right_counts_df, CELL_KEY).collect()
    ]
    assert sum(candidate_counts) < 3 * join_boxes(*join_args).count() and max(
        candidate_counts
    ) < 0.01 * sum(candidate_counts)


def test_coordinate_arrays_are_not_replicated_across_grid_cells(spark, monkeypatch):
    replicated_dtypes = []

    def place_in_cells_spy(left, left_box, right, right_box):
        replicated_dtypes.extend(dtype for _, dtype in left.dtypes + right.dtypes)
        return place_in_cells(left, left_box, right, right_box)

    monkeypatch.setattr(
        "placelake.geometry.box_join.place_in_cells", place_in_cells_spy
    )
    geometry_df = input_frame(
        spark,
        "snapshot_entity",
        [{"entity": 1, "geometry": SQUARE, "point": "POINT(1 1)"}],
    )
    assert collect_sorted_rows(
        zone_overlaps(geometry_df, geometry_df), "entity", "zone_entity", "overlap_area"
    ) == [(1, 1, 16.0)]
    assert collect_sorted_rows(
        points_in_zones(geometry_df, geometry_df), "entity", "zone_entity"
    ) == [(1, 1)]
    assert replicated_dtypes and "array<double>" not in replicated_dtypes


def test_points_in_zones_includes_boundaries_and_excludes_holes(spark):
    rng = random.Random(2)
    zone_wkts = [grid_polygon(rng) for _ in range(25)] + [
        exact.polygon_wkt([staircase(60)]),
        exact.polygon_wkt(square_with_holes(3)),
    ]
    zones_df = geometry_frame(
        spark,
        [
            *zone_wkts,
            "POLYGON((0.1 0.1,0.7 0.4,0.1 0.9,0.1 0.1))",
            "LINESTRING(0 0,9 9)",
            None,
        ],
    )
    points = [
        *product([i / 2 for i in range(-1, 14)], repeat=2),
        (0.3, 0.2),
        (0.5, 0.3),
        (0.4, 0.25),
        (0.4, 0.65),
    ]
    point_wkts = [f"POINT({x} {y})" for x, y in points] + [
        "POINT EMPTY",
        "1, 1",
        "MULTIPOINT(1 1)",
        None,
    ]
    points_df = input_frame(
        spark,
        "snapshot_entity",
        [{"entity": i, "point": wkt} for i, wkt in enumerate(point_wkts)],
    )
    rings = {
        zone_id: exact.parse_rings(wkt)
        for (_, zone_id), wkt in usable_shapes(zones_df).items()
    }
    expected = [
        (i, zone_id)
        for i, point in enumerate(points)
        for zone_id in rings
        if exact.covers(rings[zone_id], point)
    ]
    assert (
        collect_sorted_rows(
            points_in_zones(points_df, zones_df), "entity", "zone_entity"
        )
        == expected
    )


def test_overlaps_match_exact_arithmetic(spark):
    rng = random.Random(3)
    sites_df, zones_df = (
        geometry_frame(
            spark,
            [grid_polygon(rng) for _ in range(14)]
            + [exact.polygon_wkt([star_shaped_ring(rng, 70, 3, 3, radius)])],
        )
        for radius in (2, 2.2)
    )

    def collect_rings_and_areas(df) -> list[tuple]:
        rings = {
            entity_id: exact.parse_rings(wkt)
            for (_, entity_id), wkt in usable_shapes(df).items()
        }
        return [
            (entity_id, rings[entity_id], exact.even_odd_area(rings[entity_id]))
            for entity_id in rings
        ]

    expected = {}
    for (site_id, site_rings, site_area), (zone_id, zone_rings, zone_area) in product(
        collect_rings_and_areas(sites_df), collect_rings_and_areas(zones_df)
    ):
        overlap_area = (
            site_area + zone_area - exact.even_odd_area(site_rings + zone_rings)
        ) / 2
        if overlap_area >= 0.01 * site_area:
            expected[site_id, zone_id] = pytest.approx(
                (overlap_area, overlap_area / site_area)
            )
    actual = zone_overlaps(sites_df, zones_df).collect()
    assert {
        (row.entity, row.zone_entity): (row.overlap_area, row.share) for row in actual
    } == expected


def test_sample_spatial_joins_match_jts(spark, sample_dir):
    read_wkt = jts_reader(spark)
    current_df = current_rows(read_table(spark, sample_dir, "snapshot_entity"))
    geoms = {key: read_wkt(wkt) for key, wkt in usable_shapes(current_df).items()}
    zones = {
        entity_id: geoms.pop((dataset, entity_id))
        for dataset, entity_id in list(geoms)
        if dataset == "flood-risk-zone"
    }
    spatial_index = spark._jvm.org.locationtech.jts.index.strtree.STRtree()
    for entity_id, zone in zones.items():
        spatial_index.insert(zone.getEnvelopeInternal(), entity_id)

    def find_candidate_zones(geom) -> list[int]:
        return json.loads(spatial_index.query(geom.getEnvelopeInternal()).toString())

    points_df = current_df.filter(
        "dataset <> 'flood-risk-zone' AND point LIKE 'POINT%(%'"
    )
    points = {
        (row.dataset, row.entity): read_wkt(row.point) for row in points_df.collect()
    }
    point_candidates = [
        (key, zone) for key in points for zone in find_candidate_zones(points[key])
    ]
    expected_matches = sorted(
        (*key, zone)
        for key, zone in point_candidates
        if zones[zone].covers(points[key])
    )
    assert (
        expected_matches
        and collect_sorted_rows(queries.points_in_zones(spark, sample_dir))
        == expected_matches
    )

    site_candidates = [
        (key, zone) for key in geoms for zone in find_candidate_zones(geoms[key])
    ]
    expected_shares = {
        (*key, zone): geoms[key].intersection(zones[zone]).getArea()
        / geoms[key].getArea()
        for key, zone in site_candidates
    }
    actual_shares = {
        row[:3]: row.share for row in queries.zone_overlaps(spark, sample_dir).collect()
    }
    assert actual_shares and actual_shares == pytest.approx(
        {key: share for key, share in expected_shares.items() if share >= 0.01},
        rel=1e-8,
    )
