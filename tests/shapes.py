"""Random and deterministic test geometries, with Spark's bundled JTS library as a reference implementation."""

import math
import random
import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from tests.exact_geometry import Ring, path_wkt, polygon_wkt, parse_polygons
from tests.support import input_frame


def jts_reader(spark) -> Callable:
    return spark._jvm.org.locationtech.jts.io.WKTReader().read


def drop_consecutive_duplicate_points(wkt: str) -> str:
    """Drop consecutive duplicate points, which placelake counts once but JTS treats as a self-intersection."""
    if "POINT" in wkt.upper():
        return wkt

    def deduplicate_path(match: re.Match) -> str:
        points = [point for point, _ in groupby(map(str.strip, match[0].split(",")))]
        return ",".join(points + points[-1:] * (4 - len(points)))

    return re.sub(r"[-0-9][^()]*", deduplicate_path, wkt)


def geometry_frame(spark, wkts: list[str | None]) -> DataFrame:
    """Create a DataFrame with one row per WKT string, using its list index as ``entity``."""
    rows = [
        {"dataset": "d", "entity": entity_id, "geometry": wkt}
        for entity_id, wkt in enumerate(wkts)
    ]
    return input_frame(spark, "snapshot_entity", rows).select(
        "dataset", "entity", "geometry"
    )


def grid_polygon(rng: random.Random, step: float = 1, origin: float = 0) -> str:
    """Generate polygon WKT on a small grid, so rings often touch, overlap or cross at vertices."""
    size = rng.choice([3, 4, 6, 9])

    def random_point() -> tuple:
        return tuple(round(origin + step * rng.randint(0, size), 6) for _ in "xy")

    def random_ring() -> Ring:
        (x0, y0), (x1, y1) = rng.choice(
            [
                (random_point(), random_point()),
                ((origin,) * 2, (round(origin + step * size, 6),) * 2),
            ]
        )
        rectangle = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
        return (
            rectangle
            if rng.random() < 0.4
            else [random_point() for _ in range(rng.choice([3, 3, 3, 4, 5, 8]))]
        )

    return polygon_wkt(
        *(
            [random_ring() for _ in range(rng.choice([1, 1, 2, 2, 3]))]
            for _ in range(rng.choice([1, 1, 2, 3]))
        )
    )


def nearly_degenerate_polygon(rng: random.Random) -> str:
    """Generate polygon WKT whose otherwise coincident edges diverge slightly or cross due to rounding error."""
    if rng.random() < 0.2:
        steps = rng.sample(range(999), rng.choice([4, 8, 30]))
        return polygon_wkt(
            [
                [
                    (round(1 + k * 0.000013, 6), round(50 + k * 0.000029, 6))
                    for k in steps
                ]
                + [(2, 50)]
            ]
        )
    rotated_polygons = [
        [
            [(0.6 * x - 0.8 * y, 0.8 * x + 0.6 * y - 2) for x, y in ring[:-1]]
            for ring in polygon
        ]
        for polygon in parse_polygons(grid_polygon(rng))
    ]
    return polygon_wkt(*rotated_polygons)


def grid_lines(rng: random.Random) -> str:
    lines = [
        path_wkt(
            [
                (rng.randint(0, 2), rng.randint(0, 2))
                for _ in range(rng.choice([2, 2, 3, 4, 5]))
            ]
        )
        for _ in range(rng.randint(1, 3))
    ]
    if len(lines) > 1:
        return f"MULTILINESTRING({','.join(lines)})"
    return rng.choice(["LINESTRING", "MULTIPOINT"]) + lines[0]


def star_shaped_ring(
    rng: random.Random,
    n_points: int,
    x: float = 0,
    y: float = 0,
    radius: float = 1,
    spikiness: float = 0.3,
) -> Ring:
    """Generate a ring that is star-shaped and therefore has no self-intersections."""
    polar_coords = [
        (radius * (1 - spikiness * rng.random()), 2 * math.pi * i / n_points)
        for i in range(n_points)
    ]
    return [
        (x + distance * math.cos(angle), y + distance * math.sin(angle))
        for distance, angle in polar_coords
    ]


def staircase(n_steps: int) -> Ring:
    return (
        [(n_steps, 0)]
        + [vertex for i in range(n_steps, 0, -1) for vertex in ((i, i), (i - 1, i))]
        + [(0, 0)]
    )


def slanted_comb(n_teeth: int) -> Ring:
    outline = [
        vertex
        for i in range(n_teeth)
        for vertex in ((2 * i, 1), (2 * i, 9e5), (2 * i + 1, 9e5), (2 * i + 1, 1))
    ]
    return [(x + y, y) for x, y in [*outline, (2 * n_teeth, 0), (0, 0)]]


def square_with_holes(holes_per_side: int) -> list[Ring]:
    """Build a square with rows of diamond holes. In each row, adjacent holes touch and the first touches the shell."""
    side = 3 * holes_per_side
    centres = [
        (2 * i + 1, 3 * j + 1.5)
        for i in range(holes_per_side)
        for j in range(holes_per_side)
    ]
    holes = [[(x - 1, y), (x, y - 1), (x + 1, y), (x, y + 1)] for x, y in centres]
    return [[(0, 0), (side, 0), (side, side), (0, side)], *holes]
