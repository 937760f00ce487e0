"""Slow, exact reference implementations of ring geometry, using rational arithmetic and independent algorithms."""

import ast
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

Point = tuple[float, float]
Ring = list[Point]


def parse_polygons(wkt: str) -> list[list[Ring]]:
    nested = wkt[wkt.index("(") :].replace("(", "[").replace(")", "]")
    parsed = ast.literal_eval(
        re.sub(r"([^\s,\[\]]+)\s+([^\s,\[\]]+)", r"(\1,\2)", nested).strip()
    )
    return parsed if "MULTI" in wkt.upper() else [parsed]


def parse_rings(wkt: str) -> list[Ring]:
    return [ring for polygon in parse_polygons(wkt) for ring in polygon]


def path_wkt(points: list[Point]) -> str:
    return "(" + ",".join(f"{x!r} {y!r}" for x, y in points) + ")"


def polygon_wkt(*polygons: list[Ring]) -> str:
    parts = [
        "(" + ",".join(path_wkt([*ring, ring[0]]) for ring in rings) + ")"
        for rings in polygons
    ]
    return (
        f"POLYGON{parts[0]}" if len(parts) == 1 else f"MULTIPOLYGON({','.join(parts)})"
    )


def _edges(rings: list[Ring]) -> list[tuple]:
    rational_rings = [[(Fraction(x), Fraction(y)) for x, y in ring] for ring in rings]
    return [
        tuple(sorted(edge))
        for ring in rational_rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def _interpolate_y(edge: tuple, x: Fraction) -> Fraction:
    (x0, y0), (x1, y1) = edge
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def _is_on_edge(edge: tuple, point: tuple) -> bool:
    return edge[0] <= point <= edge[1] and (
        edge[0][0] == edge[1][0] or _interpolate_y(edge, point[0]) == point[1]
    )


def even_odd_area(rings: list[Ring]) -> float:
    """Compute the even-odd area by summing alternate trapezoids in vertical slabs that contain no edge crossings."""
    edges = [edge for edge in _edges(rings) if edge[0][0] != edge[1][0]]
    slab_boundaries = {x for edge in edges for x, _ in edge}
    for a, b in combinations(edges, 2):
        left, right = max(a[0][0], b[0][0]), min(a[1][0], b[1][0])
        if left < right:
            dy_left, dy_right = (
                _interpolate_y(a, x) - _interpolate_y(b, x) for x in (left, right)
            )
            if dy_left * dy_right < 0:
                slab_boundaries.add(
                    left + (right - left) * dy_left / (dy_left - dy_right)
                )
    area = 0
    for left, right in pairwise(sorted(slab_boundaries)):
        heights = sorted(
            _interpolate_y(edge, (left + right) / 2)
            for edge in edges
            if edge[0][0] <= left < edge[1][0]
        )
        area += (right - left) * (sum(heights[1::2]) - sum(heights[::2]))
    return float(area)


def measure_boundary(rings: list[Ring]) -> tuple[float, bool]:
    """Return the even-odd region's boundary length and whether any ring segment lies off that boundary."""
    edges = _edges(rings)
    vertices = sorted({point for edge in edges for point in edge})
    segment_counts = Counter(
        segment
        for edge in edges
        for segment in pairwise(v for v in vertices if _is_on_edge(edge, v))
    )
    length = sum(
        math.dist(*segment) for segment, count in segment_counts.items() if count % 2
    )
    return length, any(count % 2 == 0 for count in segment_counts.values())


def covers(rings: list[Ring], point: Point) -> bool:
    edges, (x, y) = _edges(rings), map(Fraction, point)
    ray_crossings = sum(
        edge[0][0] < x <= edge[1][0] and _interpolate_y(edge, x) > y for edge in edges
    )
    return ray_crossings % 2 == 1 or any(_is_on_edge(edge, (x, y)) for edge in edges)
