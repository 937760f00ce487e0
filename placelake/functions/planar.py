"""Planar measures of the paths, parts and shapes that :mod:`placelake.functions.wkt` parses."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(items: Column, measure: Callable[[Column], Column]) -> Column:
    """Sum ``measure`` over an array, returning 0.0 if it is empty."""
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + measure(item))


def edge_start_offsets(path: Column) -> Column:
    """Return the offset ``i`` of each edge of a line or ring, which joins ``path[i], path[i + 1]`` to the next pair."""
    return F.sequence(F.lit(0), F.size(path) - 4, F.lit(2))


def axis_values(path: Column, axis: int) -> Column:
    """Return the x (axis 0) or y (axis 1) coordinates of a path."""
    return F.transform(
        F.sequence(F.lit(axis), F.size(path) - 1, F.lit(2)), lambda i: path[i]
    )


def path_length(path: Column) -> Column:
    length = total(
        edge_start_offsets(path),
        lambda i: F.hypot(path[i + 2] - path[i], path[i + 3] - path[i + 1]),
    )
    return F.when(F.size(path) > 2, length).otherwise(0.0)


def signed_area(ring: Column) -> Column:
    """Return the area, positive if counter-clockwise. Offset by the first point for precision far from the origin."""
    inner_vertices = F.sequence(F.lit(2), F.size(ring) - 4, F.lit(2))
    return (
        total(
            inner_vertices, lambda i: (ring[i] - ring[0]) * (ring[i + 3] - ring[i - 1])
        )
        / 2
    )


def polygon_area(polygon: Column) -> Column:
    """Return the area of a valid polygon: the shell area minus the hole areas."""
    areas = F.transform(
        polygon,
        lambda ring, ring_index: F.abs(signed_area(ring)) * ring_sign(ring_index),
    )
    return total(areas, lambda area: area)


def ring_sign(ring_index: Column) -> Column:
    """Return 1 for the shell (a polygon's first ring) and -1 for a hole."""
    return F.when(ring_index == 0, 1).otherwise(-1)


def part_length(part: Column) -> Column:
    return total(part, path_length)


def count_part_points(part: Column) -> Column:
    return (total(part, F.size) / 2).cast("long")


def split_path(path: Column, max_points: int, stride: int = 2) -> Column:
    """Split a line or ring into consecutive subpaths of at most ``max_points`` points with shared endpoints."""
    starts = F.sequence(
        F.lit(1), F.size(path) - stride, F.lit(stride * (max_points - 1))
    )
    return F.transform(starts, lambda start: F.slice(path, start, stride * max_points))
