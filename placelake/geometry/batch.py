"""Convert an Arrow batch of shapes between nested lists and flat NumPy columns."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placelake.geometry.edges import Edges, run_starts
from placelake.geometry.regions import Rings

_MAX_POINTS_PER_CHUNK = 1 << 17


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items of all lists and the length of each list."""
    # The JVM sends an empty nested array without its offsets, and PyArrow crashes when accessing them.
    if not len(lists):
        return pa.array([], lists.type.value_type), np.zeros(0, dtype=np.int64)
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def coordinates_and_sizes(
    shapes: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all points and the counts of points per path, paths per part and parts per shape."""
    parts, shape_sizes = unnest(shapes)
    paths, part_sizes = unnest(parts)
    coords, path_sizes = unnest(paths)
    return coords.to_numpy().view(complex), path_sizes // 2, part_sizes, shape_sizes


class Batch(NamedTuple):
    """Flattened shapes: all points, the parent index of each point, path and part, and the number of shapes."""

    points: np.ndarray
    point_path: np.ndarray
    path_part: np.ndarray
    part_shape: np.ndarray
    size: int

    @classmethod
    def of_shapes(cls, shapes: pa.Array) -> "Batch":
        points, *sizes = coordinates_and_sizes(shapes)
        return cls(
            points,
            *(np.repeat(np.arange(len(level)), level) for level in sizes),
            len(shapes)
        )

    @classmethod
    def of_polygons(cls, polygons: pa.Array) -> "Batch":
        """Build a batch with one shape per polygon."""
        return cls.of_shapes(
            pa.ListArray.from_arrays(np.arange(len(polygons) + 1), polygons)
        )

    @property
    def path_shape(self) -> np.ndarray:
        return self.part_shape[self.path_part]

    def mark(self, shape_indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask over all shapes that is true at the given indices."""
        return np.bincount(shape_indices, minlength=self.size) > 0

    def edges(self) -> Edges:
        """Return the edges between consecutive points, skipping consecutive duplicates."""
        idx = np.flatnonzero(
            (self.point_path[:-1] == self.point_path[1:])
            & (self.points[:-1] != self.points[1:])
        )
        path = self.point_path[idx]
        return Edges(
            self.points[idx], self.points[idx + 1], self.path_shape[path], path
        )

    def path_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last point of each path."""
        is_start = run_starts(self.point_path)
        return self.points[is_start], self.points[np.roll(is_start, -1)]

    def point_counts(self) -> np.ndarray:
        return np.bincount(self.path_shape[self.point_path], minlength=self.size)

    def areas(self) -> np.ndarray:
        """Return the area of each shape, assuming valid polygons."""
        relative = self.points - self.path_ends()[0][self.point_path]
        ring_areas = (
            np.abs(
                np.bincount(
                    self.point_path, (relative.conj() * np.roll(relative, -1)).imag
                )
            )
            / 2
        )
        is_shell = run_starts(self.path_part)
        return np.bincount(
            self.path_shape, np.where(is_shell, ring_areas, -ring_areas), self.size
        ).astype(float)


def apply_in_chunks(
    func: Callable[..., pa.Array], shapes: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply ``func`` to a batch, recursively splitting it in half to keep intermediate arrays small."""
    if (
        len(shapes) < 2
        or len(coordinates_and_sizes(shapes)[0]) <= _MAX_POINTS_PER_CHUNK
    ):
        with np.errstate(all="ignore"):
            return func(shapes, *others)
    halves = (np.s_[: len(shapes) // 2], np.s_[len(shapes) // 2 :])
    return pa.concat_arrays(
        [
            apply_in_chunks(func, *(column[half] for column in (shapes, *others)))
            for half in halves
        ]
    )


def as_lists(items: pa.Array, group_ids: np.ndarray, num_groups: int) -> pa.Array:
    """Group items into ``num_groups`` lists by group id, preserving their order within each group."""
    order = np.argsort(group_ids, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids[order], np.arange(num_groups + 1)), items.take(order)
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_polygons(rings: Rings) -> tuple[pa.Array, np.ndarray]:
    """Convert rings to closed Arrow polygons, also returning one source path index per polygon."""
    starts = np.flatnonzero(run_starts(rings.ring))
    offsets = np.append(starts, len(rings.ring))
    closed_points = np.insert(rings.edges.start, offsets[1:], rings.edges.start[starts])
    paths = pa.ListArray.from_arrays(
        2 * (offsets + np.arange(len(offsets))), closed_points.view(float)
    )
    shells, polygon = np.unique(rings.shell, return_inverse=True)
    shells_first = np.argsort(rings.shell != np.arange(len(starts)), kind="stable")
    return (
        as_lists(paths.take(shells_first), polygon[shells_first], len(shells)),
        rings.edges.path[starts[shells]],
    )


def as_text(lists: pa.Array) -> pa.Array:
    """Serialize paths, or arbitrarily nested lists of paths, as parenthesised WKT whose numbers round-trip exactly."""
    items, sizes = unnest(lists)
    if pa.types.is_list(items.type):
        items = as_text(items)
    else:
        x, y = (
            pa.array(axis).cast(pa.string())
            for axis in items.to_numpy().reshape(-1, 2).T
        )
        items, sizes = pc.binary_join_element_wise(x, y, " "), sizes // 2
    joined = pc.binary_join(
        pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], items), ","
    )
    return pc.binary_join_element_wise("(", joined, ")", "")
