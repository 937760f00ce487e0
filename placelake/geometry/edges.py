"""The edges of an Arrow batch of shapes as NumPy columns, with exact intersection predicates.

Points are complex numbers ``x + yj``: this is a zero-copy view of interleaved coordinates, and NumPy
orders them by x, then y. Every function works on all shapes of the batch at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TOUCH, OVERLAP, CROSS = range(3)

# Bound on the rounding error of a 2x2 determinant, after Shewchuk, "Adaptive Precision
# Floating-Point Arithmetic and Fast Robust Geometric Predicates" (1997).
DETERMINANT_ERROR = 4e-16
_MAX_PAIRS_PER_CHUNK = 1 << 12


class Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    path: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Edges":
        return Edges(*(column[indexer] for column in self))

    def rightward(self) -> "Edges":
        """Return the edges oriented to start at their lexicographically smaller endpoint."""
        flip = self.end < self.start
        return self._replace(
            start=np.where(flip, self.end, self.start),
            end=np.where(flip, self.start, self.end),
        )

    def centres(self) -> np.ndarray:
        """Return the mean of each shape's vertices."""
        count = np.bincount(self.shape)[self.shape]
        return np.bincount(self.shape, self.start.real / count) + 1j * np.bincount(
            self.shape, self.start.imag / count
        )

    def boxes(self) -> np.ndarray:
        """Return min and max box corners. The shape index is a third axis, so different shapes' boxes never overlap."""
        x = (self.start.real, self.end.real)
        y = (self.start.imag, self.end.imag)
        return np.array(
            [
                np.minimum(*x),
                np.minimum(*y),
                self.shape,
                np.maximum(*x),
                np.maximum(*y),
                self.shape,
            ]
        )


class Contacts(NamedTuple):
    """Edge intersections: ``other`` crosses ``edge``, or touches or overlaps it with its endpoint ``point`` on it."""

    edge: np.ndarray
    other: np.ndarray
    point: np.ndarray
    kind: np.ndarray


def concat_tables[Table: (Edges, Contacts)](*tables: Table) -> Table:
    """Concatenate tables of the same type."""
    return type(tables[0])(*map(np.concatenate, zip(*tables)))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any key differs from the previous position."""
    starts = np.ones(len(keys[0]), dtype=bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def _as_integers(*points: complex) -> tuple[list[tuple[int, int]], int]:
    """Return the points' coordinates scaled to exact integers, and the common scale factor."""
    ratios = [
        value.as_integer_ratio()
        for point in points
        for value in (point.real, point.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    scaled = [numerator * (scale // denominator) for numerator, denominator in ratios]
    return list(zip(scaled[::2], scaled[1::2])), scale


def _determinant(a: tuple[int, int], b: tuple[int, int], c: tuple[int, int]) -> int:
    return (a[0] - c[0]) * (b[1] - c[1]) - (a[1] - c[1]) * (b[0] - c[0])


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the exact orientation: 1, 0 or -1 if ``c`` lies left of, on or right of the line from ``a`` to ``b``."""
    u, v = a - c, b - c
    det_left = u.real * v.imag
    det_right = u.imag * v.real
    sign = (det_left > det_right).astype(np.int8) - (det_left < det_right)
    is_certain = (
        np.abs(det_left - det_right)
        > DETERMINANT_ERROR * (np.abs(det_left) + np.abs(det_right)) + 1e-300
    )
    is_certain |= ((u.real == 0) | (v.imag == 0)) & ((u.imag == 0) | (v.real == 0))
    for i in np.flatnonzero(~is_certain):
        exact_det = _determinant(*_as_integers(a[i], b[i], c[i])[0])
        sign[i] = (exact_det > 0) - (exact_det < 0)
    return sign


def crossing_point(a: complex, b: complex, c: complex, d: complex) -> complex:
    """Return the intersection of ``ab`` and ``cd``, rounded once so all edges through a point give the same result."""
    (a, b, c, d), scale = _as_integers(a, b, c, d)
    det_a = _determinant(c, d, a)
    det_b = _determinant(c, d, b)
    return complex(
        *(
            (det_a * end - det_b * start) / ((det_a - det_b) * scale)
            for start, end in zip(a, b)
        )
    )


def in_star_shaped_ring(edges: Edges) -> np.ndarray:
    """Flag the edges of closed shapes that wind monotonically once around their centre, so cannot self-intersect."""
    centre = edges.centres()[edges.shape]
    is_monotonic = np.abs(
        np.bincount(edges.shape, orientation(edges.start, edges.end, centre))
    ) == np.bincount(edges.shape)
    winding_count = np.bincount(
        edges.shape, (edges.start.imag <= centre.imag) & (centre.imag < edges.end.imag)
    )
    return (is_monotonic & (winding_count == 1))[edges.shape]


def _build_box_tree(boxes: np.ndarray, height: int) -> list[np.ndarray]:
    """Build a bounding box hierarchy over 1, 2, 4, ... consecutive edges, storing each level as sibling pairs."""
    empty_box = np.repeat([[np.inf], [-np.inf]], 3, axis=0)
    levels = []
    for _ in range(height):
        if boxes.shape[1] % 2:
            boxes = np.hstack([boxes, empty_box])
        siblings = np.stack([boxes[:, ::2], boxes[:, 1::2]], axis=1)
        levels.append(siblings)
        boxes = np.concatenate([siblings[:3].min(axis=1), siblings[3:].max(axis=1)])
    return levels


def find_overlapping_pairs(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of overlapping boxes in chunks of bounded size; each pair only once if ``right is left``."""
    root = np.zeros(1, dtype=np.int64)
    yield root[:0], root[:0]
    if not left.size or not right.size:
        return
    height = max(left.shape[1], right.shape[1]).bit_length()
    left_tree = _build_box_tree(left, height)
    right_tree = left_tree if right is left else _build_box_tree(right, height)
    stack = [(height, root, root)]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            yield i, j
            continue
        a = left_tree[level - 1].take(i, axis=2)[:, :, None]
        b = right_tree[level - 1].take(j, axis=2)[:, None]
        pair, child = np.divmod(
            np.flatnonzero(((a[:3] <= b[3:]) & (b[:3] <= a[3:])).all(axis=0).T), 4
        )
        i = 2 * i[pair] + (child & 1)
        j = 2 * j[pair] + (child >> 1)
        if right is left:
            is_ordered = i < j if level == 1 else i <= j
            i, j = i[is_ordered], j[is_ordered]
        for start in range(0, len(i), _MAX_PAIRS_PER_CHUNK):
            stack.append(
                (
                    level - 1,
                    i[start : start + _MAX_PAIRS_PER_CHUNK],
                    j[start : start + _MAX_PAIRS_PER_CHUNK],
                )
            )


def find_contacts(edges: Edges) -> Contacts:
    """Find intersections between edges of the same shape, excluding the vertex shared by consecutive edges."""
    low, high, _, _ = edges.rightward()
    joins_next = (edges.end[:-1] == edges.start[1:]) & (
        edges.path[:-1] == edges.path[1:]
    )
    reversals = np.flatnonzero(joins_next & np.diff(edges.start == low))
    joins_next[reversals] = (
        orientation(
            edges.start[reversals], edges.end[reversals], edges.end[reversals + 1]
        )
        != 0
    )
    boxes = edges.boxes()
    contacts = []
    for i, j in find_overlapping_pairs(boxes, boxes):
        is_candidate = (j != i + 1) | ~joins_next[i]
        i, j = i[is_candidate], j[is_candidate]
        edge = np.array([i, i, j, j])
        other = np.array([j, j, i, i])
        point = np.array([low[j], high[j], low[i], high[i]])
        sides = orientation(
            low[edge].ravel(), high[edge].ravel(), point.ravel()
        ).reshape(point.shape)
        on_edge = (sides == 0) & (low[edge] <= point) & (point <= high[edge])
        overlaps = ~sides.any(axis=0) & (low[i] < high[j]) & (low[j] < high[i])
        kind = np.broadcast_to(np.where(overlaps, OVERLAP, TOUCH), point.shape)
        contacts.append(
            Contacts(edge[on_edge], other[on_edge], point[on_edge], kind[on_edge])
        )
        crosses = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
        contacts.append(
            Contacts(
                i[crosses],
                j[crosses],
                np.full(crosses.sum(), np.nan),
                np.full(crosses.sum(), CROSS),
            )
        )
    return concat_tables(*contacts)


def edges_below(probes: Edges, edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Cast a ray down from just after each non-vertical probe's left endpoint and return the (probe, edge) hits."""
    probes = probes.rightward()
    edges = edges.rightward()
    rays = probes._replace(end=probes.start).boxes()
    rays[1] = -np.inf
    hits = []
    for i, j in find_overlapping_pairs(rays, edges.boxes()):
        spans_ray = probes.start[i].real < edges.end[j].real
        i, j = i[spans_ray], j[spans_ray]
        side = orientation(edges.start[j], edges.end[j], probes.start[i])
        on_edge = side == 0
        side[on_edge] = orientation(
            edges.start[j[on_edge]], edges.end[j[on_edge]], probes.end[i[on_edge]]
        )
        hits.append((i[side > 0], j[side > 0]))
    probe, edge = map(np.concatenate, zip(*hits))
    return probe, edge
