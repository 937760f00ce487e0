"""Rebuild valid polygons from edges using the even-odd rule. This is the final step of both repair and subdivision."""

from typing import NamedTuple

import numpy as np

from placelake.geometry.edges import (
    CROSS,
    OVERLAP,
    TOUCH,
    Contacts,
    Edges,
    crossing_point,
    edges_below,
    find_contacts,
    find_overlapping_pairs,
    run_starts,
    orientation,
    concat_tables,
)

_INITIAL_SNAP_PRECISION = 2.0**-48


class Rings(NamedTuple):
    """Edges in traversal order, the ring index of each edge, and the shell index of each ring."""

    edges: Edges
    ring: np.ndarray
    shell: np.ndarray


def _split(edges: Edges, edge_indices: np.ndarray, points: np.ndarray) -> Edges:
    """Split edges at the given points, preserving traversal order."""
    direction = edges.end[edge_indices] - edges.start[edge_indices]
    sort_keys = np.array(
        [points.imag * np.sign(direction.imag), points.real * np.sign(direction.real)]
    )
    order = np.lexsort(
        (
            *np.where(
                np.abs(direction.real) < np.abs(direction.imag),
                sort_keys[::-1],
                sort_keys,
            ),
            edge_indices,
        )
    )
    edge_indices = edge_indices[order]
    points = points[order]
    parent = np.insert(np.arange(len(edges.start)), edge_indices, edge_indices)
    start = np.insert(edges.start, edge_indices + 1, points)
    end = np.insert(edges.end, edge_indices, points)
    return Edges(start, end, edges.shape[parent], edges.path[parent]).take(start != end)


def _count_duplicate_edges(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the occurrence count for each distinct edge."""
    low, high, shape, _ = edges.rightward()
    order = np.lexsort((high, low, shape))
    group_starts = np.flatnonzero(run_starts(shape[order], low[order], high[order]))
    return order[group_starts], np.diff(group_starts, append=len(order))


def _drop_paired_edges(edges: Edges) -> Edges:
    edge, counts = _count_duplicate_edges(edges)
    return edges.take(np.sort(edge[counts % 2 == 1]))


def shapes_with_collapsed_edges(edges: Edges, contacts: Contacts) -> np.ndarray:
    """Return the shapes with a segment that occurs an even number of times and therefore bounds no area."""
    is_overlap = contacts.kind == OVERLAP
    overlapping = np.union1d(contacts.edge[is_overlap], contacts.other[is_overlap])
    segments = _split(
        edges.take(overlapping),
        np.searchsorted(overlapping, contacts.edge[is_overlap]),
        contacts.point[is_overlap],
    )
    edge, counts = _count_duplicate_edges(segments)
    return segments.shape[edge[counts % 2 == 0]]


def _find_unnoded_contacts(edges: Edges) -> Contacts:
    """Return all contacts except those where two edges only share an endpoint."""
    edge, _, point, kind = contacts = find_contacts(edges)
    is_unnoded = (kind != TOUCH) | (
        (point != edges.start[edge]) & (point != edges.end[edge])
    )
    return Contacts(*(column[is_unnoded] for column in contacts))


def _snap(edges: Edges, precision: float) -> Edges:
    """Merge nearly coincident vertices and snap edges to nearby vertices."""
    magnitude = np.full(edges.shape.max(initial=0) + 1, np.finfo(float).tiny)
    np.maximum.at(
        magnitude,
        edges.shape,
        np.maximum(np.abs(edges.start.real), np.abs(edges.start.imag)),
    )
    tolerance = magnitude * precision

    points = np.r_[edges.start, edges.end]
    shape = np.r_[edges.shape, edges.shape]
    cells = np.array(
        [
            shape,
            np.round(points.real / tolerance[shape]),
            np.round(points.imag / tolerance[shape]),
        ]
    )
    _, representatives, cell = np.unique(
        cells, axis=1, return_index=True, return_inverse=True
    )
    start, end = points[representatives[cell]].reshape(2, -1)
    edges = edges._replace(start=start, end=end).take(start != end)

    points = points[np.sort(representatives)]
    shape = shape[np.sort(representatives)]
    margin = tolerance[shape] * (1 + 1j)
    splits = []
    for i, j in find_overlapping_pairs(
        Edges(points - margin, points + margin, shape, shape).boxes(), edges.boxes()
    ):
        direction = edges.end[j] - edges.start[j]
        offset = (points[i] - edges.start[j]) * np.exp(-1j * np.angle(direction))
        is_near = (
            (0 < offset.real)
            & (offset.real < np.abs(direction))
            & (np.abs(offset.imag) <= tolerance[shape[i]] / 4)
        )
        splits.append((j[is_near], points[i[is_near]]))
    return _drop_paired_edges(_split(edges, *map(np.concatenate, zip(*splits))))


def region_boundary(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Node the edges so that they meet only at endpoints, and keep those on the even-odd boundary.

    Rounding intersection points can create new crossings between nearly parallel edges. Only the affected
    shapes are retried, with a snapping tolerance that starts at a few units in the last place (ULPs).
    The second return value lists those shapes.
    """
    noded = [edges.take(np.s_[:0])]
    snapped = edges.shape[:0]
    precision = 0.0
    while len(edges.start):
        candidate = _snap(edges, precision) if precision else edges
        edge, other, point, kind = _find_unnoded_contacts(candidate)
        is_cross = kind == CROSS
        unnoded_shapes = candidate.shape[edge]
        point[is_cross] = list(
            map(
                crossing_point,
                *candidate.take(edge[is_cross])[:2],
                *candidate.take(other[is_cross])[:2]
            )
        )
        noded.append(candidate.take(~np.isin(candidate.shape, unnoded_shapes)))
        candidate = _split(
            candidate, np.r_[edge, other[is_cross]], np.r_[point, point[is_cross]]
        )
        candidate = candidate.take(np.isin(candidate.shape, unnoded_shapes))
        candidate = (
            _snap(candidate, precision) if precision else _drop_paired_edges(candidate)
        )
        unnoded_shapes = candidate.shape[_find_unnoded_contacts(candidate).edge]
        noded.append(candidate.take(~np.isin(candidate.shape, unnoded_shapes)))
        edges = edges.take(np.isin(edges.shape, unnoded_shapes))
        precision = max(5 * precision, _INITIAL_SNAP_PRECISION)
        snapped = np.union1d(snapped, unnoded_shapes)
    return concat_tables(*noded), snapped


def _order_around_vertices(half_edges: Edges) -> np.ndarray:
    """Return indices that sort half-edges by origin, then counter-clockwise. Near ties are compared exactly."""
    angle = np.angle(half_edges.end - half_edges.start)
    order = np.lexsort((angle, half_edges.start, half_edges.shape))
    ties = np.flatnonzero(
        ~run_starts(half_edges.shape[order], half_edges.start[order])[1:]
        & (np.diff(angle[order]) < 1e-9)
    )
    while True:
        swap = ties[
            orientation(
                half_edges.start[order[ties]],
                half_edges.end[order[ties]],
                half_edges.end[order[ties + 1]],
            )
            < 0
        ]
        if not len(swap):
            return order
        swap = swap[np.diff(swap, prepend=-2) > 1]
        order[swap], order[swap + 1] = order[swap + 1], order[swap]


def _trace_closed_walks(
    order: np.ndarray, is_new_vertex: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trace closed walks, leaving each vertex by the half-edge that precedes the incoming edge's twin in ``order``.

    Half-edge ``-1 - k`` is the twin (reverse) of ``k``. Return the half-edges in traversal order and their walk indices.
    """
    starts = np.flatnonzero(is_new_vertex)
    previous = np.arange(len(order)) - 1
    previous[starts] += np.diff(starts, append=len(order))
    successor = np.empty_like(order)
    successor[-1 - order] = order[previous]
    # Most half-edges are followed by the next index, so iterate over consecutive runs instead of single edges.
    is_run_start = np.roll(successor != np.arange(len(order)) + 1, 1)
    run = np.cumsum(is_run_start) - 1
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(order))
    next_run = run[successor[starts + lengths - 1]].tolist()
    runs = []
    walk_ends = []
    for current in run[seeds[is_run_start[seeds]]].tolist():
        if next_run[current] >= 0:
            while next_run[current] >= 0:
                runs.append(current)
                next_run[current], current = -1, next_run[current]
            walk_ends.append(len(runs))
    starts, lengths = starts[runs], lengths[runs]
    visited = np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )
    return visited, np.repeat(
        np.searchsorted(walk_ends, np.arange(len(runs)), side="right"), lengths
    )


def _select_probe_edges(edges: Edges, walk: np.ndarray) -> Edges:
    """Return the first non-vertical edge of each closed walk."""
    non_vertical = np.flatnonzero(edges.start.real != edges.end.real)
    return edges.take(non_vertical[run_starts(walk[non_vertical])])


def trace_rings(boundary: Edges) -> Rings:
    """Assemble the edges from :func:`region_boundary` into the simple rings of valid polygons."""
    half_edges = concat_tables(
        boundary,
        boundary._replace(start=boundary.end, end=boundary.start).take(np.s_[::-1]),
    )
    order = _order_around_vertices(half_edges)
    visited, walk = _trace_closed_walks(
        order,
        run_starts(half_edges.shape[order], half_edges.start[order]),
        np.arange(len(order)),
    )
    probes = _select_probe_edges(half_edges.take(visited), walk)
    inside_below = (
        np.bincount(edges_below(probes, boundary)[0], minlength=len(probes.start)) % 2
        == 1
    )
    inside_on_left = (inside_below != (probes.start < probes.end))[walk]
    visited = visited[inside_on_left]
    walk = walk[inside_on_left]

    # A face traversal includes any holes that touch its boundary. Retrace in reverse angular order to separate them.
    face = np.empty_like(order)
    face[visited] = face[-1 - visited] = walk
    order = order[np.argsort(face[order], kind="stable")][::-1]
    visited, ring = _trace_closed_walks(
        order, run_starts(face[order], half_edges.start[order]), visited
    )
    return nest_rings(half_edges.take(visited), ring)


def nest_rings(edges: Edges, ring: np.ndarray) -> Rings:
    """Group simple, non-crossing rings into polygons. A ring at odd depth is a hole of its innermost enclosing ring."""
    probes = _select_probe_edges(edges, ring)
    num_rings = len(probes.start)
    probe, edge = edges_below(probes, edges)
    pairs, crossings = np.unique(
        (probe * num_rings + ring[edge])[probe != ring[edge]], return_counts=True
    )
    inner, outer = np.divmod(pairs[crossings % 2 == 1], max(num_rings, 1))
    depth = np.bincount(inner, minlength=num_rings)
    is_parent_shell = (depth[inner] % 2 == 1) & (depth[outer] == depth[inner] - 1)
    shell = np.arange(num_rings)
    shell[inner[is_parent_shell]] = outer[is_parent_shell]
    return Rings(edges, ring, shell)


def _choose_split_position(
    values: np.ndarray, shape: np.ndarray, mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a split position strictly within each shape's range, and the spread around it (0 if no split fits)."""
    low = np.full(len(mean), np.inf)
    high = np.full(len(mean), -np.inf)
    np.minimum.at(low, shape, values)
    np.maximum.at(high, shape, values)
    position = np.clip(mean, np.nextafter(low, high), np.nextafter(high, low))
    return position, np.where(
        low < position, np.bincount(shape, np.abs(values - position[shape])), 0
    )


def _bisect_shapes(edges: Edges) -> Edges:
    """Split shape ``k`` into closed shapes ``2k`` and ``2k + 1`` at its mean vertex, on the axis of greater spread."""
    shape, centre = edges.shape, edges.centres()
    x, x_spread = _choose_split_position(edges.start.real, shape, centre.real)
    y, y_spread = _choose_split_position(edges.start.imag, shape, centre.imag)
    # Rotate by 90 degrees where needed so that every split line is vertical. The rotation is exact.
    rotation = np.where(x_spread < y_spread, -1j, 1)
    split_x = np.where(x_spread < y_spread, y, x)
    edges = edges._replace(
        start=edges.start * rotation[shape], end=edges.end * rotation[shape]
    )

    crossing_edges = np.flatnonzero(
        (edges.start.real > split_x[shape]) != (edges.end.real > split_x[shape])
    )
    low, high, shape_ids, path = edges.take(crossing_edges).rightward()
    fraction = (split_x[shape_ids] / 2 - low.real / 2) / (high.real / 2 - low.real / 2)
    split_y = np.where(
        low.imag == high.imag,
        low.imag,
        low.imag * (1 - fraction) + high.imag * fraction,
    )
    points = split_x[shape_ids] + 1j * split_y
    entries, exits = np.lexsort((split_y, shape_ids)).reshape(-1, 2).T
    closing_edges = Edges(
        points[entries], points[exits], 2 * shape_ids[entries], path[entries]
    ).take(split_y[entries] != split_y[exits])

    edges = _split(edges, crossing_edges, points)
    is_right = np.maximum(edges.start.real, edges.end.real) > split_x[edges.shape]
    halves = concat_tables(
        edges._replace(shape=2 * edges.shape + is_right),
        closing_edges,
        closing_edges._replace(shape=closing_edges.shape + 1),
    )
    inverse_rotation = rotation.conj()[halves.shape // 2]
    return halves._replace(
        start=halves.start * inverse_rotation, end=halves.end * inverse_rotation
    )


def subdivide_shapes(edges: Edges, max_edges: int) -> Rings:
    """Bisect every shape, then repeat for each half that exceeds ``max_edges`` and is still shrinking."""
    cells, id_offset = [edges.take(np.s_[:0])], 0
    while len(edges.start):
        parent_counts = np.bincount(edges.shape)
        edges = _bisect_shapes(edges)
        edge_counts = np.bincount(edges.shape, minlength=2 * len(parent_counts))
        needs_split = (edge_counts > max_edges) & (
            edge_counts < 0.9 * np.repeat(parent_counts, 2)
        )
        cells.append(
            edges._replace(shape=edges.shape + id_offset).take(
                ~needs_split[edges.shape]
            )
        )
        id_offset += len(edge_counts)
        edges = edges._replace(shape=(np.cumsum(needs_split) - 1)[edges.shape]).take(
            needs_split[edges.shape]
        )
    edges = concat_tables(*cells)
    return trace_rings(
        region_boundary(edges.take(np.argsort(edges.shape, kind="stable")))[0]
    )
