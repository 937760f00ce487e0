"""Arrow UDFs for the four geometry steps that built-in expressions cannot state."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from placelake.functions.wkt import SHAPE_TYPE
from placelake.geometry.batch import (
    Batch,
    as_lists,
    as_polygons,
    as_structs,
    as_text,
    coordinates_and_sizes,
    apply_in_chunks,
    unnest,
)
from placelake.geometry.edges import (
    TOUCH,
    Contacts,
    Edges,
    find_contacts,
    in_star_shaped_ring,
    run_starts,
    orientation,
)
from placelake.geometry.regions import (
    Rings,
    subdivide_shapes,
    nest_rings,
    region_boundary,
    shapes_with_collapsed_edges,
    trace_rings,
)

# Type codes of OGC well-known binary.
_WKB_CODES = {
    "POINT": 1,
    "LINESTRING": 2,
    "POLYGON": 3,
    "MULTIPOINT": 4,
    "MULTILINESTRING": 5,
    "MULTIPOLYGON": 6,
}


def _is_simple(
    batch: Batch, dimension: np.ndarray, edges: Edges, contacts: Contacts
) -> np.ndarray:
    """No path meets itself but where it closes, lines meet only end to end, and no point is listed twice."""
    edge, other, point, kind = contacts
    shape = edges.shape[edge]
    path = edges.path[edge]
    other_path = edges.path[other]
    head, tail = batch.path_ends()
    first_and_last = np.abs(edge - other) == np.bincount(edges.path)[path] - 1
    closes = first_and_last & (point == head[path]) & (point == tail[path])
    end_to_end = np.all(
        [(point == head[each]) != (point == tail[each]) for each in (path, other_path)],
        axis=0,
    )
    allowed = (kind == TOUCH) & np.where(path == other_path, closes, end_to_end)
    judged = (path == other_path) | (dimension[shape] == 1)

    lone = dimension[batch.path_shape] == 0
    owner = batch.path_shape[lone]
    position = head[lone]
    order = np.lexsort((position, owner))
    listed_twice = order[~run_starts(owner[order], position[order])]
    return ~batch.mark(shape[judged & ~allowed]) & ~batch.mark(owner[listed_twice])


def _is_regrouped(batch: Batch, rings: Rings) -> np.ndarray:
    """Whether a shape's even-odd polygons differ from its rings, shells and holes as written.

    For simple rings that do not cross, this one test covers stray and nested holes, nested shells
    and interiors that holes cut in two.
    """
    path = rings.edges.path
    ring_path = path[run_starts(rings.ring)]
    written_shell = np.searchsorted(batch.path_part, batch.path_part[ring_path])
    as_written = (np.bincount(ring_path)[ring_path] == 1) & (
        ring_path[rings.shell] == written_shell
    )
    return batch.mark(
        rings.edges.shape[~as_written[rings.ring] | (path != ring_path[rings.ring])]
    )


def _validate_shapes(shapes: pa.Array, dimensions: pa.Array) -> pa.Array:
    batch = Batch.of_shapes(shapes)
    dimension = dimensions.to_numpy()
    polygonal, edges = dimension == 2, batch.edges()
    has_zero_length_path = batch.mark(np.delete(batch.path_shape, edges.path)) & (
        dimension > 0
    )
    plainly_valid = (polygonal & ~has_zero_length_path)[
        edges.shape
    ] & in_star_shaped_ring(edges)
    edges = edges.take(~plainly_valid)
    contacts = find_contacts(edges)
    simple = _is_simple(batch, dimension, edges, contacts)
    rings_cross = batch.mark(edges.shape[contacts.edge[contacts.kind != TOUCH]])
    rings_meet = batch.mark(
        edges.shape[
            contacts.edge[edges.path[contacts.edge] != edges.path[contacts.other]]
        ]
    )
    valid = ~has_zero_length_path & (~polygonal | (simple & ~rings_cross))

    # Rings that keep apart only need nesting. The others, and all invalid polygons, are rebuilt from their edges.
    several_rings = np.bincount(batch.path_shape, minlength=batch.size) > 1
    apart = edges.take((polygonal & valid & several_rings & ~rings_meet)[edges.shape])
    valid &= ~_is_regrouped(
        batch, nest_rings(apart, np.cumsum(run_starts(apart.path)) - 1)
    )
    boundary, snapped = region_boundary(
        edges.take((polygonal & (rings_meet | ~valid))[edges.shape])
    )
    rebuilt = trace_rings(boundary)
    valid &= ~_is_regrouped(batch, rebuilt)

    polygons, source = as_polygons(rebuilt)
    region = as_lists(polygons, batch.path_shape[source], batch.size)
    return as_structs(
        is_valid=valid,
        is_simple=simple,
        has_strays=batch.mark(shapes_with_collapsed_edges(edges, contacts)),
        area=np.where(
            valid & polygonal, batch.areas(), Batch.of_shapes(region).areas()
        ),
        region=as_structs(
            polygons=region, text=as_text(region), is_snapped=batch.mark(snapped)
        ),
    )


def validate_shape(shape: Column, dimension: Column) -> Column:
    """OGC validity and simplicity, the even-odd ``area`` and, for invalid polygons, that ``region`` as valid ones.

    ``has_strays`` tells that some stretch of a ring, such as a spike, is off the region's boundary.
    """
    region = f"struct<polygons: {SHAPE_TYPE}, text: string, is_snapped: boolean>"

    @F.arrow_udf(
        f"is_valid boolean, is_simple boolean, has_strays boolean, area double, region {region}"
    )
    def examine_shapes(shapes: pa.Array, dimensions: pa.Array) -> pa.Array:
        return apply_in_chunks(_validate_shapes, shapes, dimensions)

    return examine_shapes(shape, dimension)


def _subdivide_batch(shapes: pa.Array, max_points: int) -> pa.Array:
    polygons, sizes = unnest(shapes)
    owner = np.repeat(np.arange(len(shapes)), sizes)
    pieces, owners = [polygons[:0]], [owner[:0]]
    while len(polygons):
        batch = Batch.of_polygons(polygons)
        polygons, source = as_polygons(subdivide_shapes(batch.edges(), max_points - 1))
        owner = owner[batch.path_shape[source]]
        fits = Batch.of_polygons(polygons).point_counts() <= max_points
        pieces.append(polygons.filter(fits).cast(pieces[0].type))
        owners.append(owner[fits])
        polygons = polygons.filter(~fits)
        owner = owner[~fits]
    polygons = pa.concat_arrays(pieces)
    batch = Batch.of_polygons(polygons)
    described = as_structs(
        text=as_text(polygons), points=batch.point_counts(), area=batch.areas()
    )
    return as_lists(described, np.concatenate(owners), len(shapes))


def subdivide_polygons(polygons: Column, max_points: int) -> Column:
    """Valid polygons of at most ``max_points`` points that tile the given ones, as ``(text, points, area)``."""

    @F.arrow_udf("array<struct<text: string, points: long, area: double>>")
    def cut_shapes(shapes: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_subdivide_batch, max_points=max_points), shapes)

    return cut_shapes(polygons)


def exact_orientations(cases: Column) -> Column:
    """For each ``[x0, y0, x1, y1, x, y]`` listed, 1, 0 or -1 as the point lies left of, on or right of the line."""

    @F.arrow_udf("array<tinyint>")
    def sides(lists: pa.Array) -> pa.Array:
        corners, sizes = unnest(lists)
        with np.errstate(all="ignore"):
            found = orientation(
                *unnest(corners)[0].to_numpy().view(complex).reshape(-1, 3).T
            )
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], found)

    return sides(cases)


def _as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _concat_with_wkb_headers(
    items: pa.Array, sizes: np.ndarray, codes: np.ndarray
) -> pa.Array:
    """Join items in groups of ``sizes``, each behind the WKB header of its type; type 0 has none."""
    headers = np.zeros(len(codes), "u1, <u4, <u4, (2,)<f8")
    headers["f0"], headers["f1"], headers["f2"], headers["f3"] = 1, codes, sizes, np.nan
    is_point = codes == _WKB_CODES["POINT"]
    is_line = codes == _WKB_CODES["LINESTRING"]
    has_count = (codes > 0) & ~is_point & (~is_line | (sizes == 0))
    written = np.repeat(
        np.column_stack([codes > 0, has_count, is_point & (sizes == 0)]),
        [5, 4, 16],
        axis=1,
    )
    bodies = pc.binary_join(
        pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], items), b""
    )
    return pc.binary_join_element_wise(
        _as_binary(headers.view(np.uint8)[written.ravel()], written.sum(axis=1)),
        bodies,
        b"",
    )


def _encode_wkb(shapes: pa.Array, types: pa.Array) -> pa.Array:
    points, path_sizes, part_sizes, shape_sizes = coordinates_and_sizes(shapes)
    codes = (
        pa.array(_WKB_CODES.values())
        .take(pc.index_in(types, pa.array(_WKB_CODES.keys())))
        .fill_null(0)
        .to_numpy()
    )
    is_multi = codes >= _WKB_CODES["MULTIPOINT"]
    part_codes = np.repeat(np.where(is_multi, codes - 3, codes), shape_sizes)
    is_counted = np.repeat(part_codes, part_sizes) != _WKB_CODES["POINT"]
    counts = _as_binary(path_sizes[is_counted].astype("<u4"), 4 * is_counted)
    paths = pc.binary_join_element_wise(
        counts, _as_binary(points.astype("<c16"), 16 * path_sizes), b""
    )
    encoded = _concat_with_wkb_headers(
        _concat_with_wkb_headers(paths, part_sizes, part_codes),
        shape_sizes,
        codes * (is_multi | (shape_sizes == 0)),
    )
    return pc.if_else(codes > 0, encoded, None)


def to_wkb(shape: Column, geometry_type: Column) -> Column:
    """Little-endian OGC WKB without an SRID; null where the type is null."""
    return F.arrow_udf(_encode_wkb, "binary")(shape, geometry_type)
