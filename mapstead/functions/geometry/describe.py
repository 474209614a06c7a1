"""Single-geometry functions: status, extent, measurements and components."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from mapstead.functions import ragged
from mapstead.functions.batch import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    arrow_batch_udf,
    arrow_struct_type,
)
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.shapes import LINE, POINT, Edges, Shapes
from mapstead.functions.sphere import EARTH_RADIUS_M

ENVELOPE_TYPE = arrow_struct_type(xmin=DOUBLE, ymin=DOUBLE, xmax=DOUBLE, ymax=DOUBLE)
EDGE_TYPE = arrow_struct_type(x0=DOUBLE, y0=DOUBLE, x1=DOUBLE, y1=DOUBLE)


def envelope_column(shapes: Shapes) -> pa.Array:
    """Return each row's envelope as ``ENVELOPE_TYPE``, or null if the row has no shape."""
    return ragged.struct_array(
        shapes.usable, **dict(zip(ENVELOPE_TYPE.names, shapes.envelopes))
    )


def _parse_polygons(geometry: pa.Array) -> Shapes:
    """Decode the usable polygons in a batch, leaving all other rows empty."""
    shapes = wkb.decode(geometry)
    return shapes.keep_paths(shapes.is_ring)


def _signed_ring_areas(shapes: Shapes) -> np.ndarray:
    """Return each ring's area, negative for holes regardless of winding order."""
    return np.abs(shapes.signed_areas()) * np.where(shapes.hole, -1, 1)


def _areas_m2(shapes: Shapes) -> np.ndarray:
    """Compute areas in the cylindrical equal-area projection."""
    projected = replace(shapes, y=np.sin(np.radians(shapes.y)))
    areas = ragged.sum_by_group(shapes.row, _signed_ring_areas(projected), len(shapes))
    return np.radians(areas) * EARTH_RADIUS_M**2


def _lengths_m(shapes: Shapes) -> np.ndarray:
    """Sum the great-circle edge lengths for each row."""
    row, _, x0, y0, x1, y1 = shapes.edges
    lon_term = (
        np.cos(np.radians(y0))
        * np.cos(np.radians(y1))
        * np.sin(np.radians(x1 - x0) / 2) ** 2
    )
    haversine = np.minimum(np.sin(np.radians(y1 - y0) / 2) ** 2 + lon_term, 1)
    return ragged.sum_by_group(
        row, 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)), len(shapes)
    )


@arrow_batch_udf(arrow_struct_type(dimension=INT, envelope=ENVELOPE_TYPE))
def extent(geometry: pa.Array) -> pa.Array:
    """Return a geometry's dimension (0, 1 or 2) and computed envelope, or null if unusable."""
    shapes = wkb.decode(geometry)
    return ragged.struct_array(
        shapes.usable,
        dimension=shapes.dimension.astype(np.int32),
        envelope=envelope_column(shapes),
    )


@arrow_batch_udf(
    arrow_struct_type(
        status=pa.string(),
        geometry_type=pa.string(),
        member_count=INT,
        ring_count=INT,
        vertex_count=INT,
        envelope=ENVELOPE_TYPE,
    )
)
def profile(geometry: pa.Array) -> pa.Array:
    """Return a geometry's status and, if ``ok``, its type, element counts and computed envelope."""
    shapes, status, members, _ = wkb.parse(geometry)

    def mask_unusable(values: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int32), mask=~shapes.usable)

    return ragged.struct_array(
        status=pa.array(wkb.STATUS_NAMES).take(status),
        geometry_type=pa.array(wkb.TYPE_NAMES).take(
            mask_unusable(shapes.dimension + 3 * shapes.multi)
        ),
        member_count=mask_unusable(members),
        ring_count=mask_unusable(
            ragged.sum_by_group(shapes.row, shapes.is_ring, len(shapes))
        ),
        vertex_count=mask_unusable(shapes.vertex_counts),
        envelope=envelope_column(shapes),
    )


@arrow_batch_udf(arrow_struct_type(area_m2=DOUBLE, length_m=DOUBLE))
def measures(geometry: pa.Array) -> pa.Array:
    """Return area excluding holes and great-circle length of lines and rings; null if unusable."""
    shapes = wkb.decode(geometry)
    return ragged.struct_array(
        shapes.usable, area_m2=_areas_m2(shapes), length_m=_lengths_m(shapes)
    )


@arrow_batch_udf(DOUBLE)
def polygon_area_m2(geometry: pa.Array) -> pa.Array:
    """Return a usable polygon's area in square metres, or null for any other geometry."""
    shapes = _parse_polygons(geometry)
    return pa.array(_areas_m2(shapes), mask=~shapes.usable)


@arrow_batch_udf(
    arrow_struct_type(start=BINARY, end=BINARY, length=DOUBLE, envelope=ENVELOPE_TYPE)
)
def line_course(geometry: pa.Array) -> pa.Array:
    """Return a usable LineString's endpoints, length in metres and envelope, otherwise null.

    Endpoints are WKB points, and equal coordinates always encode to identical bytes.
    """
    shapes = wkb.decode(geometry)
    shapes = shapes.keep_paths(((shapes.dimension == LINE) & ~shapes.multi)[shapes.row])
    points = replace(
        shapes, dimension=np.full(len(shapes), POINT), size=np.ones_like(shapes.size)
    )
    start, end = (
        wkb.encode(replace(points, x=shapes.x[vertex] + 0.0, y=shapes.y[vertex] + 0.0))
        for vertex in (shapes.first, shapes.last)
    )
    length = _lengths_m(shapes)
    envelope = envelope_column(shapes)
    return ragged.struct_array(
        shapes.usable, start=start, end=end, length=length, envelope=envelope
    )


def _edge_lists(edges: Edges, num_rows: int) -> pa.Array:
    return ragged.list_array(
        edges.row,
        ragged.struct_array(**dict(zip(EDGE_TYPE.names, edges[2:]))),
        num_rows,
    )


@arrow_batch_udf(pa.list_(EDGE_TYPE))
def ring_edges(geometry: pa.Array) -> pa.Array:
    """Return a usable polygon's non-zero-length edges, in stored order and direction."""
    return _edge_lists(_parse_polygons(geometry).edges.with_length(), len(geometry))


@arrow_batch_udf(pa.list_(EDGE_TYPE))
def border_edges(geometry: pa.Array) -> pa.Array:
    """Return a usable polygon's distinct edges, each with its endpoints sorted by (x, y)."""
    edges = _parse_polygons(geometry).edges.with_length()
    edges = edges.flipped(
        (edges.x0 > edges.x1) | ((edges.x0 == edges.x1) & (edges.y0 > edges.y1))
    )
    _, unique_idx = ragged.factorize(edges.row, *edges[2:])
    return _edge_lists(edges.take(unique_idx), len(geometry))


@arrow_batch_udf(arrow_struct_type(crossings_within=LONG, crossings_between=LONG))
def ring_crossings(geometry: pa.Array) -> pa.Array:
    """Count a polygon's crossing edge pairs, within the same ring and between different rings."""
    edges = _parse_polygons(geometry).edges
    hits = segments.find_intersections(edges, edges)
    first = hits.first[hits.crossing]
    second = hits.second[hits.crossing]
    row = edges.row[first]
    same_ring = edges.path[first] == edges.path[second]
    return ragged.struct_array(
        crossings_within=np.bincount(row[same_ring], minlength=len(geometry)),
        crossings_between=np.bincount(row[~same_ring], minlength=len(geometry)),
    )


COORDINATES_TYPE = arrow_struct_type(
    geometry_type=pa.string(),
    multi=BOOLEAN,
    members=pa.list_(pa.list_(pa.list_(pa.list_(DOUBLE)))),
)


def coordinates_column(shapes: Shapes, members: np.ndarray) -> pa.Array:
    """Convert each row to ``COORDINATES_TYPE``: nested lists of members, paths and [x, y] pairs."""
    member_offsets = ragged.offsets(members * shapes.usable)
    values = pa.array(np.column_stack((shapes.x, shapes.y)).ravel())
    values = ragged.list_array(np.arange(len(values)) // 2, values, len(shapes.x))
    values = ragged.list_array(shapes.vertex_path, values, len(shapes.size))
    values = ragged.list_array(
        member_offsets[shapes.row] + shapes.member, values, member_offsets[-1]
    )
    return ragged.struct_array(
        shapes.usable,
        geometry_type=pa.array(wkb.TYPE_NAMES).take(
            shapes.dimension + 3 * shapes.multi
        ),
        multi=shapes.multi,
        members=pa.ListArray.from_arrays(pa.array(member_offsets, INT), values),
    )


@arrow_batch_udf(COORDINATES_TYPE)
def oriented_coordinates(geometry: pa.Array) -> pa.Array:
    """Return a usable geometry's coordinates, outer rings counter-clockwise and holes clockwise."""
    parsed = wkb.parse(geometry)
    return coordinates_column(parsed.shapes.oriented(), parsed.members)


def _scan_lines(shapes: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and y of three scan lines per ring, each midway between vertex y values."""
    ymin, ymax = (
        ufunc.reduceat(shapes.y, shapes.first) for ufunc in (np.minimum, np.maximum)
    )
    ring = np.repeat(np.flatnonzero(ymin < ymax), 3)
    target_y = ymin[ring] + (ymax - ymin)[ring] * np.resize(
        [0.5, 0.25, 0.75], len(ring)
    )
    row_y_keys = np.unique(shapes.row[shapes.vertex_path] + 1j * shapes.y)
    target_y = np.minimum(target_y, np.nextafter(ymax[ring], -np.inf))
    upper_idx = np.searchsorted(row_y_keys, shapes.row[ring] + 1j * target_y, "right")
    return (
        shapes.row[ring],
        (row_y_keys.imag[upper_idx - 1] + row_y_keys.imag[upper_idx]) / 2,
    )


def _interior_points(shapes: Shapes) -> np.ndarray:
    """Return the midpoint (x, y) of the widest scan line interval inside each polygon."""
    line_row, line_y = _scan_lines(shapes)
    _, south, _, north = shapes.edges.boxes()
    hits = segments.interval_join(shapes.edges.row, south, north, line_row, line_y)
    edge, line = map(np.concatenate, zip(*hits))
    crosses = line_y[line] < north[edge]
    (_, _, x0, y0, x1, y1), line = shapes.edges.take(edge[crosses]), line[crosses]
    x = x0 + (line_y[line] - y0) / (y1 - y0) * (x1 - x0)
    order = np.lexsort((x, line))
    entry_x = x[order[0::2]]
    exit_x = x[order[1::2]]
    line = line[order[0::2]]

    order = np.lexsort((entry_x - exit_x, line_row[line]))
    widest = order[ragged.changes(line_row[line[order]])]
    points = np.full((2, len(shapes)), np.nan)
    points[:, line_row[line[widest]]] = (entry_x + exit_x)[widest] / 2, line_y[
        line[widest]
    ]
    return points


@arrow_batch_udf(
    arrow_struct_type(
        centroid_lon=DOUBLE, centroid_lat=DOUBLE, label_lon=DOUBLE, label_lat=DOUBLE
    )
)
def label_points(geometry: pa.Array) -> pa.Array:
    """Return a polygon's centroid and a strictly interior point; null unless area is positive."""
    shapes = _parse_polygons(geometry)
    weight = _signed_ring_areas(shapes)
    area = ragged.sum_by_group(shapes.row, weight, len(shapes))
    row, path, x0, y0, x1, y1 = shapes.local_edges()
    cross_term = (
        (x0 * y1 - x1 * y0)
        * (np.sign(weight) * np.sign(shapes.signed_areas()))[path]
        / 6
    )

    def compute_centroid(coords: np.ndarray, endpoint_sums: np.ndarray) -> np.ndarray:
        moment = ragged.sum_by_group(
            shapes.row, weight * coords[shapes.first], len(shapes)
        )
        return (
            moment + ragged.sum_by_group(row, endpoint_sums * cross_term, len(shapes))
        ) / np.where(area > 0, area, 1)

    label_lon, label_lat = _interior_points(shapes)
    return ragged.struct_array(
        area > 0,
        centroid_lon=compute_centroid(shapes.x, x0 + x1),
        centroid_lat=compute_centroid(shapes.y, y0 + y1),
        label_lon=label_lon,
        label_lat=label_lat,
    )
