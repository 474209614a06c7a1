"""Exact spatial predicates and distances for candidate geometry pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mapstead.functions import ragged
from mapstead.functions.batch import BOOLEAN, DOUBLE, arrow_batch_udf, arrow_struct_type
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.describe import ENVELOPE_TYPE
from mapstead.functions.geometry.shapes import POINT, POLYGON, Shapes, rectangles
from mapstead.functions.sphere import METRES_PER_DEGREE

# Clamp box coordinates to this magnitude: outside the lon/lat range, but safe to multiply.
MAX_BOX_COORDINATE = 200.0


def boxes_to_polygons(boxes: pa.StructArray) -> Shapes:
    """Convert a column of valid bounding boxes to polygons."""
    bounds = (
        boxes.field(name).to_numpy(zero_copy_only=False) for name in ENVELOPE_TYPE.names
    )
    return rectangles(
        *(np.clip(bound, -MAX_BOX_COORDINATE, MAX_BOX_COORDINATE) for bound in bounds)
    )


def _covers_points(
    shapes: Shapes, row: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return whether each point lies on the geometry at its ``row`` or, for polygons, inside it."""
    west, south, east, north = shapes.envelopes[:, row]
    covered = (x >= west) & (x <= east) & (y >= south) & (y <= north)
    if covered.any():
        enclosed, on_boundary = segments.locate_points(
            shapes.edges, row[covered], x[covered], y[covered]
        )
        covered[covered] = on_boundary | (
            enclosed & (shapes.dimension[row[covered]] == POLYGON)
        )
    return covered


def shapes_intersect(
    shapes: Shapes, others: Shapes, other_row: np.ndarray
) -> np.ndarray:
    """Return whether each geometry intersects the one at its ``other_row`` index in ``others``.

    Testing the first vertex of each path resolves most pairs. The rest need edge tests only if
    the other geometry's boundary overlaps the geometry's envelope.
    """
    starts = shapes.x[shapes.first], shapes.y[shapes.first]
    matched = ragged.indices_to_mask(
        shapes.row[_covers_points(others, other_row[shapes.row], *starts)], len(shapes)
    )
    unresolved = np.flatnonzero(shapes.usable & ~matched & (shapes.dimension != POINT))
    if unresolved.size:
        nearby_edges = segments.edges_in_windows(
            others.edges, other_row[unresolved], shapes.envelopes[:, unresolved]
        )
        rows, inverse = np.unique(unresolved[nearby_edges.row], return_inverse=True)
        candidates = shapes.take(rows)
        nearby_edges = nearby_edges._replace(row=inverse)
        matched[
            rows[
                inverse[
                    _covers_points(
                        candidates, inverse, nearby_edges.x0, nearby_edges.y0
                    )
                ]
            ]
        ] = True
        nearby_edges = nearby_edges.take(~matched[rows[inverse]])
        matched[
            rows[
                nearby_edges.row[
                    segments.find_intersections(nearby_edges, candidates.edges).first
                ]
            ]
        ] = True
    return matched


@arrow_batch_udf(BOOLEAN)
def intersects(geometry: pa.Array, other: pa.Array) -> pa.Array:
    """Return whether two geometries intersect, or null if either is unusable."""
    shapes, (others, other_row) = wkb.decode(geometry), wkb.decode_distinct(other)
    both_usable = shapes.usable & others.usable[other_row]
    return pa.array(shapes_intersect(shapes, others, other_row), mask=~both_usable)


@arrow_batch_udf(arrow_struct_type(intersects=BOOLEAN, is_within=BOOLEAN))
def box_relation(geometry: pa.Array, box: pa.Array) -> pa.Array:
    """Return whether a usable geometry intersects a valid box, and whether it is fully within it."""
    shapes = wkb.decode(geometry)
    windows = boxes_to_polygons(box)
    shape_min, shape_max = np.split(shapes.envelopes, 2)
    window_min, window_max = np.split(windows.envelopes, 2)
    within = np.all((shape_min >= window_min) & (shape_max <= window_max), axis=0)
    rows = np.flatnonzero(
        np.all((shape_max >= window_min) & (shape_min <= window_max), axis=0) & ~within
    )
    partly_within = ragged.indices_to_mask(
        rows[shapes_intersect(shapes.take(rows), windows, rows)], len(shapes)
    )
    return ragged.struct_array(intersects=within | partly_within, is_within=within)


def intersects_box(geometry: str | Column, box: str | Column) -> Column:
    """Return whether a geometry is usable and intersects a valid bounding box."""
    return box_relation(geometry, box)["intersects"]


@arrow_batch_udf(BOOLEAN)
def covers_point(geometry: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Return whether a geometry of any type covers a point."""
    return pa.array(
        _covers_points(*wkb.decode_distinct(geometry), lon.to_numpy(), lat.to_numpy())
    )


@arrow_batch_udf(BOOLEAN)
def covers_vertices(polygon: pa.Array, geometry: pa.Array) -> pa.Array:
    """Return whether a polygon covers every vertex of a usable geometry."""
    inner, (outer, outer_row) = wkb.decode(geometry), wkb.decode_distinct(polygon)
    row = inner.row[inner.vertex_path]
    uncovered_rows = row[~_covers_points(outer, outer_row[row], inner.x, inner.y)]
    return pa.array(inner.usable & ~ragged.indices_to_mask(uncovered_rows, len(inner)))


@arrow_batch_udf(DOUBLE)
def distance_m(geometry: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Return metres from a point to a usable geometry, in a plane centred on the point; 0 if covered."""
    (shapes, shape_row), x, y = (
        wkb.decode_distinct(geometry),
        lon.to_numpy(),
        lat.to_numpy(),
    )
    edge_row, _, x0, y0, x1, y1 = shapes.edges
    edge_counts = np.bincount(edge_row, minlength=len(shapes))
    outside = shapes.usable[shape_row] & ~_covers_points(shapes, shape_row, x, y)
    row, edge = ragged.expand_ranges(
        ragged.offsets(edge_counts)[shape_row], edge_counts[shape_row] * outside
    )

    lon_scale = np.cos(np.radians(y))[row]
    start = (x0[edge] - x[row]) * lon_scale, y0[edge] - y[row]
    sq_dist = segments.squared_distances_to_origin(
        *start, (x1 - x0)[edge] * lon_scale, (y1 - y0)[edge]
    )
    min_sq_dist = np.zeros(len(x))
    min_sq_dist[outside] = np.minimum.reduceat(
        sq_dist, np.flatnonzero(ragged.changes(row))
    )
    return pa.array(
        np.sqrt(min_sq_dist) * METRES_PER_DEGREE, mask=~shapes.usable[shape_row]
    )
