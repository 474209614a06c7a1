"""Polygon validity checks and edge extraction for geometry repair."""

import numpy as np
import pyarrow as pa

from mapstead.functions import ragged
from mapstead.functions.batch import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    LONG,
    arrow_batch_udf,
    arrow_struct_type,
)
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.describe import EDGE_TYPE
from mapstead.functions.geometry.rings import find_enclosing_rings
from mapstead.functions.geometry.shapes import Edges, Shapes

DEFECTS = ("open_ring", "collapsed_ring", "crossing", "self_contact", "misplaced_ring")

# Approximate number of edges that start in each horizontal strip of a polygon.
EDGES_PER_STRIP = 16


def _parse_with_defects(geometry: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Return the polygons with their rings closed, and a boolean matrix of ``DEFECTS`` per row."""
    shapes, _, _, open_rings = wkb.parse(geometry, lenient=True)
    shapes = shapes.keep_paths(shapes.is_ring).without_doubled_vertices()
    edges = shapes.edges

    intersections = segments.find_intersections(edges, edges)
    e = edges.take(intersections.first)
    f = edges.take(intersections.second)
    index_gap = np.abs(intersections.first - intersections.second)
    self_touching = (
        (e.path == f.path) & (index_gap != 1) & (index_gap != shapes.size[e.path] - 2)
    )
    (e_min, e_max), (f_min, f_max) = (np.split(np.array(g.boxes()), 2) for g in (e, f))
    extents_overlap = np.any(
        np.minimum(e_max, f_max) > np.maximum(e_min, f_min), axis=0
    )
    collinear_overlap = (
        intersections.start_in_line & intersections.end_in_line & extents_overlap
    )
    disconnects_interior = (
        shapes.member[e.path] == shapes.member[f.path]
    ) & _rings_touch_repeatedly(e, f)

    inner, outer = find_enclosing_rings(shapes)
    depth = np.bincount(inner, minlength=len(shapes.size))
    in_own_shell = (shapes.member[inner] == shapes.member[outer]) & ~shapes.hole[outer]
    hole_outside_shell = shapes.hole & ~ragged.indices_to_mask(
        inner[in_own_shell], len(shapes.size)
    )

    rows_by_defect = (
        np.flatnonzero(shapes.usable & (open_rings > 0)),
        shapes.row[shapes.size < 4],
        e.row[intersections.crossing],
        e.row[
            (self_touching | collinear_overlap | disconnects_interior)
            & ~intersections.crossing
        ],
        shapes.row[hole_outside_shell | (shapes.hole != (depth % 2 == 1))],
    )
    return shapes, np.column_stack(
        [ragged.indices_to_mask(rows, len(shapes)) for rows in rows_by_defect]
    )


def _rings_touch_repeatedly(e: Edges, f: Edges) -> np.ndarray:
    """Flag the touching edge pairs whose two distinct rings touch at more than one point."""
    endpoints = [(f, e.x0, e.y0), (f, e.x1, e.y1), (e, f.x0, f.y0), (e, f.x1, f.y1)]
    on_other_edge = [segments.on_edge(*endpoint) for endpoint in endpoints]
    x, y = (
        np.select(on_other_edge, [endpoint[axis] for endpoint in endpoints])
        for axis in (1, 2)
    )
    ring_pair, _ = ragged.factorize(
        np.minimum(e.path, f.path), np.maximum(e.path, f.path)
    )
    _, distinct = ragged.factorize(ring_pair, x, y)
    return (e.path != f.path) & (np.bincount(ring_pair[distinct])[ring_pair] > 1)


@arrow_batch_udf(pa.list_(pa.string()))
def polygon_defects(geometry: pa.Array) -> pa.Array:
    """List a polygon's ``DEFECTS``; empty if the geometry is valid or is not a parseable polygon."""
    row, defect = np.nonzero(_parse_with_defects(geometry)[1])
    return ragged.list_array(row, pa.array(DEFECTS).take(defect), len(geometry))


@arrow_batch_udf(BINARY)
def tidied(geometry: pa.Array) -> pa.Array:
    """Deduplicate a valid polygon's consecutive vertices and orient it with the interior on the left."""
    return wkb.encode(wkb.decode(geometry).without_doubled_vertices().oriented())


@arrow_batch_udf(
    pa.list_(
        arrow_struct_type(
            member=LONG, ring=LONG, is_hole=BOOLEAN, edge=EDGE_TYPE, strip_height=DOUBLE
        )
    )
)
def closed_ring_edges(geometry: pa.Array) -> pa.Array:
    """Close a polygon's open rings and return its edges, with a strip height that spans few edges."""
    shapes = wkb.parse(geometry, lenient=True).shapes
    shapes = shapes.keep_paths(shapes.is_ring)
    row, path, *coords = shapes.edges.with_length()
    _, south, _, north = shapes.envelopes[:, row]
    edges = ragged.struct_array(
        member=shapes.member[path],
        ring=path - np.searchsorted(shapes.row, row),
        is_hole=shapes.hole[path],
        edge=ragged.struct_array(**dict(zip(EDGE_TYPE.names, coords))),
        strip_height=np.maximum(north - south, 1e-9)
        * EDGES_PER_STRIP
        / np.bincount(row)[row],
    )
    return ragged.list_array(row, edges, len(geometry))


@arrow_batch_udf(pa.list_(arrow_struct_type(x=DOUBLE, y=DOUBLE)))
def contact_points(edge: pa.Array, other: pa.Array) -> pa.Array:
    """Return an edge's endpoints and intersections with ``other``, rounded identically for both edges."""
    pair_idx = np.arange(len(edge))
    a, b = (
        Edges(pair_idx, pair_idx, *map(np.asarray, column.flatten()))
        for column in (edge, other)
    )
    parts, _ = segments.split(a, b, segments.find_intersections(a, b), exact=True)
    points = ragged.struct_array(
        x=np.append(parts.x0, a.x1), y=np.append(parts.y0, a.y1)
    )
    return ragged.list_array(np.append(parts.row, pair_idx), points, len(pair_idx))
