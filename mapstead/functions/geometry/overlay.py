"""Overlay functions that measure the intersection of a candidate pair of geometries."""

import numpy as np
import pyarrow as pa

from mapstead.functions import ragged
from mapstead.functions.batch import (
    BOOLEAN,
    DOUBLE,
    INT,
    arrow_batch_udf,
    arrow_struct_type,
)
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.relate import boxes_to_polygons, shapes_intersect
from mapstead.functions.geometry.shapes import LINE, POLYGON, Edges, Shapes

OVERLAY_TYPE = arrow_struct_type(meets=BOOLEAN, size=DOUBLE, size_inside=DOUBLE)


def _overlay_areas(a: Shapes, b: Shapes) -> np.ndarray:
    """Compute even-odd areas of ``a``, ``b`` and their intersection, where ``a`` is a polygon.

    Uses a vertical slab decomposition, cutting at every vertex and crossing. Edges do not cross
    within a slab, so adjacent edges bound a trapezoid that is fully inside or outside each shape.
    """
    is_polygon = a.dimension == POLYGON
    edge_sets = [
        s.edges.take(is_polygon[s.edges.row] & (s.edges.x0 != s.edges.x1))
        for s in (a, b)
    ]
    edges = Edges(*map(np.concatenate, zip(*edge_sets)))
    from_a = np.arange(len(edges.row)) < len(edge_sets[0].row)
    row, path, x0, y0, x1, y1 = edges.flipped(edges.x0 > edges.x1)
    west, south = np.nan_to_num(a.envelopes[:2, row])
    edges = Edges(row, path, x0 - west, y0 - south, x1 - west, y1 - south)

    hits = segments.find_intersections(edges, edges)
    crossing_edges = edges.take(hits.first[hits.crossing])
    crossing_x, _ = segments.crossing_points(
        crossing_edges, edges.take(hits.second[hits.crossing])
    )
    cut_row = np.concatenate((row, row, crossing_edges.row))
    cut_x = np.concatenate((edges.x0, edges.x1, crossing_x))
    cut_ids, unique_idx = ragged.factorize(cut_row, cut_x)
    cut_row = cut_row[unique_idx]
    cut_x = cut_x[unique_idx]
    start = cut_ids[: len(row)]
    end = cut_ids[len(row) : 2 * len(row)]
    depth_delta = np.bincount(start, minlength=len(cut_x)) - np.bincount(
        end, minlength=len(cut_x)
    )

    areas = np.zeros((3, len(a)))
    for chunk in ragged.chunk_slices(np.cumsum(depth_delta)):
        first, last = np.clip((start, end), chunk.start, chunk.stop)
        edge, slab = ragged.expand_ranges(first, last - first)
        _, _, x0, y0, x1, y1 = edges.take(edge)
        y = y0 + ((cut_x[slab] + cut_x[slab + 1]) / 2 - x0) / (x1 - x0) * (y1 - y0)
        order = np.lexsort((y, slab))
        edge, slab = edge[order], slab[order]
        trapezoid_area = np.diff(y[order], append=0) * (cut_x[slab + 1] - cut_x[slab])
        in_a = np.cumsum(from_a[edge]) % 2
        in_b = np.cumsum(~from_a[edge]) % 2
        for area, inside in zip(areas, (in_a, in_b, in_a * in_b)):
            area += ragged.sum_by_group(cut_row[slab], trapezoid_area * inside, len(a))
    return areas


def _split_lines_at_rings(lines: Edges, rings: Edges, exact: bool) -> tuple:
    """Split lines at a polygon's rings and classify each part.

    Returns the parts, each part's source edge index, whether the polygon covers it, and its
    direction along the boundary: 1 if the same as the ring, -1 if opposite, 0 if off the boundary.
    """
    hits = segments.find_intersections(lines, rings)
    parts, source_idx = segments.split(lines, rings, hits, exact)
    x, y = parts.midpoints()

    collinear = hits.start_in_line & hits.end_in_line
    first, last = (
        np.searchsorted(source_idx, hits.first[collinear], side)
        for side in ("left", "right")
    )
    pair, part = ragged.expand_ranges(first, last - first)
    line = parts.take(part)
    ring = rings.take(hits.second[collinear][pair])
    west, south, east, north = ring.boxes()
    on_boundary = (
        (x[part] >= west) & (x[part] <= east) & (y[part] >= south) & (y[part] <= north)
    )
    dot = (line.x1 - line.x0) * (ring.x1 - ring.x0) + (line.y1 - line.y0) * (
        ring.y1 - ring.y0
    )
    direction = np.zeros(len(x))
    direction[part[on_boundary]] = np.sign(dot[on_boundary])
    return (
        parts,
        source_idx,
        (direction != 0) | segments.covers_points(rings, parts.row, x, y),
        direction,
    )


def _compute_overlay(shapes: Shapes, polygons: Shapes) -> pa.Array:
    """Compute an ``OVERLAY_TYPE`` struct per row, using area for polygons and length for lines."""
    size, _, size_inside = _overlay_areas(shapes, polygons)
    is_line = shapes.dimension == LINE
    lines = shapes.edges.take(is_line[shapes.edges.row]).with_length()
    rings = polygons.edges.take(is_line[polygons.edges.row]).with_length()
    parts, _, inside, _ = _split_lines_at_rings(lines, rings, exact=False)
    size += ragged.sum_by_group(parts.row, parts.lengths(), len(shapes))
    size_inside += ragged.sum_by_group(parts.row, parts.lengths() * inside, len(shapes))
    intersects = shapes_intersect(shapes, polygons, np.arange(len(shapes)))
    return ragged.struct_array(meets=intersects, size=size, size_inside=size_inside)


@arrow_batch_udf(OVERLAY_TYPE)
def overlay_polygon(geometry: pa.Array, polygon: pa.Array) -> pa.Array:
    """Overlay a geometry on a polygon.

    Returns whether they intersect, the geometry's planar length or area, and the amount inside.
    """
    return _compute_overlay(wkb.decode(geometry), wkb.decode(polygon))


@arrow_batch_udf(OVERLAY_TYPE)
def overlay_box(geometry: pa.Array, box: pa.Array) -> pa.Array:
    """Overlay a geometry on a valid box; see :func:`overlay_polygon`."""
    return _compute_overlay(wkb.decode(geometry), boxes_to_polygons(box))


@arrow_batch_udf(DOUBLE)
def intersection_over_union(polygon: pa.Array, other: pa.Array) -> pa.Array:
    """Return the intersection over union (IoU) of two polygons, or 0 if the union has no area."""
    area, other_area, intersection = _overlay_areas(
        wkb.decode(polygon), wkb.decode(other)
    )
    union = area + other_area - intersection
    return pa.array(np.minimum(intersection / np.where(union > 0, union, 1), 1))


@arrow_batch_udf(
    pa.list_(arrow_struct_type(edge=INT, x0=DOUBLE, y0=DOUBLE, x1=DOUBLE, y1=DOUBLE))
)
def hidden_stretches(
    polygon: pa.Array, other: pa.Array, other_has_priority: pa.Array
) -> pa.Array:
    """Return the boundary segments of a polygon that are removed by its union with another.

    Both must be valid and oriented with the interior on the left. A segment is removed if it lies
    inside the other polygon or the boundaries coincide in opposite directions. If they coincide in
    the same direction, the polygon with priority keeps the segment. ``edge`` is the index into
    ``ring_edges(polygon)``.
    """
    edges = wkb.decode(polygon).edges.with_length()
    parts, source_idx, inside, direction = _split_lines_at_rings(
        edges, wkb.decode(other).edges.with_length(), True
    )
    hidden = inside & (
        (direction <= 0) | other_has_priority.to_numpy(zero_copy_only=False)[parts.row]
    )
    row, _, x0, y0, x1, y1 = parts.take(hidden)
    edge = (source_idx[hidden] - np.searchsorted(edges.row, row)).astype(np.int32)
    return ragged.list_array(
        row, ragged.struct_array(edge=edge, x0=x0, y0=y0, x1=x1, y1=y1), len(polygon)
    )
