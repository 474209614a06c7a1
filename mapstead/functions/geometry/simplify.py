"""Vectorised Douglas-Peucker simplification of all paths in a batch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mapstead.functions import ragged
from mapstead.functions.batch import INT, arrow_batch_udf, arrow_struct_type
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.describe import COORDINATES_TYPE, coordinates_column
from mapstead.functions.geometry.shapes import Shapes

MIN_RING_VERTICES = 4


def simplify(shapes: Shapes, tolerance: float) -> Shapes:
    """Drop vertices within ``tolerance`` of the simplified path. Rings keep at least four vertices."""
    x, y = shapes.x, shapes.y
    keep = ragged.indices_to_mask(np.concatenate((shapes.first, shapes.last)), len(x))
    vertices_needed = (MIN_RING_VERTICES - 2) * shapes.is_ring
    start = shapes.first[shapes.size > 2]
    end = shapes.last[shapes.size > 2]
    while start.size:
        span, vertex = ragged.expand_ranges(start + 1, end - start - 1)
        a, b = start[span], end[span]
        sq_dist = segments.squared_distances_to_origin(
            x[a] - x[vertex], y[a] - y[vertex], x[b] - x[a], y[b] - y[a]
        )
        max_sq_dist = np.maximum.reduceat(sq_dist, np.flatnonzero(ragged.changes(span)))
        max_idx = np.flatnonzero(sq_dist == max_sq_dist[span])
        farthest = vertex[max_idx[ragged.changes(span[max_idx])]]

        path = shapes.vertex_path[start]
        by_distance = np.lexsort((-max_sq_dist, path))
        is_path_max = ragged.indices_to_mask(
            by_distance[ragged.changes(path[by_distance])], len(path)
        )
        should_split = (max_sq_dist > tolerance**2) | (
            is_path_max & (vertices_needed[path] > 0)
        )
        vertices_needed -= np.bincount(
            path[should_split], minlength=len(vertices_needed)
        )
        keep[farthest[should_split]] = True
        start = np.concatenate((start[should_split], farthest[should_split]))
        end = np.concatenate((farthest[should_split], end[should_split]))
        start, end = start[end - start > 1], end[end - start > 1]
    return shapes.keep_vertices(keep)


def make_simplify_udf(tolerance: float) -> Callable[..., Column]:
    """Create a UDF that simplifies usable polygons and returns null for any other geometry."""

    @arrow_batch_udf(
        arrow_struct_type(
            vertices_before=INT, vertices_after=INT, outline=COORDINATES_TYPE
        )
    )
    def simplify_polygon(geometry: pa.Array) -> pa.Array:
        shapes, _, members, _ = wkb.parse(geometry)
        original = shapes.keep_paths(shapes.is_ring)
        simplified = simplify(original, tolerance)
        return ragged.struct_array(
            original.usable,
            vertices_before=original.vertex_counts.astype(np.int32),
            vertices_after=simplified.vertex_counts.astype(np.int32),
            outline=coordinates_column(simplified, members),
        )

    return simplify_polygon
