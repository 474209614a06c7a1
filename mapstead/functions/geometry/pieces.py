"""Subdivide large or complex shapes into grid pieces that are locally equivalent to the original.

A piece keeps the original vertices around one cell and collapses the rest. No new coordinates are
computed, so exact predicates within the piece's window give the same result as on the whole shape.
The window extends a quarter of a cell beyond its cell to the north and east. It therefore contains
any finer-level box whose south-west corner is in the cell, and such a box needs only that piece.
"""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mapstead.functions import cells, ragged
from mapstead.functions.batch import (
    BINARY,
    INT,
    LONG,
    arrow_batch_udf,
    arrow_struct_type,
)
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.describe import ENVELOPE_TYPE, envelope_column
from mapstead.functions.geometry.shapes import POLYGON, Shapes
from mapstead.functions.sphere import METRES_PER_DEGREE

# Vertex count above which a piece is subdivided further. The threshold is doubled for whole shapes.
MAX_PIECE_VERTICES = 64

# Lines and boundaries are subdivided to at least this level (half-degree cells). A long line then
# joins only with nearby rows, and most probes inside a large polygon need no exact test.
COARSEST_OUTLINE_LEVEL = 5

# Includes the piece's grid cell (null for a whole shape) and the range of probe levels it matches.
PIECE_TYPE = arrow_struct_type(
    dimension=INT,
    envelope=ENVELOPE_TYPE,
    geometry=BINARY,
    _level=INT,
    _column=LONG,
    _row=LONG,
    _coarsest=INT,
    _finest=INT,
)


def _should_subdivide(
    shapes: Shapes, level: np.ndarray, max_vertices: int
) -> np.ndarray:
    return (shapes.vertex_counts > max_vertices) | (level < COARSEST_OUTLINE_LEVEL)


def _trim_to_band(
    shapes: Shapes, axis: int, low: np.ndarray, high: np.ndarray
) -> Shapes:
    """Collapse each run of vertices beyond the same side of a band to its first and last vertex."""
    coords = (shapes.x, shapes.y)[axis]
    side = (coords > np.repeat(high, shapes.vertex_counts)).astype(np.int8)
    side -= coords < np.repeat(low, shapes.vertex_counts)
    side_changes = side[1:] != side[:-1]
    side_changes[shapes.last[:-1]] = False
    keep = side == 0
    keep[1:] |= side_changes
    keep[:-1] |= side_changes
    keep[shapes.first] = keep[shapes.last] = np.logical_or.reduceat(keep, shapes.first)
    return shapes.keep_vertices(keep)


def _split_into_bands(
    shapes: Shapes, axis: int, parent, width, pad_low, pad_high
) -> tuple:
    """Trim each shape to every padded grid row or column it overlaps within its parent cell."""
    low, high = np.nan_to_num(shapes.envelopes[[axis, axis + 2]])
    first, last = np.floor([(low - pad_high) / width, (high + pad_low) / width]).astype(
        np.int64
    )
    if parent is not None:
        first = np.maximum(first, parent * cells.SPLIT_FACTOR)
        last = np.minimum(last, (parent + 1) * cells.SPLIT_FACTOR - 1)
    source_idx, cell = ragged.expand_ranges(
        first, np.maximum(last - first + 1, 0) * shapes.usable
    )
    start = cell * width[source_idx]
    end = (cell + 1) * width[source_idx]
    window = np.array((start - pad_low[source_idx], end + pad_high[source_idx]))
    return (
        _trim_to_band(shapes.take(source_idx), axis, *window),
        source_idx,
        cell,
        window,
    )


def _subdivide(
    shapes: Shapes, column, row, level, widest_probe: float, buffer_deg: float
) -> tuple:
    """Split shapes into cells at ``level``, restricted to their parent cell if they have one."""
    width = cells.width(level)
    margin = 1.001 * np.minimum(width / cells.SPLIT_FACTOR, widest_probe) + 1e-9
    buffer_y = np.full(len(shapes), buffer_deg)
    bands, source_idx, row, y_bounds = _split_into_bands(
        shapes, 1, row, width, buffer_y, buffer_y + margin
    )
    buffer_x = np.minimum(
        buffer_deg / np.cos(np.radians(np.minimum(np.abs(y_bounds).max(0), 90))), 360
    )
    column = None if column is None else column[source_idx]
    parts, band_idx, column, x_bounds = _split_into_bands(
        bands, 0, column, width[source_idx], buffer_x, buffer_x + margin[source_idx]
    )
    windows = np.array(
        (x_bounds[0], y_bounds[0, band_idx], x_bounds[1], y_bounds[1, band_idx])
    )
    return parts, source_idx[band_idx], column, row[band_idx], windows


def _find_interior_windows(
    shapes: Shapes, windows: np.ndarray, has_edges: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that intersect no edges and lie inside their polygon."""
    rows = np.flatnonzero(~has_edges & (shapes.dimension == POLYGON))
    inside = segments.covers_points(
        shapes.edges, rows, windows[0, rows], windows[1, rows]
    )
    return ragged.indices_to_mask(rows[inside], len(shapes))


def _build_piece_structs(shapes: Shapes, *columns: np.ndarray | pa.Array) -> pa.Array:
    """Build a ``PIECE_TYPE`` struct per row; ``columns`` supplies ``geometry`` and later fields."""
    columns = shapes.dimension, envelope_column(shapes), *columns
    arrays = [
        pa.array(values).cast(field.type) for values, field in zip(columns, PIECE_TYPE)
    ]
    return pa.StructArray.from_arrays(arrays, PIECE_TYPE.names)


def make_subdivide_udf(
    probe_levels: Collection[int], widest_probe: float, reach_m: float = 0.0
) -> Callable[..., Column]:
    """Create a UDF that subdivides a usable geometry into pieces for probes at the given levels.

    Each probe matches at most one piece: either the one in the cell containing the probe's corner,
    subdivided as finely as the probe's size allows, or the whole shape, which has no cell. A piece
    whose window is fully inside a polygon has a null geometry. ``reach_m`` buffers every window so
    that distances up to that value are also correct.
    """
    cum_levels = np.cumsum(
        ragged.indices_to_mask(list(probe_levels), cells.POINT_LEVEL + 1)
    )
    max_probe_level = max(probe_levels, default=0)
    buffer_deg = 1.001 * reach_m / METRES_PER_DEGREE

    @arrow_batch_udf(pa.list_(PIECE_TYPE))
    def pieces(geometry: pa.Array) -> pa.Array:
        shapes = wkb.decode(geometry)
        west, south, east, north = np.nan_to_num(shapes.envelopes)
        widths = cells.width(np.arange(1, cells.POINT_LEVEL))[:, None]
        level = np.sum(
            widths >= np.maximum(east - west, north - south) + 2 * buffer_deg, axis=0
        )
        needs_split = _should_subdivide(shapes, level, 2 * MAX_PIECE_VERTICES)
        max_level = np.where(needs_split, level, cells.POINT_LEVEL)
        emit_mask = shapes.usable & (cum_levels[max_level] > 0)
        null_cell = [pa.nulls(len(shapes))] * 3
        row_indices = [np.flatnonzero(emit_mask)]
        piece_arrays = [
            _build_piece_structs(
                shapes, geometry, *null_cell, np.zeros_like(level), max_level
            ).filter(emit_mask)
        ]

        input_idx = np.flatnonzero(max_level < max_probe_level)
        shapes = shapes.take(input_idx)
        column = None
        row = None
        level = level[input_idx]
        while len(shapes):
            shapes, source_idx, column, row, windows = _subdivide(
                shapes, column, row, level, widest_probe, buffer_deg
            )
            input_idx = input_idx[source_idx]
            level = level[source_idx]
            has_edges = ragged.indices_to_mask(
                shapes.edges.near(windows).row, len(shapes)
            )
            is_interior = _find_interior_windows(shapes, windows, has_edges)
            split_mask = has_edges & _should_subdivide(
                shapes, level, MAX_PIECE_VERTICES
            )
            split_mask &= (level + 1 < max_probe_level) & (
                cells.width(level + 1) > buffer_deg
            )
            max_level = np.where(split_mask, level + 1, cells.POINT_LEVEL)
            emit_mask = (has_edges | is_interior) & (
                cum_levels[max_level] > cum_levels[level]
            )
            piece_wkb = wkb.encode(
                shapes.keep_paths((emit_mask & has_edges)[shapes.row])
            )
            records = _build_piece_structs(
                shapes, piece_wkb, level, column, row, level + 1, max_level
            )
            row_indices.append(input_idx[emit_mask])
            piece_arrays.append(records.filter(emit_mask))
            shapes = shapes.take(np.flatnonzero(split_mask))
            input_idx = input_idx[split_mask]
            column = column[split_mask]
            row = row[split_mask]
            level = level[split_mask] + 1
        return ragged.list_array(
            np.concatenate(row_indices), pa.concat_arrays(piece_arrays), len(geometry)
        )

    return pieces
