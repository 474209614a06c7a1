"""Clipping and MVT command encoding of geometries for each tile in a block of tiles."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mapstead.functions import ragged
from mapstead.functions.batch import BINARY, INT, arrow_struct_type
from mapstead.functions.geometry import wkb
from mapstead.functions.geometry.shapes import LINE, POINT, Shapes
from mapstead.functions.geometry.simplify import simplify
from mapstead.functions.mvt import EXTENT, concat_by_group, encode_varints
from mapstead.functions.portions import split_batches, row_bytes
from mapstead.functions.tiles import MAX_LATITUDE

# Clipping buffer around each tile and simplification tolerance, both in tile units.
BUFFER, TOLERANCE = 64, 2.0

# Block size and successive split sizes, in tiles per side. Splitting in stages limits vertices per clip.
BLOCK_TILES = 32
SPLIT_STEPS = (4, 1)

# MVT geometry command IDs.
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7

TILE_GEOMETRY_TYPE = arrow_struct_type(
    tile_x=INT, tile_y=INT, vertex_count=INT, commands=BINARY
)


class _TilePieces(NamedTuple):
    """Shapes in tile units, each with its source row (``owner``) and north-west tile (``corner``)."""

    shapes: Shapes
    owner: np.ndarray
    corner: np.ndarray


def _clip(shapes: Shapes, axis: int, limit: np.ndarray, sign: int) -> Shapes:
    """Clip each row to the half-plane above (``sign`` 1) or below (-1) its limit on one axis."""
    clip_coord, other_coord = (shapes.y, shapes.x) if axis else (shapes.x, shapes.y)
    limit = np.repeat(limit, shapes.vertex_counts)
    inside = sign * (clip_coord - limit) >= 0
    if inside.all():
        return shapes
    end_idx = np.flatnonzero(
        ragged.changes(inside) & ~ragged.changes(shapes.vertex_path)
    )
    fraction = (limit[end_idx] - clip_coord[end_idx - 1]) / (
        clip_coord[end_idx] - clip_coord[end_idx - 1]
    )
    keep = np.insert(inside, end_idx, True)
    other_coord = np.insert(
        other_coord,
        end_idx,
        other_coord[end_idx - 1] + fraction * np.diff(other_coord)[end_idx - 1],
    )[keep]
    clip_coord = np.insert(clip_coord, end_idx, limit[end_idx])[keep]
    path = np.insert(shapes.vertex_path, end_idx, shapes.vertex_path[end_idx])[keep]
    entering = np.insert(np.zeros_like(inside), end_idx, inside[end_idx])[keep]

    starts = np.flatnonzero(ragged.changes(path) | (entering & ~shapes.is_ring[path]))
    path, size = path[starts], np.diff(starts, append=len(path))
    x, y = (other_coord, clip_coord) if axis else (clip_coord, other_coord)
    path_fields = shapes.row[path], shapes.member[path], shapes.hole[path], size
    return Shapes(shapes.dimension, shapes.multi, *path_fields, x, y).closed()


def _clean_snapped_shapes(shapes: Shapes) -> Shapes:
    """Drop paths made degenerate by snapping to the tile grid, and apply the MVT winding order."""
    shapes = shapes.without_doubled_vertices().oriented()
    area = shapes.signed_areas()
    dimension = shapes.dimension[shapes.row]
    member = np.cumsum(ragged.changes(shapes.row, shapes.member)) - 1
    has_area = (area != 0) & (np.bincount(member, area)[member] > 0)
    has_length = (dimension == LINE) & (shapes.size > 1)
    return shapes.keep_paths(has_area | has_length | (dimension == POINT))


def _commands(shapes: Shapes) -> pa.Array:
    """Encode each row's geometry commands and zigzag-encoded coordinate deltas as packed varints."""
    shapes = shapes.keep_vertices(
        ~ragged.indices_to_mask(shapes.last[shapes.is_ring], len(shapes.x))
    )
    row = shapes.row[shapes.vertex_path]
    has_edges = shapes.size > 1
    command_ints = np.full((len(row), 4), -1)
    for slot, axis in (1, shapes.x), (2, shapes.y):
        delta = np.where(ragged.changes(row), axis, np.diff(axis, prepend=0)).astype(
            np.int64
        )
        command_ints[:, slot] = (delta << 1) ^ (delta >> 63)
    command_ints[ragged.changes(row), 0] = (
        shapes.vertex_counts[shapes.usable] << 3 | MOVE_TO
    )
    command_ints[shapes.first[has_edges], 0] = 1 << 3 | MOVE_TO
    command_ints[shapes.first[has_edges] + 1, 0] = (
        shapes.size[has_edges] - 1
    ) << 3 | LINE_TO
    command_ints[shapes.last[shapes.is_ring], 3] = 1 << 3 | CLOSE_PATH

    vertex, slot = np.nonzero(command_ints >= 0)
    return concat_by_group(
        row[vertex], encode_varints(command_ints[vertex, slot]), len(shapes)
    )


def _split_into_strips(
    pieces: Iterable[_TilePieces],
    tiles_per_axis: np.ndarray,
    axis: int,
    span: int,
    step: int,
) -> Iterator[_TilePieces]:
    """Split pieces of ``span`` tiles on one axis into strips of ``step`` tiles, in bounded chunks."""
    for shapes, source_row, corner in pieces:
        low, high = np.nan_to_num(shapes.envelopes[[axis, axis + 2]])
        max_tile = np.minimum(corner[axis] + span, tiles_per_axis[source_row]) - 1
        first = (
            np.maximum((low - BUFFER) // EXTENT, corner[axis]).astype(np.int64) // step
        )
        last = np.minimum((high + BUFFER) // EXTENT, max_tile).astype(np.int64) // step
        shape_indices, strip_indices = ragged.expand_ranges(
            first, np.maximum(last - first + 1, 0) * shapes.usable
        )
        for chunk in ragged.chunk_slices(
            shapes.vertex_counts[shape_indices] * wkb.VERTEX_BYTES
        ):
            shape_idx = shape_indices[chunk]
            strip_idx = strip_indices[chunk]
            strips = _clip(
                shapes.take(shape_idx), axis, strip_idx * step * EXTENT - BUFFER, 1
            )
            strips = _clip(strips, axis, (strip_idx + 1) * step * EXTENT + BUFFER, -1)
            strip_corner = corner[:, shape_idx]
            strip_corner[axis] = strip_idx * step
            yield _TilePieces(strips, source_row[shape_idx], strip_corner)


def _clip_to_tiles(blocks: pa.RecordBatch) -> Iterable[_TilePieces]:
    """Project and simplify each row's geometry, then clip it to each candidate tile in its block."""
    shapes = wkb.decode(blocks["geometry"])
    tiles_per_axis = 2 ** blocks["zoom"].to_numpy().astype(np.int64)
    scale = np.repeat(tiles_per_axis * EXTENT, shapes.vertex_counts)
    northing = np.arcsinh(
        np.tan(np.radians(np.clip(shapes.y, -MAX_LATITUDE, MAX_LATITUDE)))
    )
    shapes = replace(
        shapes, x=(shapes.x + 180) / 360 * scale, y=(1 - northing / np.pi) / 2 * scale
    )

    corner = (
        np.array((blocks["block_x"].to_numpy(), blocks["block_y"].to_numpy()))
        * BLOCK_TILES
    )
    pieces = [_TilePieces(simplify(shapes, TOLERANCE), np.arange(len(shapes)), corner)]
    for span, step in pairwise((BLOCK_TILES, *SPLIT_STEPS)):
        for axis in 0, 1:
            pieces = _split_into_strips(pieces, tiles_per_axis, axis, span, step)
    return pieces


def tile_drawings(
    batches: Iterable[pa.RecordBatch], carried: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Simplify, clip and encode each geometry for the tiles in its block, skipping empty results.

    Input rows have ``geometry``, ``zoom``, ``block_x`` and ``block_y``. Output rows have the
    ``carried`` pass-through columns followed by the ``TILE_GEOMETRY_TYPE`` fields. One row can
    fan out to a thousand tiles, so results are streamed.
    """
    for blocks in split_batches(batches):
        passthrough = blocks.select(carried)
        passthrough_bytes = row_bytes(passthrough)
        for shapes, source_row, corner in _clip_to_tiles(blocks):
            west, north = np.repeat(corner * EXTENT, shapes.vertex_counts, axis=1)
            x = np.rint(shapes.x - west)
            y = np.rint(shapes.y - north)
            shapes = _clean_snapped_shapes(replace(shapes, x=x, y=y))
            int_columns = np.array((*corner, shapes.vertex_counts), dtype=np.int32)
            tile_geometries = pa.record_batch(
                [*int_columns, _commands(shapes)], TILE_GEOMETRY_TYPE.names
            )
            tile_geometries = tile_geometries.filter(shapes.usable)
            source_row = source_row[shapes.usable]
            for chunk in ragged.chunk_slices(passthrough_bytes[source_row]):
                columns = [
                    *passthrough.take(source_row[chunk]).columns,
                    *tile_geometries[chunk].columns,
                ]
                yield pa.record_batch(columns, [*carried, *TILE_GEOMETRY_TYPE.names])
