"""A batch of decoded geometries as flat coordinate arrays."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from mapstead.functions import ragged

POINT, LINE, POLYGON = 0, 1, 2


class Edges(NamedTuple):
    """Line segments, each with its batch row index and path index."""

    row: np.ndarray
    path: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    def take(self, selector: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        selector = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Edges(*(column[selector] for column in self))

    def with_length(self) -> "Edges":
        """Filter out zero-length edges."""
        return self.take((self.x0 != self.x1) | (self.y0 != self.y1))

    def flipped(self, mask: np.ndarray) -> "Edges":
        """Return the edges with their direction reversed where ``mask`` is true."""
        swaps = (
            (self.x1, self.x0),
            (self.y1, self.y0),
            (self.x0, self.x1),
            (self.y0, self.y1),
        )
        return Edges(
            self.row, self.path, *(np.where(mask, new, old) for new, old in swaps)
        )

    def boxes(self) -> tuple[np.ndarray, ...]:
        """Return each edge's bounding box as xmin, ymin, xmax and ymax arrays."""
        axes = (self.x0, self.x1), (self.y0, self.y1)
        return tuple(
            ufunc(*axis) for ufunc in (np.minimum, np.maximum) for axis in axes
        )

    def near(self, windows: np.ndarray) -> "Edges":
        """Select the edges whose bounding box overlaps their row's window."""
        xmin, ymin, xmax, ymax = self.boxes()
        west, south, east, north = (bound[self.row] for bound in windows)
        return self.take(
            (xmax >= west) & (xmin <= east) & (ymax >= south) & (ymin <= north)
        )

    def lengths(self) -> np.ndarray:
        """Return the planar length of each edge."""
        return np.hypot(self.x1 - self.x0, self.y1 - self.y0)

    def midpoints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the x and y coordinates of each edge's midpoint."""
        return (self.x0 + self.x1) / 2, (self.y0 + self.y1) / 2


@dataclass(frozen=True)
class Shapes:
    """Geometries stored as paths, each the vertex sequence of a point, a line or a closed ring.

    ``dimension`` and ``multi`` have one value per row, ``row`` to ``size`` one per path, and ``x``
    and ``y`` one per vertex. Paths are ordered by row. An unusable geometry has no paths.
    """

    dimension: np.ndarray
    multi: np.ndarray
    row: np.ndarray
    member: np.ndarray
    hole: np.ndarray
    size: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def __len__(self) -> int:
        return len(self.dimension)

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each path's first vertex."""
        return ragged.offsets(self.size)[:-1]

    @cached_property
    def last(self) -> np.ndarray:
        """Index of each path's last vertex."""
        return self.first + self.size - 1

    @cached_property
    def vertex_path(self) -> np.ndarray:
        """Path index of each vertex."""
        return np.repeat(np.arange(len(self.size)), self.size)

    @cached_property
    def is_ring(self) -> np.ndarray:
        """Whether each path is a polygon ring."""
        return self.dimension[self.row] == POLYGON

    @cached_property
    def is_open_ring(self) -> np.ndarray:
        """Whether each path is a ring whose first and last vertices differ."""
        x = self.x
        y = self.y
        first = self.first
        last = self.last
        return self.is_ring & ((x[first] != x[last]) | (y[first] != y[last]))

    @cached_property
    def path_counts(self) -> np.ndarray:
        """Number of paths per row."""
        return np.bincount(self.row, minlength=len(self))

    @cached_property
    def vertex_counts(self) -> np.ndarray:
        """Number of vertices per row."""
        return np.bincount(self.row, self.size, len(self)).astype(np.int64)

    @cached_property
    def usable(self) -> np.ndarray:
        """Whether each row has at least one path."""
        return self.path_counts > 0

    @cached_property
    def envelopes(self) -> np.ndarray:
        """Four arrays with each row's xmin, ymin, xmax and ymax; NaN for unusable rows."""
        starts = ragged.offsets(self.vertex_counts)[:-1][self.usable]
        envelopes = np.full((4, len(self)), np.nan)
        envelopes[:, self.usable] = [
            ufunc.reduceat(axis, starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in (self.x, self.y)
        ]
        return envelopes

    @cached_property
    def edges(self) -> Edges:
        """Segments between consecutive vertices. A point becomes a zero-length segment."""
        path, start = ragged.expand_ranges(self.first, np.maximum(self.size - 1, 1))
        end = start + (self.size > 1)[path]
        return Edges(
            self.row[path], path, self.x[start], self.y[start], self.x[end], self.y[end]
        )

    def take(self, rows: np.ndarray) -> "Shapes":
        """Select rows by index. Indices may repeat."""
        row, paths = ragged.expand_ranges(
            ragged.offsets(self.path_counts)[rows], self.path_counts[rows]
        )
        selected = self.keep_paths(paths)
        return replace(
            selected, dimension=self.dimension[rows], multi=self.multi[rows], row=row
        )

    def keep_paths(self, selector: np.ndarray) -> "Shapes":
        """Select paths by index array or boolean mask, preserving all rows."""
        _, vertices = ragged.expand_ranges(self.first[selector], self.size[selector])
        path_fields = (
            self.row[selector],
            self.member[selector],
            self.hole[selector],
            self.size[selector],
        )
        return Shapes(
            self.dimension, self.multi, *path_fields, self.x[vertices], self.y[vertices]
        )

    def keep_vertices(self, mask: np.ndarray) -> "Shapes":
        """Select vertices by boolean mask, dropping empty paths but preserving all rows."""
        size = np.add.reduceat(mask, self.first, dtype=np.int64)
        non_empty = size > 0
        path_fields = (
            self.row[non_empty],
            self.member[non_empty],
            self.hole[non_empty],
            size[non_empty],
        )
        return Shapes(
            self.dimension, self.multi, *path_fields, self.x[mask], self.y[mask]
        )

    def closed(self) -> "Shapes":
        """Return the shapes with each open ring closed by appending its first vertex."""
        insert_at = self.last[self.is_open_ring] + 1
        first = self.first[self.is_open_ring]
        x, y = (np.insert(axis, insert_at, axis[first]) for axis in (self.x, self.y))
        return replace(self, size=self.size + self.is_open_ring, x=x, y=y)

    def without_doubled_vertices(self) -> "Shapes":
        """Return the shapes with consecutive duplicate vertices removed."""
        return self.keep_vertices(ragged.changes(self.vertex_path, self.x, self.y))

    def local_edges(self) -> Edges:
        """Return edges relative to their path's first vertex, to preserve precision for tiny areas."""
        edges = self.edges
        x = self.x[self.first][edges.path]
        y = self.y[self.first][edges.path]
        return Edges(
            edges.row,
            edges.path,
            edges.x0 - x,
            edges.y0 - y,
            edges.x1 - x,
            edges.y1 - y,
        )

    def signed_areas(self) -> np.ndarray:
        """Return each ring's shoelace area, positive if counter-clockwise; 0 for other paths."""
        _, path, x0, y0, x1, y1 = self.local_edges()
        return (
            ragged.sum_by_group(path, x0 * y1 - x1 * y0, len(self.size))
            / 2
            * self.is_ring
        )

    def oriented(self) -> "Shapes":
        """Return the shapes with outer rings counter-clockwise and holes clockwise."""
        area = self.signed_areas()
        needs_reversal = np.where(self.hole, area > 0, area < 0)[self.vertex_path]
        order = np.arange(len(self.x))
        order = np.where(
            needs_reversal, (self.first + self.last)[self.vertex_path] - order, order
        )
        return replace(self, x=self.x[order], y=self.y[order])


def rectangles(
    xmin: np.ndarray, ymin: np.ndarray, xmax: np.ndarray, ymax: np.ndarray
) -> Shapes:
    """Build one rectangular polygon per bounding box."""
    count = len(xmin)
    return Shapes(
        dimension=np.full(count, POLYGON),
        multi=np.zeros(count, dtype=bool),
        row=np.arange(count),
        member=np.zeros(count, dtype=np.int64),
        hole=np.zeros(count, dtype=bool),
        size=np.full(count, 5),
        x=np.column_stack((xmin, xmax, xmax, xmin, xmin)).ravel(),
        y=np.column_stack((ymin, ymin, ymax, ymax, ymin)).ravel(),
    )
