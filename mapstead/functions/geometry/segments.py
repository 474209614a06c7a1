"""Exact predicates on segments and points, always evaluated within the same batch row."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from mapstead.functions import ragged
from mapstead.functions.geometry.shapes import Edges

# Relative error bound of a 2x2 determinant in double precision (Shewchuk, 1997).
DETERMINANT_ERROR = 3.4e-16

# Exceeds any coordinate range, so row * ROW_SPACING + coordinate sorts by row, then coordinate.
ROW_SPACING = 2048.0


def _to_fractions(values: np.ndarray) -> np.ndarray:
    return np.array([Fraction(value) for value in values], dtype=object)


def orientation(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return 1 where a point is left of its edge's line, -1 where right and 0 where collinear.

    The few results within the floating-point error bound are recomputed with exact fractions.
    """
    _, _, x0, y0, x1, y1 = edges
    left = (x0 - x) * (y1 - y)
    right = (y0 - y) * (x1 - x)
    side = np.sign(left - right).astype(np.int8)
    ambiguous = np.abs(left - right) < DETERMINANT_ERROR * (
        np.abs(left) + np.abs(right)
    )
    ambiguous = np.flatnonzero(ambiguous & ((x0 != x1) | (y0 != y1)))
    if ambiguous.size:
        x0, y0, x1, y1, x, y = (
            _to_fractions(column[ambiguous]) for column in (x0, y0, x1, y1, x, y)
        )
        side[ambiguous] = np.sign((x0 - x) * (y1 - y) - (y0 - y) * (x1 - x))
    return side


def on_edge(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return whether each point lies on its edge."""
    west, south, east, north = edges.boxes()
    return (
        (x >= west)
        & (x <= east)
        & (y >= south)
        & (y <= north)
        & (orientation(edges, x, y) == 0)
    )


def interval_join(
    row, low, high, value_row, value
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-row (interval, value) index pairs with low <= value <= high, in bounded chunks."""
    keys = value_row * ROW_SPACING + value
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.searchsorted(keys, row * ROW_SPACING + low, "left")
    sizes = np.searchsorted(keys, row * ROW_SPACING + high, "right") - starts
    for chunk in ragged.chunk_slices(sizes):
        i, position = ragged.expand_ranges(starts[chunk], sizes[chunk])
        i, j = i + chunk.start, order[position]
        in_range = (low[i] <= value[j]) & (value[j] <= high[i])
        yield i[in_range], j[in_range]


def _overlapping_boxes(a: Edges, b: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge index pairs whose bounding boxes overlap; each unordered pair once if ``a is b``."""
    a_west, a_south, a_east, a_north = a.boxes()
    b_west, b_south, b_east, b_north = b.boxes()
    for i, j in interval_join(a.row, a_west, a_east, b.row, b_west):
        keep = (a_south[i] <= b_north[j]) & (b_south[j] <= a_north[i])
        if a is b:
            keep &= (a_west[i] < a_west[j]) | (i < j)
        yield i[keep], j[keep]
    if a is not b:
        for j, i in interval_join(b.row, b_west, b_east, a.row, a_west):
            keep = (
                (a_south[i] <= b_north[j])
                & (b_south[j] <= a_north[i])
                & (b_west[j] < a_west[i])
            )
            yield i[keep], j[keep]


def edges_in_windows(edges: Edges, row: np.ndarray, windows: np.ndarray) -> Edges:
    """Return the edges from each window's ``row`` whose bounding box overlaps that window.

    In the result, the ``row`` field holds the window index.
    """
    window, edge = map(
        np.concatenate, zip(*_overlapping_boxes(Edges(row, row, *windows), edges))
    )
    return edges.take(edge)._replace(row=window)


class EdgeIntersections(NamedTuple):
    """Intersecting edge pairs, with flags for the second edge's endpoints collinear with the first."""

    first: np.ndarray
    second: np.ndarray
    crossing: np.ndarray
    start_in_line: np.ndarray
    end_in_line: np.ndarray


def find_intersections(a: Edges, b: Edges) -> EdgeIntersections:
    """Find all intersecting edge pairs. ``crossing`` marks intersections interior to both edges."""
    chunks = []
    for i, j in _overlapping_boxes(a, b):
        e, f = a.take(i), b.take(j)
        start_side, end_side = orientation(e, f.x0, f.y0), orientation(e, f.x1, f.y1)
        separation = np.maximum(
            start_side * end_side,
            orientation(f, e.x0, e.y0) * orientation(f, e.x1, e.y1),
        )
        chunks.append(
            [
                column[separation <= 0]
                for column in (i, j, separation < 0, start_side == 0, end_side == 0)
            ]
        )
    return EdgeIntersections(*map(np.concatenate, zip(*chunks)))


def crossing_points(
    e: Edges, f: Edges, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Compute where crossing edges intersect. ``exact`` makes the result independent of edge order."""
    columns = (*e[2:], *f[2:])
    x0, y0, x1, y1, u0, v0, u1, v1 = map(_to_fractions, columns) if exact else columns
    start_area = abs((u0 - x0) * (v1 - y0) - (v0 - y0) * (u1 - x0))
    total_area = start_area + abs((u0 - x1) * (v1 - y1) - (v0 - y1) * (u1 - x1))
    fraction = start_area / np.where(total_area == 0, 1, total_area)
    return (x0 + fraction * (x1 - x0)).astype(float), (
        y0 + fraction * (y1 - y0)
    ).astype(float)


def split(
    a: Edges, b: Edges, pairs: EdgeIntersections, exact: bool
) -> tuple[Edges, np.ndarray]:
    """Split ``a`` where it intersects ``b``, returning the ordered parts and their source edge indices."""
    crossed = pairs.first[pairs.crossing]
    points = [
        (
            crossed,
            *crossing_points(
                a.take(crossed), b.take(pairs.second[pairs.crossing]), exact
            ),
        )
    ]
    points += [(np.arange(len(a.row)), x, y) for x, y in ((a.x0, a.y0), (a.x1, a.y1))]
    for collinear, x, y in (pairs.start_in_line, b.x0, b.y0), (
        pairs.end_in_line,
        b.x1,
        b.y1,
    ):
        points.append(
            (
                pairs.first[collinear],
                x[pairs.second[collinear]],
                y[pairs.second[collinear]],
            )
        )
    edge, x, y = map(np.concatenate, zip(*points))

    source = a.take(edge)
    west, south, east, north = source.boxes()
    x, y = np.clip(x, west, east), np.clip(y, south, north)
    order = np.lexsort(
        (y * np.sign(source.y1 - source.y0), x * np.sign(source.x1 - source.x0), edge)
    )
    order = order[ragged.changes(edge[order], x[order], y[order])]
    same_edge = edge[order[:-1]] == edge[order[1:]]
    start = order[:-1][same_edge]
    end = order[1:][same_edge]
    parts = Edges(
        source.row[start], source.path[start], x[start], y[start], x[end], y[end]
    )
    return parts, edge[start]


def cast_rays_east(edges: Edges, row, x, y) -> Iterator[tuple[np.ndarray, ...]]:
    """Cast a ray east from each point and yield (point, edge, ray crosses edge, point is on edge)."""
    west, south, east, north = edges.boxes()
    for edge, point in interval_join(edges.row, south, north, row, y):
        reachable = x[point] <= east[edge]
        edge, point = edge[reachable], point[reachable]
        candidates = edges.take(edge)
        side = orientation(candidates, x[point], y[point])
        crosses = (y[point] < north[edge]) & (
            side == np.where(candidates.y1 > candidates.y0, 1, -1)
        )
        yield point, edge, crosses, (side == 0) & (x[point] >= west[edge])


def locate_points(
    edges: Edges, row: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return masks of the points enclosed by their row's edges (even-odd rule) and those on an edge."""
    crossings = np.zeros(len(x), dtype=np.int64)
    on_boundary = np.zeros(len(x), dtype=bool)
    for point, _, crosses, touches in cast_rays_east(edges, row, x, y):
        crossings += np.bincount(point[crosses], minlength=len(x))
        on_boundary[point[touches]] = True
    return crossings % 2 == 1, on_boundary


def covers_points(
    rings: Edges, row: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return whether each point lies in or on the polygon bounded by its row's ring edges."""
    return np.logical_or(*locate_points(rings, row, x, y))


def squared_distances_to_origin(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return the squared distance from the origin to each segment from (x, y) to (x + dx, y + dy)."""
    sq_length = dx * dx + dy * dy
    fraction = np.clip(-(x * dx + y * dy) / np.where(sq_length > 0, sq_length, 1), 0, 1)
    return (x + fraction * dx) ** 2 + (y + fraction * dy) ** 2
