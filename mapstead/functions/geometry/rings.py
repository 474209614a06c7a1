"""Assembly of valid polygons from directed edges that have the interior on their left."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapstead.functions import ragged
from mapstead.functions.batch import BINARY, arrow_batch_udf
from mapstead.functions.geometry import segments, wkb
from mapstead.functions.geometry.describe import EDGE_TYPE
from mapstead.functions.geometry.shapes import POLYGON, Edges, Shapes


def find_enclosing_rings(shapes: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Return (ring, enclosing ring) index pairs within each row. Assumes rings do not cross."""
    first_edges = shapes.edges.take(ragged.changes(shapes.edges.path))
    hits = segments.cast_rays_east(
        shapes.edges, first_edges.row, *first_edges.midpoints()
    )
    ray, edge, crosses, _ = map(np.concatenate, zip(*hits))
    inner = first_edges.path[ray[crosses]]
    outer = shapes.edges.path[edge[crosses]]
    pair_codes, pair_idx = ragged.factorize(inner, outer)
    pair_idx = pair_idx[
        (np.bincount(pair_codes) % 2 == 1) & (inner[pair_idx] != outer[pair_idx])
    ]
    return inner[pair_idx], outer[pair_idx]


def _link_edges(edges: Edges) -> tuple[list, list, list]:
    """Return each edge's start node, end node and next edge (the sharpest left turn)."""
    count = len(edges.row)
    x = np.concatenate((edges.x0, edges.x1))
    y = np.concatenate((edges.y0, edges.y1))
    node, _ = ragged.factorize(np.tile(edges.row, 2), x, y)
    sort_key = node + 1j * np.arctan2(np.roll(y, count) - y, np.roll(x, count) - x)
    outgoing = np.argsort(sort_key[:count])
    clockwise = np.searchsorted(sort_key[outgoing], sort_key[count:]) - 1
    start, stop = (
        np.searchsorted(node[outgoing], node[count:], side)
        for side in ("left", "right")
    )
    next_edge = outgoing[np.where(clockwise >= start, clockwise, stop - 1)]
    return node[:count].tolist(), node[count:].tolist(), next_edge.tolist()


def _trace_rings(edges: Edges) -> list[list[int]]:
    """Traverse the linked edges, closing a ring whenever the current path revisits a node."""
    start, end, next_edge = _link_edges(edges)
    rings, visited = [], [False] * len(start)
    for edge in range(len(start)):
        path, position, node = [], {}, start[edge]
        while not visited[edge] and start[edge] == node:
            visited[edge], position[node], node = True, len(path), end[edge]
            path.append(edge)
            if node in position:
                rings.append(path[position[node] :])
                del path[position[node] :]
                for ring_edge in rings[-1]:
                    del position[start[ring_edge]]
            edge = next_edge[edge]
    return rings


def assemble_polygons(edges: Edges, num_rows: int) -> Shapes:
    """Build one (multi)polygon per row. Clockwise rings become holes of the smallest enclosing shell."""
    cycles = _trace_rings(edges)
    vertices = np.array(
        [edge for cycle in cycles for edge in (*cycle, cycle[0])], dtype=np.int64
    )
    size = np.array([len(cycle) + 1 for cycle in cycles], dtype=np.int64)
    row = edges.row[vertices[ragged.offsets(size)[:-1]]]
    placeholder = np.zeros(len(size), dtype=bool)
    row_fields = np.full(num_rows, POLYGON), np.zeros(num_rows, dtype=bool)
    rings = Shapes(
        *row_fields,
        row,
        placeholder,
        placeholder,
        size,
        edges.x0[vertices],
        edges.y0[vertices]
    )

    area = rings.signed_areas()
    inner, outer = find_enclosing_rings(rings)
    order = np.flatnonzero((area[inner] < 0) & (area[outer] > 0))
    order = order[np.lexsort((area[outer[order]], inner[order]))]
    smallest_enclosing = order[ragged.changes(inner[order])]
    shell = np.where(area > 0, np.arange(len(area)), -1)
    shell[inner[smallest_enclosing]] = outer[smallest_enclosing]

    order = np.lexsort((area < 0, shell, row))
    rings = replace(rings, hole=area < 0).keep_paths(order[shell[order] >= 0])
    shell_counts = np.bincount(rings.row[~rings.hole], minlength=num_rows)
    member = np.cumsum(~rings.hole) - 1 - ragged.offsets(shell_counts)[rings.row]
    return replace(rings, multi=shell_counts > 1, member=member)


@arrow_batch_udf(BINARY)
def polygon_from_edges(edge_lists: pa.Array) -> pa.Array:
    """Return the polygon to the left of each edge list as WKB. Edges must meet only at endpoints."""
    row = pc.list_parent_indices(edge_lists).to_numpy()
    flat_edges = edge_lists.flatten()
    edges = Edges(
        row, row, *(flat_edges.field(name).to_numpy() for name in EDGE_TYPE.names)
    )
    return wkb.encode(assemble_polygons(edges, len(edge_lists)))
