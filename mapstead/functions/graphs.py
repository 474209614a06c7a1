"""Task-local algorithms that graph operators run on a bounded subset of the edges."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _union_find(links: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find, merging each link's higher root into its lower until convergence."""
    nodes = pa.concat_arrays(links["a"].chunks + links["b"].chunks).dictionary_encode()
    a, b = np.split(nodes.indices.to_numpy(), 2)
    root = np.arange(len(nodes.dictionary))
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while np.any(root != root[root]):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.record_batch(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
    )


def local_components(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node and its connected component's root, per chunk of about ``max_links`` links (a, b)."""
    buffer, num_links = [], 0
    for batch in batches:
        buffer.append(batch)
        num_links += batch.num_rows
        if num_links >= max_links:
            yield _union_find(pa.Table.from_batches(buffer))
            buffer, num_links = [], 0
    if num_links:
        yield _union_find(pa.Table.from_batches(buffer))


def local_routes(arcs: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm upstream from the arcs that already have a route.

    Returns the arcs with ``distance`` and ``outlet`` set to the shortest route found in this table.
    """
    start, end, length, distance, outlet = (
        arcs[name].to_pylist()
        for name in ("start", "end", "length", "distance", "outlet")
    )
    incoming_arcs = defaultdict(list)
    for arc, node in enumerate(end):
        incoming_arcs[node].append(arc)
    queue = [route for route in zip(distance, outlet, start) if route[0] is not None]
    heapq.heapify(queue)
    while queue:
        node_distance, node_outlet, node = heapq.heappop(queue)
        for arc in incoming_arcs.pop(node, ()):
            route = length[arc] + node_distance, node_outlet
            if distance[arc] is None or route < (distance[arc], outlet[arc]):
                distance[arc], outlet[arc] = route
                heapq.heappush(queue, (*route, start[arc]))
    for name, values in ("distance", distance), ("outlet", outlet):
        column = pa.array(values, arcs[name].type)
        arcs = arcs.set_column(arcs.schema.get_field_index(name), name, column)
    return arcs
