"""Naive, non-vectorized geometry routines used as a reference implementation in tests."""

import math
import struct
import unicodedata
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = 111195.08
GEOMETRY_TYPES = (
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

# Below this edge count, areas are computed with exact rational arithmetic.
MAX_EXACT_EDGES = 500


@dataclass
class Shape:
    """A geometry stored as a WKB type code and members, each a list of (x, y) paths."""

    code: int
    members: list

    @property
    def dimension(self):
        return (self.code - 1) % 3

    @cached_property
    def paths(self):
        return [path for member in self.members for path in member if path]

    @cached_property
    def vertices(self):
        return [vertex for path in self.paths for vertex in path]

    @cached_property
    def edges(self):
        return [
            edge for p in self.paths for edge in pairwise(p if len(p) > 1 else p * 2)
        ]

    @cached_property
    def edge_boxes(self):
        return list(map(box_around, self.edges))

    @cached_property
    def envelope(self):
        return box_around(self.vertices)

    def wkb(self, byte_order="<"):
        data = struct.pack(byte_order + "BI", byte_order == "<", self.code)
        if self.code > 3:
            parts = (
                Shape(self.code - 3, [m]).wkb("<>"[n % 2])
                for n, m in enumerate(self.members)
            )
            return (
                data
                + struct.pack(byte_order + "I", len(self.members))
                + b"".join(parts)
            )
        if self.code == 3:
            data += struct.pack(byte_order + "I", len(self.members[0]))
        for path in self.members[0]:
            data += struct.pack(byte_order + "I", len(path)) if self.code > 1 else b""
            data += b"".join(struct.pack(byte_order + "dd", *vertex) for vertex in path)
        return data


def point(x, y):
    return Shape(1, [[[(x, y)]]])


def line(*vertices):
    return Shape(2, [[list(vertices)]])


def polygon(*rings):
    return Shape(3, [[[*ring, ring[0]] for ring in rings]])


def corners(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]


def rectangle(*bbox):
    return polygon(corners(*bbox))


def multi(*shapes):
    return Shape(shapes[0].code + 3, [shape.members[0] for shape in shapes])


def _parse_wkb(data, offset):
    byte_order = {0: ">", 1: "<"}[data[offset]]

    def read_values(fmt):
        nonlocal offset
        values = struct.unpack_from(byte_order + fmt, data, offset)
        offset += struct.calcsize(byte_order + fmt)
        return values

    def read_path():
        return [read_values("dd") for _ in range(read_values("I")[0])]

    _, code = read_values("BI")
    if code in (4, 5, 6):
        members = []
        for _ in range(read_values("I")[0]):
            member, offset = _parse_wkb(data, offset)
            members += {code - 3: member.members}[member.code]
        return Shape(code, members), offset
    readers = {
        1: lambda: [[read_values("dd")]],
        2: lambda: [read_path()],
        3: lambda: [read_path() for _ in range(read_values("I")[0])],
    }
    return Shape(code, [readers[code]()]), offset


def parse(data):
    """Parse WKB into (status, shape). The shape is None unless the status is ``ok``."""
    if data is None:
        return "missing", None
    try:
        shape, end = _parse_wkb(data, 0)
    except (struct.error, LookupError):
        return "malformed", None
    paths = [path for member in shape.members for path in member]
    if (
        end != len(data)
        or (shape.dimension == 1 and any(len(p) == 1 for p in paths))
        or (shape.dimension == 2 and any(len(p) < 4 or p[0] != p[-1] for p in paths))
    ):
        return "malformed", None
    if not shape.vertices or (
        shape.code == 1 and all(map(math.isnan, shape.vertices[0]))
    ):
        return "empty", None
    if not all(is_valid_lon_lat(*vertex) for vertex in shape.vertices):
        return "out_of_range", None
    return "ok", shape


def is_valid_lon_lat(x, y):
    return x is not None and y is not None and -180 <= x <= 180 and -90 <= y <= 90


def box_around(vertices):
    xs, ys = zip(*vertices)
    return min(xs), min(ys), max(xs), max(ys)


def union_bbox(bboxes):
    west, south, east, north = zip(*bboxes)
    return min(west), min(south), max(east), max(north)


def boxes_overlap(a, b):
    return a[2] >= b[0] and a[0] <= b[2] and a[3] >= b[1] and a[1] <= b[3]


def bbox_centre(bbox):
    return (bbox[0] + bbox[2]) / 2, (bbox[1] + bbox[3]) / 2


def orientation(a, b, c):
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, vertex) for vertex in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _max_orientation_product(e, f):
    for axis in 1, 0:
        a = e[0][axis]
        b = e[1][axis]
        c = f[0][axis]
        d = f[1][axis]
        if max(a, b) < min(c, d) or max(c, d) < min(a, b):
            return 1
    return max(
        orientation(*e, f[0]) * orientation(*e, f[1]),
        orientation(*f, e[0]) * orientation(*f, e[1]),
    )


def edges_intersect(e, f):
    return _max_orientation_product(e, f) <= 0


def edges_cross(e, f):
    return e[0] not in f and e[1] not in f and _max_orientation_product(e, f) < 0


def find_edges_near_bbox(shape, bbox):
    return [
        edge
        for edge, edge_bbox in zip(shape.edges, shape.edge_boxes)
        if boxes_overlap(edge_bbox, bbox)
    ]


def covers_position(shape, position):
    """Return whether a position lies on a shape or inside it, using the even-odd rule."""
    x, y = position
    if not boxes_overlap(shape.envelope, (x, y, x, y)):
        return False
    inside = False
    for a, b in shape.edges:
        if a[1] <= y <= b[1] or b[1] <= y <= a[1]:
            if edges_intersect((a, b), (position, position)):
                return True
            if (a[1] > y) != (b[1] > y):
                inside ^= (orientation(a, b, position) > 0) == (b[1] > a[1])
    return inside and shape.dimension == 2


def intersects(a, b):
    if not boxes_overlap(a.envelope, b.envelope):
        return False
    if any(covers_position(b, path[0]) for path in a.paths):
        return True
    if a.dimension == 0:
        return False
    candidate_edges = find_edges_near_bbox(b, a.envelope)
    return any(covers_position(a, path[0]) for path in b.paths) or any(
        edges_intersect(e, f)
        for e in find_edges_near_bbox(a, b.envelope)
        for f in candidate_edges
    )


def find_crossing_pairs(edges):
    """Yield the index pairs of edges that cross."""
    order = sorted(range(len(edges)), key=lambda n: min(edges[n])[0])
    for rank, first in enumerate(order):
        for second in map(order.__getitem__, range(rank + 1, len(order))):
            if min(edges[second])[0] > max(edges[first])[0]:
                break
            if edges_cross(edges[first], edges[second]):
                yield first, second


def _intersection_fraction(e, f):
    return orientation(*f, e[0]) / (orientation(*f, e[0]) - orientation(*f, e[1]))


def _interpolate(edge, fraction):
    return tuple(
        Fraction(a) + fraction * (Fraction(b) - Fraction(a)) for a, b in zip(*edge)
    )


def area(shapes, combine=all):
    """Compute the polygons' intersection (``all``) or union (``any``) area by horizontal scan lines."""
    ymins, ymaxs = zip(*((shape.envelope[1], shape.envelope[3]) for shape in shapes))
    ymin, ymax = (
        (max(ymins), min(ymaxs)) if combine is all else (min(ymins), max(ymaxs))
    )
    scan_bbox = (-math.inf, ymin, math.inf, ymax)
    shape_edges = [
        (n, edge)
        for n, shape in enumerate(shapes)
        for edge in find_edges_near_bbox(shape, scan_bbox)
    ]
    edges = [edge for _, edge in shape_edges]
    numeric_type = Fraction if len(edges) < MAX_EXACT_EDGES else float
    slab_bounds = {y for edge in edges for _, y in edge}
    slab_bounds |= {
        _interpolate(edges[i], _intersection_fraction(edges[i], edges[j]))[1]
        for i, j in find_crossing_pairs(edges)
    }
    slab_bounds = sorted({numeric_type(y) for y in slab_bounds if ymin <= y <= ymax})

    slab_crossings = [[] for _ in slab_bounds]
    for n, edge in shape_edges:
        (y0, x0), (y1, x1) = sorted((numeric_type(y), numeric_type(x)) for x, y in edge)
        for slab in range(
            bisect_left(slab_bounds, y0), bisect_right(slab_bounds, y1) - 1
        ):
            y = (slab_bounds[slab] + slab_bounds[slab + 1]) / 2
            slab_crossings[slab].append((x0 + (y - y0) / (y1 - y0) * (x1 - x0), n))
    total = 0.0
    for (south, north), crossings in zip(pairwise(slab_bounds), slab_crossings):
        inside = [False] * len(shapes)
        for (west, n), (east, _) in pairwise(sorted(crossings)):
            inside[n] = not inside[n]
            total += float((east - west) * (north - south)) * combine(inside)
    return total


def length(shape, within=None):
    """Return a shape's planar length, optionally clipped to a polygon (boundary included)."""
    if within is None:
        return sum(math.dist(*edge) for edge in shape.edges)
    total = 0.0
    for e in (edge for edge in shape.edges if edge[0] != edge[1]):
        axis, splits = e[0][0] == e[1][0], {Fraction(0), Fraction(1)}
        start, end = (Fraction(vertex[axis]) for vertex in e)
        for f in find_edges_near_bbox(within, box_around(e)):
            splits |= {_intersection_fraction(e, f)} if edges_cross(e, f) else set()
            splits |= {
                (Fraction(v[axis]) - start) / (end - start)
                for v in f
                if edges_intersect(e, (v, v))
            }
        covered_fractions = (
            b - a
            for a, b in pairwise(sorted(splits))
            if covers_position(within, _interpolate(e, (a + b) / 2))
        )
        total += float(sum(covered_fractions)) * math.dist(*e)
    return total


def size(shape, within=None):
    if shape.dimension == 1:
        return length(shape, within)
    return area([shape, within] if within else [shape])


def shoelace(ring):
    return sum(orientation(ring[0], a, b) for a, b in pairwise(ring)) / 2


def signed_rings(shape):
    """Return (ring, sign) pairs, with 1 for exterior rings and -1 for holes."""
    members = shape.members if shape.dimension == 2 else ()
    return [
        (ring, -1 if n else 1) for member in members for n, ring in enumerate(member)
    ]


def area_m2(shape):
    def project_equal_area(ring):
        return [(x, math.sin(math.radians(y))) for x, y in ring]

    total = sum(
        sign * abs(shoelace(project_equal_area(ring)))
        for ring, sign in signed_rings(shape)
    )
    return math.radians(total) * EARTH_RADIUS_M**2


def haversine_m(a, b):
    sin_half_dlon, sin_half_dlat = (
        math.sin(math.radians(q - p) / 2) for p, q in zip(a, b)
    )
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(
            min(1, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def length_m(shape):
    return sum(haversine_m(*edge) for edge in shape.edges)


def gap(position, edge, x_scale=1.0):
    """Return the planar distance from a position to an edge, with x scaled by ``x_scale``."""
    a, b = (complex((x - position[0]) * x_scale, y - position[1]) for x, y in edge)
    return abs(a) if a == b else abs(a + (b - a) * min(1, max(0, (-a / (b - a)).real)))


def distance_m(shape, position, limit):
    """Return the local planar distance to a shape in metres, or infinity if well beyond ``limit``."""
    (x, y), (west, south, east, north) = position, shape.envelope
    x_scale = math.cos(math.radians(y))
    if (
        max((west - x) * x_scale, (x - east) * x_scale, south - y, y - north)
        * METRES_PER_DEGREE
        > 2 * limit
    ):
        return math.inf
    if covers_position(shape, position):
        return 0.0
    return METRES_PER_DEGREE * min(gap(position, edge, x_scale) for edge in shape.edges)


def normalize_text(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().split())


def groups(nodes, edges):
    """Return the connected components, each as a sorted list of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [
        sorted(members)
        for node, members in component_by_node.items()
        if members[0] == node
    ]
