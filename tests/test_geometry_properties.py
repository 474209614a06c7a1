"""Property-based tests of the batch geometry functions against a naive reference implementation.

Vertices lie on a small integer grid, so geometries often touch, share edges and self-intersect.
"""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapstead.functions.geometry import describe, overlay, relate
from mapstead.operators.redrawing import redrawn
from tests.support import plain

property_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)

vertices = st.tuples(*[st.integers(-4, 4).map(float)] * 2)
points = vertices.map(lambda vertex: plain.point(*vertex))
lines = st.lists(vertices, min_size=2, max_size=5).map(lambda path: plain.line(*path))
rings = st.lists(vertices, min_size=3, max_size=7)
polygons = st.lists(rings, min_size=1, max_size=2).map(
    lambda ring_list: plain.polygon(*ring_list)
)


def single_or_multi(strategy):
    return strategy | st.lists(strategy, min_size=1, max_size=3).map(
        lambda m: plain.multi(*m)
    )


areas = single_or_multi(polygons)
shapes = areas | single_or_multi(lines) | single_or_multi(points)


def batches(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=1, max_size=8)


def column(values):
    return pa.array([v.wkb() if isinstance(v, plain.Shape) else v for v in values])


def call_batch_function(udf, rows):
    """Apply a batch function to rows of geometries and numbers without a Spark session."""
    return udf.func(*map(column, zip(*rows))).to_pylist()


@property_settings
@given(batches(shapes, st.integers(0, 60), st.binary(max_size=3)))
def test_profile_classifies_corrupt_wkb_without_raising(rows):
    # Deliberately corrupt each WKB value by replacing one byte with up to three arbitrary bytes.
    corrupted = [
        (shape.wkb()[:offset] + noise + shape.wkb()[offset + 1 :],)
        for shape, offset, noise in rows
    ]
    statuses = [
        result["status"] for result in call_batch_function(describe.profile, corrupted)
    ]
    assert statuses == [plain.parse(wkb)[0] for (wkb,) in corrupted]


@property_settings
@given(batches(shapes, shapes))
def test_intersects(rows):
    pairs = [(a, b) for a, _ in rows for _, b in rows]
    assert call_batch_function(relate.intersects, pairs) == [
        plain.intersects(a, b) for a, b in pairs
    ]


@property_settings
@given(batches(shapes, vertices))
def test_covers_point_and_distance_match_reference(rows):
    pairs = [(shape, *position) for shape, _ in rows for _, position in rows]
    assert call_batch_function(relate.covers_point, pairs) == [
        plain.covers_position(s, (x, y)) for s, x, y in pairs
    ]
    distances = [plain.distance_m(shape, (x, y), limit=1e9) for shape, x, y in pairs]
    assert call_batch_function(relate.distance_m, pairs) == pytest.approx(distances)


@property_settings
@given(batches(areas | single_or_multi(lines), areas))
def test_overlay_computes_intersection_size(rows):
    sizes = [
        result["size_inside"]
        for result in call_batch_function(overlay.overlay_polygon, rows)
    ]
    assert sizes == pytest.approx(
        [plain.size(shape, area) for shape, area in rows], abs=1e-9
    )


def test_polygon_repair_preserves_area_and_removes_self_intersections(spark):
    examples = []

    @property_settings
    @given(batches(areas))
    def collect_examples(rows):
        examples.extend(shape for (shape,) in rows)

    collect_examples()
    df = spark.createDataFrame(
        enumerate(shape.wkb() for shape in examples), "n int, geometry binary"
    )
    for shape, row in zip(
        examples, sorted(redrawn(df, even_odd=True).collect()), strict=True
    ):
        repaired = plain.parse(row.geometry)[1] or plain.polygon()
        signed_area = float(sum(map(plain.shoelace, repaired.paths)))
        assert signed_area == pytest.approx(plain.area([shape]), abs=1e-9)
        assert not any(plain.find_crossing_pairs(repaired.edges))
