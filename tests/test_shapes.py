"""Test per-feature geometry jobs against the reference geometry implementation."""

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from mapstead.functions.geometry.repair import polygon_defects
from mapstead.functions.geometry.rings import polygon_from_edges
from mapstead.plans import shapes
from tests.support import plain
from tests.support.tables import LAYER_NAMES, assert_rows_equal
from tests.support.world import write_tables


def get_shapes_by_key(tables, layers=LAYER_NAMES[1:]):
    rows = ((layer, row) for layer in layers for row in tables.rows(layer))
    return {(layer, row["id"]): row.shape for layer, row in rows if row.shape}


def test_geometry_profile(spark, tables):
    def build_profile(row):
        status, shape = row.parsed
        if not shape:
            return status, *[None] * 9
        counts = len(shape.members), len(plain.signed_rings(shape)), len(shape.vertices)
        return status, plain.GEOMETRY_TYPES[shape.code], 4326, *counts, *shape.envelope

    expected = [
        (layer, row["id"], *build_profile(row))
        for layer in LAYER_NAMES
        for row in tables.features(layer)
    ]
    assert_rows_equal(shapes.geometry_profile(spark, tables.folder), expected, rel=0)


def test_geometry_measures(spark, tables):
    expected = [
        (*key, plain.area_m2(s), plain.length_m(s))
        for key, s in get_shapes_by_key(tables).items()
    ]
    assert_rows_equal(
        shapes.geometry_measures(spark, tables.folder), expected, 1e-8, 1e-5
    )


def test_self_crossing_rings(spark, tables):
    expected = []
    for key, shape in get_shapes_by_key(tables).items():
        ring_by_edge = [
            index for index, path in enumerate(shape.paths) for _ in path[1:]
        ]
        pairs = plain.find_crossing_pairs(shape.edges) if shape.dimension == 2 else ()
        if crossing_counts := Counter(
            ring_by_edge[first] == ring_by_edge[second] for first, second in pairs
        ):
            expected.append((*key, crossing_counts[True], crossing_counts[False]))
    assert_rows_equal(shapes.self_crossing_rings(spark, tables.folder), expected)


def centroid(shape):
    area, moments = 0, [0, 0]
    for ring, sign in plain.signed_rings(shape):
        signed_area = plain.shoelace(ring)
        area += sign * abs(signed_area)
        for a, b in pairwise(ring if signed_area else ()):
            weight = (
                plain.orientation(ring[0], a, b)
                / 6
                * (sign if signed_area > 0 else -sign)
            )
            for axis in 0, 1:
                moments[axis] += weight * sum(
                    Fraction(v[axis]) for v in (ring[0], a, b)
                )
    return [float(moment / area) for moment in moments] if area > 0 else None


def test_polygon_label_points(spark, tables):
    polygons = get_shapes_by_key(tables, ("water", "division_areas"))
    result_df = shapes.polygon_label_points(spark, tables.folder)
    expected = [
        (*key, *centre)
        for key, shape in polygons.items()
        if (centre := centroid(shape))
    ]
    assert_rows_equal(result_df.drop("label_lon", "label_lat"), expected, rel=1e-12)
    for layer, feature_id, _, _, *label in result_df.collect():
        shape = polygons[layer, feature_id]
        assert plain.covers_position(shape, tuple(label))
        assert not plain.covers_position(
            plain.Shape(5, [[path] for path in shape.paths]), tuple(label)
        )


def douglas_peucker(path, tolerance):
    distances = [plain.gap(vertex, (path[0], path[-1])) for vertex in path[1:-1]]
    if max(distances, default=0) <= tolerance:
        return [path[0], path[-1]]
    split_index = distances.index(max(distances)) + 1
    return douglas_peucker(path[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        path[split_index:], tolerance
    )


def test_simplify_division_areas(spark, tables):
    areas = {
        a["id"]: a.shape
        for a in tables.features("division_areas", is_land=True)
        if a.is_polygon
    }
    result = shapes.simplify_division_areas(spark, tables.folder).collect()
    assert sorted(row.id for row in result) == sorted(areas)
    for area_id, vertices_before, vertices_after, wkt in result:
        shape = areas[area_id]
        rings = [
            [tuple(map(float, vertex.split())) for vertex in ring.split(",")]
            for ring in re.findall(r"\(([^()]+)\)", wkt)
        ]
        assert wkt.startswith(f"{plain.GEOMETRY_TYPES[shape.code].upper()} (")
        assert len(re.findall(r"\(\([-\d]", wkt)) == len(shape.members)
        assert (vertices_before, vertices_after) == (
            len(shape.vertices),
            sum(map(len, rings)),
        )
        for ring, original in zip(rings, shape.paths, strict=True):
            remaining = iter(original)
            assert ring[0] == ring[-1] and all(vertex in remaining for vertex in ring)
            assert 4 <= len(ring) <= max(5, 1.1 * len(douglas_peucker(original, 0.01)))
            assert all(
                any(plain.gap(v, edge) <= 0.01 for edge in pairwise(ring))
                for v in original
            )


def test_repair_polygons_produces_valid_polygons(spark, tables):
    result = {
        (row.layer, row.id): row
        for row in shapes.repair_polygons(spark, tables.folder).collect()
    }
    polygons = {
        key: shape
        for key, shape in get_shapes_by_key(tables).items()
        if shape.dimension == 2
    }
    crossing_keys = {
        key
        for key, shape in polygons.items()
        if any(plain.find_crossing_pairs(shape.edges))
    }
    assert crossing_keys == {
        key for key in polygons.keys() & result if "crossing" in result[key].defects
    }
    for key, row in result.items():
        status, repaired = plain.parse(row.geometry)
        assert (row.outcome, status) in (("repaired", "ok"), ("collapsed", "missing"))
        if repaired:
            assert not any(plain.find_crossing_pairs(repaired.edges))
            assert all(
                sign * plain.shoelace(r) > 0 for r, sign in plain.signed_rings(repaired)
            )
        if key in polygons and len(polygons[key].paths) == 1:
            retained_area = plain.area((polygons[key], repaired)) if repaired else 0
            assert retained_area == pytest.approx(
                plain.size(polygons[key]), rel=1e-6, abs=1e-20
            )


SQUARE = plain.corners(0, 0, 4, 4)
SELF_INTERSECTING_RING = [
    (0, 0),
    (3, 0),
    (3, 3),
    (1, 3),
    (1, 1),
    (4, 1),
    (4, 4),
    (0, 4),
]

# Each case is (shape, expected defects, ring count per repaired polygon, repaired area).
INVALID_SHAPE_CASES = {
    "open": (plain.Shape(3, [[SQUARE]]), "open_ring", [1], 16),
    "bow tie": (plain.polygon([(0, 0), (2, 2), (2, 0), (0, 2)]), "crossing", [1, 1], 2),
    "loop over itself": (plain.polygon(SELF_INTERSECTING_RING), "crossing", [1], 15),
    "spike": (plain.polygon([*SQUARE, (-3, 4), (0, 4)]), "self_contact", [1], 16),
    "hole through the wall": (
        plain.polygon(SQUARE, plain.corners(1, 1, 5, 2)),
        "crossing",
        [1],
        13,
    ),
    "hole outside": (
        plain.polygon(SQUARE, plain.corners(7, 7, 8, 8)),
        "misplaced_ring",
        [1],
        16,
    ),
    "hole cuts in two": (
        plain.polygon(SQUARE, [(0, 2), (2, 1), (4, 2), (2, 3)]),
        "self_contact",
        [1, 1],
        12,
    ),
    "pinched-in hole": (
        plain.polygon([*SQUARE, (0, 0), (1, 2), (2, 1)]),
        "self_contact",
        [2],
        14.5,
    ),
    "nested members": (
        plain.multi(plain.polygon(SQUARE), plain.rectangle(1, 1, 2, 2)),
        "misplaced_ring",
        [1],
        16,
    ),
}


def test_repair_polygons_preserves_intended_area(spark, tmp_path):
    rows = [
        {"id": name, "geometry": case[0].wkb()}
        for name, case in INVALID_SHAPE_CASES.items()
    ]
    valid = plain.polygon(SQUARE, [(0, 2), (2, 1), (2, 3)])
    folder = write_tables(
        tmp_path, raw_buildings=[*rows, {"id": "valid", "geometry": valid.wkb()}]
    )
    actual = {}
    for row in shapes.repair_polygons(spark, folder).collect():
        shape = plain.parse(row.geometry)[1]
        actual[row.id] = (
            row.defects,
            [len(member) for member in shape.members],
            plain.size(shape),
        )
    assert actual == {name: case[1:] for name, case in INVALID_SHAPE_CASES.items()}


def test_defect_detection_works_after_polygon_assembly(spark):
    polygon_from_edges("edges")
    # Recreate the UDF because Spark serializes each Arrow UDF only on first use.
    defects_udf = F.arrow_udf(polygon_defects.func, polygon_defects.returnType)
    df = spark.createDataFrame(
        [(INVALID_SHAPE_CASES["bow tie"][0].wkb(),)], "geometry binary"
    )
    assert df.select(defects_udf("geometry")).first()[0] == ["crossing"]
