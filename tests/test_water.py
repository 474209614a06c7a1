"""Tests comparing the water, river and ocean jobs with brute-force reference results."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mapstead.plans import ocean, rivers, water
from tests.support import plain
from tests.support.tables import (
    assert_rows_equal,
    box_pairs,
    join_covering_areas,
    group_by_key,
    meeting_pairs,
)


def get_inland_water(tables):
    return [
        w
        for w in tables.features("water")
        if w["subtype"] not in (None, "ocean", "physical")
    ]


def lines_by_id(tables):
    return {
        w["id"]: w.shape for w in tables.rows("water") if w.shape and w.shape.code == 2
    }


def test_water_kinds(spark, tables):
    def build_expected_row(row):
        physical_kind = (
            "sea_label" if row["class"] in ("ocean", "sea") else "physical_other"
        )
        kind_by_subtype = {
            None: "unknown",
            "ocean": "ocean_area",
            "physical": physical_kind,
        }
        kind = kind_by_subtype.get(row["subtype"], "inland")
        label_point = (kind == "sea_label" and row.position) or (None, None)
        return (
            row["id"],
            kind,
            row["names.primary"],
            *label_point,
            row["is_salt"],
            row["is_intermittent"],
        )

    assert_rows_equal(
        water.water_kinds(spark, tables.folder),
        map(build_expected_row, tables.features("water")),
    )


def test_buildings_on_water(spark, tables):
    expected = [
        (
            b["id"],
            w["id"],
            w["subtype"],
            b.shape and w.shape and plain.intersects(b.shape, w.shape),
        )
        for b, w in box_pairs(tables.rows("buildings"), tables.features("water"))
    ]
    assert_rows_equal(water.buildings_on_water(spark, tables.folder), expected)


def test_water_by_division(spark, tables):
    areas = tables.features("division_areas", class_="land")
    expected = []
    water_by_area = group_by_key(
        (area["id"], row)
        for row, area in meeting_pairs(get_inland_water(tables), areas)
    )
    for area in areas:
        counts = Counter(row.shape.dimension for row in water_by_area[area["id"]])
        intermittent_count = sum(
            row["is_intermittent"] is True for row in water_by_area[area["id"]]
        )
        expected.append(
            (
                area["id"],
                area["subtype"],
                counts[0],
                counts[1],
                counts[2],
                intermittent_count,
            )
        )
    assert_rows_equal(water.water_by_division(spark, tables.folder), expected)


def test_water_overlay_localities(spark, tables):
    def compute_overlap_ratio(shape, locality_shape):
        total_size = plain.size(shape)
        return plain.size(shape, locality_shape) / total_size if total_size else None

    localities = tables.features("division_areas", subtype="locality", class_="land")
    expected = [
        (
            locality["id"],
            row["id"],
            row.shape.dimension,
            compute_overlap_ratio(row.shape, locality.shape),
        )
        for row, locality in meeting_pairs(get_inland_water(tables), localities)
        if row.shape.dimension and locality.is_polygon
    ]
    assert_rows_equal(
        water.water_overlay_localities(spark, tables.folder), expected, absolute=1e-9
    )


def test_nearest_water(spark, tables):
    shapes = {row["id"]: row.shape for row in tables.rows("water") if row.shape}

    def find_nearest(position):
        distances = {
            key: plain.distance_m(shape, position, 1000)
            for key, shape in shapes.items()
        }
        min_dist = min(distances.values(), default=math.inf)
        if min_dist > 1000:
            return None, None
        return (
            min(key for key, dist in distances.items() if dist <= min_dist + 0.001),
            min_dist,
        )

    expected = [
        (p["id"], *find_nearest(p.position))
        for p in tables.rows("places")
        if p.position
    ]
    assert_rows_equal(
        water.nearest_water(spark, tables.folder), expected, absolute=1e-7
    )


def test_waterside_buildings(spark, tables):
    subtypes = ("ocean", "river", "stream", "canal", "lake", "reservoir")
    open_water = [
        row.shape
        for row in tables.features("water")
        if row.shape and row["subtype"] in subtypes and not row["is_intermittent"]
    ]
    localities = tables.features(
        "division_areas", subtype="locality", is_territorial=True
    )
    centres = [
        plain.bbox_centre(row.box) for row in tables.rows("buildings") if row.box
    ]
    waterside_flags = group_by_key(
        (
            locality["id"],
            any(plain.distance_m(shape, centre, 50) <= 50 for shape in open_water),
        )
        for centre, locality in join_covering_areas(zip(centres, centres), localities)
    )
    expected = [
        (
            locality["id"],
            len(waterside_flags[locality["id"]]),
            sum(waterside_flags[locality["id"]]),
        )
        for locality in localities
    ]
    assert_rows_equal(water.waterside_buildings(spark, tables.folder), expected)


def test_water_networks(spark, tables):
    lines, expected = lines_by_id(tables), []
    ids_by_endpoint = group_by_key(
        (line.vertices[end], key) for key, line in lines.items() for end in (0, -1)
    )
    for component in plain.groups(
        lines, ((ids[0], key) for ids in ids_by_endpoint.values() for key in ids)
    ):
        total_length_m = sum(plain.length_m(lines[key]) for key in component)
        expected += [
            (key, component[0], len(component), total_length_m) for key in component
        ]
    assert_rows_equal(rivers.water_networks(spark, tables.folder), expected)


def test_river_outlet_distance(spark, tables):
    lines = lines_by_id(tables)
    lengths = {key: plain.length_m(line) for key, line in lines.items()}
    ids_by_start = group_by_key((line.vertices[0], key) for key, line in lines.items())
    downstream = {
        key: set(ids_by_start[line.vertices[-1]]) - {key} for key, line in lines.items()
    }
    routes = {key: (lengths[key], key) for key in lines if not downstream[key]}
    prev_routes = None
    while routes != prev_routes:
        prev_routes = dict(routes)
        for key in lines:
            if candidates := [
                routes[next_id] for next_id in downstream[key] if next_id in routes
            ]:
                routes[key] = lengths[key] + min(candidates)[0], min(candidates)[1]
    expected = [(key, *routes.get(key, (None, None))[::-1]) for key in lines]
    assert_rows_equal(rivers.river_outlet_distance(spark, tables.folder), expected)


def read_water_bodies(output_dir):
    """Reassemble rings from their stored chunks and return them as shapes, keyed by body ID."""
    rows = sorted(pq.read_table(output_dir).to_pylist(), key=lambda row: row["chunk"])
    chunks_by_ring = group_by_key(
        ((row["body_id"], row["ring_id"], row["is_hole"]), row) for row in rows
    )
    bodies = group_by_key(())
    for (body_id, _, is_hole), chunks in chunks_by_ring.items():
        assert [row["chunk"] for row in chunks] == list(range(len(chunks)))
        paths = [
            [tuple(vertex.values()) for vertex in row["vertices"]] for row in chunks
        ]
        assert [path[-1] for path in paths] == [
            path[0] for path in paths[1:] + paths[:1]
        ]
        ring = [paths[0][0], *(vertex for path in paths for vertex in path[1:])]
        assert is_hole == (plain.shoelace(ring) < 0)
        bodies[body_id].append(plain.Shape(3, [[ring]]))
    return bodies


def test_dissolve_ocean(spark, tables, tmp_path):
    tiles = {
        w["id"]: w.shape
        for w in tables.features("water", subtype="ocean")
        if w.is_polygon
    }
    links = [
        (a, b)
        for a in tiles
        for b in tiles
        if a < b and plain.intersects(tiles[a], tiles[b])
    ]
    expected = {
        ids[0]: [tiles[key] for key in ids] for ids in plain.groups(tiles, links)
    }

    result = ocean.dissolve_ocean(spark, tables.folder, str(tmp_path)).collect()
    tile_counts = {body_id: len(members) for body_id, members in expected.items()}
    assert {row.body_id: row.tile_count for row in result} == tile_counts
    bodies = read_water_bodies(tmp_path)
    for body_id, _, area, perimeter in result:
        assert area == pytest.approx(
            plain.area(expected[body_id], any), rel=1e-8, abs=1e-16
        )
        edges = [edge for ring in bodies[body_id] for edge in ring.edges]
        enclosed_area = float(
            sum(plain.orientation((0, 0), *edge) for edge in edges) / 2
        )
        assert enclosed_area == pytest.approx(area, rel=1e-8, abs=1e-16)
        assert sum(math.dist(*edge) for edge in edges) == pytest.approx(perimeter)
        assert len(set(map(frozenset, edges))) == len(edges), "a seam is left"


def test_dissolve_preserves_holes_and_counts_overlaps_once(spark, tmp_path):
    boxes_around_hole = [
        (0, 0, 3, 1),
        (0, 2, 3, 3),
        (0, 0.5, 1, 2),
        (2, 1, 3, 2),
        (2, 1, 3, 2),
    ]
    corner_box = (3, 3, 4, 4)
    disjoint_box = (10, 10, 12, 11)
    rows = [
        (f"t{n}", plain.rectangle(*box).wkb())
        for n, box in enumerate([*boxes_around_hole, corner_box, disjoint_box])
    ]
    tiles_df = spark.createDataFrame(rows, "id string, geometry binary")
    bodies_df = ocean.dissolve(tiles_df, str(tmp_path)).drop("edge_count")
    assert_rows_equal(bodies_df, [("t0", 6, 9.0, 20.0), ("t6", 1, 2.0, 6.0)])
    rings = read_water_bodies(tmp_path)["t0"]
    assert sorted(plain.shoelace(ring.paths[0]) for ring in rings) == [-1, 1, 9]


def test_long_coastline_forms_one_ordered_ring_at_any_task_size(
    spark, both_routes, tmp_path, monkeypatch
):
    monkeypatch.setattr(ocean, "CHUNK_EDGES", 40)
    rows = [(f"t{n:02}", plain.rectangle(n, 0, n + 1, 1).wkb()) for n in range(49)]
    tiles_df = spark.createDataFrame(rows, "id string, geometry binary")
    assert_rows_equal(
        ocean.dissolve(tiles_df, str(tmp_path)), [("t00", 49, 49.0, 100.0, 100)]
    )
    (ring,) = read_water_bodies(tmp_path)["t00"]
    south = [(x, 0) for x in range(1, 50)]
    north = [(x, 1) for x in range(49, -1, -1)]
    assert list(ring.vertices) == [*south, *north, (0, 0), (1, 0)]
