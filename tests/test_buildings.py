"""Test the spatial jobs on buildings against brute-force reference implementations."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from mapstead.functions.geometry import relate
from mapstead.plans import buildings
from tests.support import plain
from tests.support.tables import (
    BBOX_FIELDS,
    assert_rows_equal,
    box_pairs,
    join_covering_areas,
    group_by_key,
    meeting_pairs,
)
from tests.support.world import write_tables


def find_intersecting_pairs(rows):
    valid_rows = [row for row in rows if row.shape]
    pairs = box_pairs(valid_rows, valid_rows)
    return [
        (a, b)
        for a, b in pairs
        if a["id"] < b["id"] and plain.intersects(a.shape, b.shape)
    ]


def test_places_in_buildings(spark, tables):
    pairs = meeting_pairs(tables.rows("places"), tables.rows("buildings"))
    place_counts = Counter(building["id"] for _, building in pairs)
    expected = [
        (p["id"], b["id"], p["basic_category"], b["class"], place_counts[b["id"]])
        for p, b in pairs
    ]
    assert_rows_equal(buildings.places_in_buildings(spark, tables.folder), expected)


def test_overlapping_buildings(spark, tables):
    def has_no_crossing_edges(row):
        return not any(plain.find_crossing_pairs(row.shape.edges))

    expected = []
    for a, b in find_intersecting_pairs(
        row for row in tables.rows("buildings") if row.is_polygon
    ):
        intersection_area = plain.area((a.shape, b.shape))
        iou = intersection_area and intersection_area / plain.area(
            (a.shape, b.shape), any
        )
        if (
            round(iou, 12) >= 0.5
            and has_no_crossing_edges(a)
            and has_no_crossing_edges(b)
        ):
            expected.append((a["id"], b["id"], iou))
    assert_rows_equal(buildings.overlapping_buildings(spark, tables.folder), expected)


def test_building_blocks(spark, tables):
    boxes = {row["id"]: row.box for row in tables.rows("buildings")}
    edges = (
        (a["id"], b["id"]) for a, b in find_intersecting_pairs(tables.rows("buildings"))
    )
    expected = [
        (ids[0], len(ids), *plain.union_bbox(map(boxes.get, ids)))
        for ids in plain.groups(boxes, edges)
        if len(ids) > 1
    ]
    assert_rows_equal(buildings.building_blocks(spark, tables.folder), expected)


def test_near_duplicate_clusters_need_few_intersection_checks(
    spark, tmp_path, monkeypatch
):
    def make_building(building_id, x, y, side=1.0):
        box = x, y, x + side, y + side
        return {
            "id": building_id,
            "geometry": plain.rectangle(*box).wkb(),
            "bbox": dict(zip(BBOX_FIELDS, box)),
        }

    # Only the last building in cluster a intersects cluster b, and only the last few in cluster c
    # intersect the shed.
    rows = [make_building(f"a{n:05}", n / 2**20, 0) for n in range(20_000)]
    rows += [
        make_building(f"b{n:02}", 1 + (19_999 + 39 - n) / 2**20, 0) for n in range(40)
    ]
    rows += [make_building(f"c{n:02}", n / 2**20, 8) for n in range(40)]
    rows += [
        make_building("shed", 1 + 30 / 2**20, 8, 0.25),
        make_building("alone", 0, 4),
    ]
    check_count = spark.sparkContext.accumulator(0)
    intersects = relate.intersects.func

    def intersects_spy(geometry: pa.Array, other: pa.Array) -> pa.Array:
        check_count.add(len(geometry))
        return intersects(geometry, other)

    monkeypatch.setattr(relate, "intersects", F.arrow_udf(intersects_spy, "boolean"))
    blocks_df = buildings.building_blocks(
        spark, write_tables(tmp_path, raw_buildings=rows)
    )
    assert_rows_equal(
        blocks_df.select("block_id", "building_count"),
        [("a00000", 20_040), ("c00", 41)],
    )
    assert check_count.value < len(rows)


def test_division_building_stock(spark, tables):
    def get_area_and_height(row):
        height_from_floors = (
            3.0 * row["num_floors"] if (row["num_floors"] or 0) > 0 else None
        )
        height = (
            row["height"] if 0 < (row["height"] or 0) < math.inf else height_from_floors
        )
        return plain.area_m2(row.shape), height

    valid_rows = [row for row in tables.rows("buildings") if row.box and row.is_polygon]
    areas = tables.features("division_areas", class_="land")
    expected = []
    matches = join_covering_areas(
        [(get_area_and_height(row), plain.bbox_centre(row.box)) for row in valid_rows],
        areas,
    )
    buildings_by_area = group_by_key(
        (area["id"], building) for building, area in matches
    )
    for area in areas:
        footprints = [footprint for footprint, _ in buildings_by_area[area["id"]]]
        volumes = [
            footprint * height
            for footprint, height in buildings_by_area[area["id"]]
            if height
        ]
        totals = (
            len(footprints),
            math.fsum(footprints),
            len(volumes),
            math.fsum(volumes),
        )
        expected.append((area["id"], area["subtype"], *totals))
    assert_rows_equal(
        buildings.division_building_stock(spark, tables.folder), expected, 1e-6, 1e-3
    )
