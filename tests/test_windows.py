"""Tests comparing the spatial window, search area and viewport jobs with brute-force results."""

import math
from collections import Counter

from mapstead.plans import viewports, windows
from tests.support import plain
from tests.support.tables import (
    LAYER_NAMES,
    REGION_BBOX,
    assert_rows_equal,
    box_pairs,
    group_by_key,
    meeting_pairs,
)


def test_region_filter_audit(spark, tables):
    def classify_bbox(row):
        if any(map(math.isnan, row.sides)):
            return "no_box"
        if not row.in_region:
            return "outside"
        corners = row.sides[:2], row.sides[2:]
        return (
            "inside"
            if all(plain.boxes_overlap(c * 2, REGION_BBOX) for c in corners)
            else "straddling"
        )

    region = plain.rectangle(*REGION_BBOX)
    intersection_flags = group_by_key(
        (
            (layer, classify_bbox(row)),
            bool(row.shape) and plain.intersects(row.shape, region),
        )
        for layer in LAYER_NAMES
        for row in tables.rows(layer)
    )
    expected = [
        (*key, len(flags), sum(flags)) for key, flags in intersection_flags.items()
    ]
    assert_rows_equal(windows.region_filter_audit(spark, tables.folder), expected)


def test_intersects_window(spark, tables):
    window_bbox = (0, 44, 20, 56)
    expected = [
        (
            layer,
            row["id"],
            row["subtype"],
            all(plain.boxes_overlap(v * 2, window_bbox) for v in row.shape.vertices),
        )
        for layer in ("water", "division_areas")
        for row in tables.features(layer)
        if row.shape and plain.intersects(row.shape, plain.rectangle(*window_bbox))
    ]
    assert_rows_equal(windows.intersects_window(spark, tables.folder), expected)


def test_search_area_counts(spark, tables):
    areas, expected = tables.rows("search_areas"), []
    for layer in LAYER_NAMES:
        bbox_counts, exact_counts = (
            Counter(
                area["area_id"] for _, area in join_fn(tables.features(layer), areas)
            )
            for join_fn in (box_pairs, meeting_pairs)
        )
        expected += [
            (a["area_id"], layer, bbox_counts[a["area_id"]], exact_counts[a["area_id"]])
            for a in areas
        ]
    assert_rows_equal(windows.search_area_counts(spark, tables.folder), expected)


def test_viewport_water_clip(spark, tables):
    water = [
        row for row in tables.features("water") if row.shape and row.shape.dimension
    ]
    expected = [
        (
            viewport["viewport_id"],
            row["id"],
            row.shape.dimension,
            plain.size(row.shape, window),
        )
        for viewport, row in box_pairs(tables.rows("viewports"), water)
        if plain.intersects(window := plain.rectangle(*viewport.box), row.shape)
    ]
    assert_rows_equal(
        viewports.viewport_water_clip(spark, tables.folder), expected, 1e-7, 1e-15
    )


def test_corrected_boxes(spark, tables):
    def compute_max_overhang(inner, outer):
        return max(sign * (a - b) for sign, a, b in zip((-1, -1, 1, 1), inner, outer))

    def classify_bbox_error(row):
        if not row.box:
            return "invalid"
        if compute_max_overhang(row.shape.envelope, row.box) > 1e-5:
            return "misplaced"
        return (
            "oversized"
            if compute_max_overhang(row.box, row.shape.envelope) > 1e-3
            else None
        )

    def classify_filter_effect(row):
        envelope_in_region = plain.boxes_overlap(row.shape.envelope, REGION_BBOX)
        return (
            "none"
            if envelope_in_region == row.in_region
            else "lost" if envelope_in_region else "stray"
        )

    expected = [
        (
            layer,
            row["id"],
            classify_bbox_error(row),
            classify_filter_effect(row),
            *row.shape.envelope,
        )
        for layer in LAYER_NAMES
        for row in tables.features(layer)
        if row.shape and classify_bbox_error(row)
    ]
    assert_rows_equal(windows.corrected_boxes(spark, tables.folder), expected, rel=0)
