"""Test jobs on small synthetic inputs against hand-written expected rows."""

from datetime import datetime
from math import inf, nan

import pytest

from mapstead.plans import (
    buildings,
    density,
    divisions,
    exports,
    names,
    places,
    provenance,
    updates,
    viewports,
    water,
    windows,
)
from tests.support.tables import BBOX_FIELDS, assert_rows_equal
from tests.support.world import write_tables


def box(*coords):
    """Build a bounding box from (xmin, ymin, xmax, ymax) or from a single (x, y) point."""
    return dict(zip(BBOX_FIELDS, coords * 2))


def row(key, **values):
    return {"id": key, **values}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_building_vertical_extent(run):
    rows = [
        row("measured", min_height=0, min_floor=2, height=-4, num_floors=9),
        row("floors", min_height=nan, min_floor=2, height=nan, num_floors=3),
        row("cellar", num_floors_underground=2, roof_height=5, level=3),
    ]
    expected = [
        ("measured", 0.0, "min_height", -4.0, "height", -4.0, None),
        ("floors", 6.0, "min_floor", 9.0, "num_floors", 15.0, None),
        ("cellar", 0.0, "ground", None, "unknown", None, 6.0),
    ]
    assert_rows_equal(
        run(buildings.building_vertical_extent, raw_buildings=rows), expected
    )


def test_tile_density_pyramid(run):
    bboxes = [box(1, 1), box(-180, -70), box(180, 0), box(0, 86), box(2, 0, 1, 0), None]
    result_df = run(
        density.tile_density_pyramid,
        raw_places=[row(f"p{n}", bbox=bbox) for n, bbox in enumerate(bboxes)],
        raw_buildings=[row("b", bbox=box(-1, -1, 3, 3))],
    )
    expected = [
        (0, 0, 0, 2, 1),
        (1, 1, 0, 1, 1),
        (1, 0, 1, 1, 0),
        (2, 2, 1, 1, 1),
        (2, 0, 3, 1, 0),
    ]
    assert_rows_equal(result_df.where("zoom < 3"), expected)
    assert_rows_equal(
        result_df.where("zoom >= 14 AND tile_x > 0"), [(14, 8237, 8146, 1, 1)]
    )


def test_division_levels(run):
    rows = [
        row(
            "a", division_id="d", subtype="country", admin_level=0, is_territorial=True
        ),
        row(
            "b", division_id="d", subtype="microhood", is_land=True, is_territorial=True
        ),
        row("c", subtype="Region", is_land=True),
        row("e", subtype="region", is_land=True, is_territorial=False),
    ]
    expected = [
        ("a", "d", "country", 0, 1, False, True),
        ("b", "d", "microhood", None, 12, True, False),
        ("c", None, "Region", None, None, True, False),
        ("e", None, "region", None, 4, True, False),
    ]
    assert_rows_equal(run(divisions.division_levels, raw_division_areas=rows), expected)


def test_land_maritime_pairs(run):
    areas = [
        ("l1", "coast", "land", box(0, 0, 2, 2)),
        ("l2", "coast", "land", box(0, 0, 3, 2)),
        ("m1", "coast", "maritime", box(0, 0, 2, 2)),
        ("m2", "coast", "maritime", box(0, 0, inf, 9)),
        ("l3", "inland", "land", None),
        ("x", "inland", "Maritime", None),
        ("m3", "reef", "maritime", None),
        ("y", None, "land", None),
    ]
    rows = [dict(zip(("id", "division_id", "class", "bbox"), area)) for area in areas]
    expected = [
        ("coast", "l1", "m1", "both", True),
        ("coast", "l2", "m1", "both", False),
        ("coast", "l1", "m2", "both", None),
        ("coast", "l2", "m2", "both", None),
        ("inland", "l3", None, "land_only", None),
        ("reef", None, "m3", "maritime_only", None),
    ]
    assert_rows_equal(
        run(divisions.land_maritime_pairs, raw_division_areas=rows), expected
    )


def test_localized_names(run):
    lake = row(
        "w",
        names={"primary": " Lake", "common": {"fr-CA": "Lac", "de": "", "el": None}},
    )
    shop = row("p", names={"common": {"fr": "Café", "DE": "Laden"}})
    expected = [
        ("water", "w", "fr", " Lake", "primary"),
        ("water", "w", "de", "", "common"),
        ("water", "w", "el", " Lake", "primary"),
        ("places", "p", "fr", "Café", "common"),
        ("places", "p", "de", None, "none"),
        ("places", "p", "el", None, "none"),
    ]
    assert_rows_equal(
        run(names.localized_names, raw_water=[lake] * 2, raw_places=[shop, row("q")]),
        expected,
    )


def test_name_variants(run):
    def perspective_rule(mode, countries):
        return {"perspectives": {"mode": mode, "countries": countries}}

    rules = [
        {
            "variant": "short",
            "language": "fr",
            "value": "L",
            "side": "left",
            "between": [0.5],
        },
        perspective_rule("accepted_by", ["XA", "XG"]) | {"between": [0, 1, 2]},
        perspective_rule("accepted_by", ["xg", None]),
        perspective_rule("disputed_by", ["XG"]),
        perspective_rule("disputed_by", None),
        perspective_rule("other", ["XG"]),
    ]
    nulls = (None,) * 4
    expected = [
        ("water", "w", 1, "short", "fr", "L", "left", 0.5, None, True),
        ("water", "w", 2, *nulls, 0.0, 1.0, True),
        ("water", "w", 3, *nulls, None, None, False),
        ("water", "w", 4, *nulls, None, None, False),
        ("water", "w", 5, *nulls, None, None, True),
        ("water", "w", 6, *nulls, None, None, True),
    ]
    rows = [row("w", names={"rules": rules})] * 2 + [
        row("x", names={"rules": []}),
        row("y"),
    ]
    assert_rows_equal(run(names.name_variants, raw_water=rows), expected)


def test_place_addresses(run):
    address = {
        "freeform": " 1 Way",
        "locality": "Town",
        "postcode": "007",
        "country": "xa",
    }
    rows = [
        row("a", addresses=[address, None, address]),
        row("b", addresses=[]),
        row("c"),
    ]
    fields = (" 1 Way", "Town", "007", None, "xa")
    nulls = (None,) * 5
    expected = [
        ("a", 1, *fields),
        ("a", 2, *nulls),
        ("a", 3, *fields),
        ("b", 0, *nulls),
        ("c", 0, *nulls),
    ]
    assert_rows_equal(run(places.place_addresses, raw_places=rows), expected)


def test_place_categories(run):
    rows = [
        row(
            "a",
            categories={"primary": "bar", "alternate": ["", "Bar", None, "bar", "Bar"]},
        ),
        row("b", categories={"alternate": ["pub"]}),
        row("c", categories={"primary": ""}),
        row("d"),
    ]
    expected = [("a", "bar", 1, True), ("a", "Bar", 2, False), ("b", "pub", 1, False)]
    assert_rows_equal(run(places.place_categories, raw_places=rows), expected)


def test_taxonomy_rollup(run):
    paths = ["eat", None, "bar"], ["eat"], ["eat", "bar"], ["law", "bar"], [None], None
    rows = [
        row(f"p{n}", taxonomy={"primary": "x", "hierarchy": path})
        for n, path in enumerate(paths)
    ]
    expected = [
        ("eat", 1, "eat", 3, 1),
        ("eat/bar", 2, "bar", 2, 2),
        ("law", 1, "law", 1, 0),
        ("law/bar", 2, "bar", 1, 1),
    ]
    assert_rows_equal(run(places.taxonomy_rollup, raw_places=rows), expected)


def test_license_attribution(run):
    def make_sources(*confidences):
        return [
            {"dataset": "d", "license": "free", "confidence": value}
            for value in confidences
        ]

    result_df = run(
        provenance.license_attribution,
        raw_water=[row("same", sources=make_sources(0.25, 0.25, nan))] * 2,
        raw_places=[
            row("same", sources=[*make_sources(1.0), {"dataset": "d"}]),
            row("none", sources=[]),
        ],
    )
    expected = [
        ("water", "d", "free", 3, 1, 0.25),
        ("places", "d", "free", 1, 1, 1.0),
        ("all", "d", "free", 4, 2, 0.5),
        ("places", "d", None, 1, 1, None),
        ("all", "d", None, 1, 1, None),
    ]
    assert_rows_equal(result_df, expected)


def test_source_freshness(run):
    times = "2024-06-17", "2024-06-17T01:00:00+02:00", "2025-01-01T00:00:00.5Z"
    times += "2024-02-30", "2024-06-17T01:00:00", "", None
    sources = [{"dataset": "d", "update_time": time} for time in times] + [
        {"update_time": "soon"}
    ]
    oldest = datetime(2024, 6, 16, 23)
    newest = datetime(2025, 1, 1, 0, 0, 0, 500_000)
    expected = [
        ("water", "d", 7, 1, 3, 1, oldest, newest),
        ("water", None, 1, 0, 1, 0, None, None),
    ]
    assert_rows_equal(
        run(provenance.source_freshness, raw_water=[row("w", sources=sources)] * 2),
        expected,
    )


def test_source_lineage(run):
    entry = {
        "property": "",
        "dataset": "d",
        "record_id": "r",
        "update_time": "?",
        "confidence": 2,
    }
    fields = ("", "d", None, "r", "?", 2.0)
    nulls = (None,) * 6
    result_df = run(
        provenance.source_lineage,
        raw_water=[row("w", sources=[entry, None, entry])] * 2,
        raw_buildings=[row("a", sources=[]), row("b")],
    )
    expected = [
        ("water", "w", 1, *fields),
        ("water", "w", 2, *nulls),
        ("water", "w", 3, *fields),
    ]
    assert_rows_equal(
        result_df,
        [*expected, ("buildings", "a", 0, *nulls), ("buildings", "b", 0, *nulls)],
    )


def test_viewport_display_list(run):
    viewport_rows = [
        {"viewport_id": n, **bbox}
        for n, bbox in enumerate([box(0, 0, 1, 1)] * 2 + [box(1, 0, 0, 1)])
    ]
    rows = [
        row("b", bbox=box(1, 1, 2, 2)),
        row("a", bbox=box(0, 0), level=0, is_underground=False),
        row("low", bbox=box(0, 0), level=-1),
        row("buried", bbox=box(0, 0), is_underground=True),
        row("far", bbox=box(2, 2)),
    ]
    display_list = ("low", -1, 1), ("a", 0, 2), ("b", 0, 3)
    result_df = run(
        viewports.viewport_display_list, viewports=viewport_rows, raw_buildings=rows
    )
    assert_rows_equal(
        result_df,
        [(viewport_id, *entry) for viewport_id in (0, 1) for entry in display_list],
    )


def test_viewport_place_search(run):
    bar_fields = {"bbox": box(1, 1), "taxonomy": {"hierarchy": ["eat", "bar"]}}
    rows = [
        row(
            "unrated",
            confidence=nan,
            names={"primary": "U", "common": {"fr": None}},
            **bar_fields,
        ),
        row(
            "good",
            confidence=0.5,
            names={"primary": "G", "common": {"fr": ""}},
            **bar_fields,
        ),
        row(
            "closed", confidence=1, operating_status="permanently_closed", **bar_fields
        ),
        *(row(f"shop{n:02}", bbox=box(0, 0), confidence=0.75) for n in range(11)),
    ]
    viewport_rows = [
        {"viewport_id": n, "lang": "fr", "category": category, **box(0, 0, 1, 1)}
        for n, category in enumerate(("eat", None, "Eat"))
    ]
    expected = [(0, 1, "good", 0.5, ""), (0, 2, "unrated", nan, "U")]
    expected += [(1, n + 1, f"shop{n:02}", 0.75, None) for n in range(10)]
    assert_rows_equal(
        run(viewports.viewport_place_search, viewports=viewport_rows, raw_places=rows),
        expected,
    )


def test_water_tag_lookup(run):
    tags = {"natural": " water", "Width": "3", "width": None, "intermittent": "no"}
    lake = row("a", source_tags=tags) | {"class": "lake"}
    rows = [lake, lake, row("b", source_tags={}), row("c")]
    expected = [("a", "lake", " water", None, "no", None, True, 4)]
    expected += [(key, None, None, None, None, None, False, 0) for key in "bc"]
    assert_rows_equal(run(water.water_tag_lookup, raw_water=rows), expected)


def test_box_window_places(run):
    rows = [
        row("touching", bbox=box(15, 52), names={"primary": "T"}, basic_category="bar"),
        row("spanning", bbox=box(0, 0, 90, 90)),
        row("inverted", bbox=box(9, 50, 8, 49)),
        row("outside", bbox=box(4, 45)),
        row("not a number", bbox=box(9, 50, nan, 50)),
        row("no box"),
    ]
    expected = [
        ("touching", "T", "bar", 15.0, 52.0, 15.0, 52.0),
        ("spanning", None, None, 0.0, 0.0, 90.0, 90.0),
        ("inverted", None, None, 9.0, 50.0, 8.0, 49.0),
    ]
    assert_rows_equal(run(windows.box_window_places, raw_places=rows), expected)


def test_land_custom_regions(run):
    regions = box(0, 0, 2, 2), box(2, 2, 3, 3), box(7, 7), box(3, 0, 0, 3), None
    result_df = run(
        exports.land_custom_regions,
        search_areas=[
            {"area_id": n, "bbox": region} for n, region in enumerate(regions)
        ],
        raw_places=[
            row("a", bbox=box(-1, 1, 1, 1)),
            row("b", bbox=box(2, 2)),
            row("c"),
        ],
    )
    expected = [
        (0, 2, -1.0, 1.0, 2.0, 2.0),
        (1, 1, 2.0, 2.0, 2.0, 2.0),
        (2, 0, None, None, None, None),
    ]
    assert_rows_equal(result_df, expected)


def test_merge_building_deliveries(run):
    inside, outside = box(9, 48), box(99, 48)
    release = [
        ("kept", 2, inside),
        ("corrected", 1, inside),
        ("left", 1, inside),
        ("abroad", 5, outside),
    ]
    release += [("unnumbered", None, inside)]
    deliveries = [
        ("kept", 1, 1, inside),
        ("corrected", 1, 2, inside),
        ("corrected", 1, 2, inside),
    ]
    deliveries += [
        ("left", 3, 1, outside),
        ("left", 2, 2, inside),
        ("abroad", 4, 1, inside),
    ]
    deliveries += [("unnumbered", 0, 1, inside), ("new", 1, 2, inside)]
    result_df = run(
        updates.merge_building_deliveries,
        raw_buildings=[
            row(key, version=v, bbox=bbox, height=7) for key, v, bbox in release
        ],
        building_deliveries=[
            row(key, version=v, delivery=n, bbox=bbox) for key, v, n, bbox in deliveries
        ],
    )
    latest_records = ("kept", 2, 0, None, 7.0), ("corrected", 1, 2, None, None)
    latest_records += ("unnumbered", 0, 1, None, None), ("new", 1, 2, None, None)
    assert_rows_equal(
        result_df, [(*record, 9.0, 48.0, 9.0, 48.0) for record in latest_records]
    )
