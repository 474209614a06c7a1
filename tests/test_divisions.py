"""Test administrative area hierarchy, adjacency and crosswalk jobs against brute-force results."""

from itertools import combinations, product

from mapstead.model.vocabulary import DIVISION_SUBTYPES
from mapstead.plans import crosswalk, divisions
from tests.support import plain
from tests.support.tables import assert_rows_equal, group_by_key


def get_land_polygons(tables):
    return [
        area
        for area in tables.features("division_areas", class_="land")
        if area.is_polygon
    ]


def covers_vertices(outer, inner):
    if plain.union_bbox((outer.envelope, inner.envelope)) != outer.envelope:
        return False
    return all(
        plain.covers_position(outer, v)
        for v in set(inner.vertices) - set(outer.vertices)
    )


def test_division_parents(spark, tables):
    def get_rank(area):
        return DIVISION_SUBTYPES.index(area["subtype"])

    areas = [a for a in get_land_polygons(tables) if a["subtype"] in DIVISION_SUBTYPES]
    expected = []
    for area in areas:
        ancestors = [
            a
            for a in areas
            if get_rank(a) < get_rank(area) and covers_vertices(a.shape, area.shape)
        ]
        parent = min(ancestors, key=lambda a: (-get_rank(a), a["id"]), default={})
        country_codes = area["country"], parent.get("country")
        same_country = (
            None if None in country_codes else country_codes[0] == country_codes[1]
        )
        parent_fields = parent.get("id"), parent.get("subtype")
        expected.append(
            (area["id"], area["subtype"], *parent_fields, len(ancestors), same_country)
        )
    assert_rows_equal(divisions.division_parents(spark, tables.folder), expected)


def test_division_neighbours(spark, tables):
    area_ids_by_edge = group_by_key(
        ((area["subtype"], edge), area["id"])
        for area in get_land_polygons(tables)
        for edge in set(map(frozenset, area.shape.edges))
        if area["subtype"] is not None and len(edge) == 2
    )
    edge_lengths_by_pair = group_by_key(
        ((*pair, subtype), plain.haversine_m(*edge))
        for (subtype, edge), ids in area_ids_by_edge.items()
        for pair in combinations(sorted(ids), 2)
    )
    expected = [
        (*key, len(lengths), sum(lengths))
        for key, lengths in edge_lengths_by_pair.items()
    ]
    assert_rows_equal(divisions.division_neighbours(spark, tables.folder), expected)


def test_division_crosswalk(spark, world):
    centres = [plain.bbox_centre(row.box) for row in world.rows("buildings") if row.box]
    next_areas = world.features("raw_division_areas_next", class_="land")
    expected = []
    for old, new in product(
        get_land_polygons(world), (area for area in next_areas if area.is_polygon)
    ):
        if old["subtype"] is not None and old["subtype"] == new["subtype"]:
            shapes = old.shape, new.shape
            intersection_area, sizes = plain.area(shapes), list(map(plain.size, shapes))
            if intersection_area > 1e-6 * min(sizes):
                building_count = sum(
                    all(plain.covers_position(shape, centre) for shape in shapes)
                    for centre in centres
                )
                overlap_ratios = (intersection_area / size for size in sizes)
                expected.append(
                    (
                        old["id"],
                        new["id"],
                        old["subtype"],
                        *overlap_ratios,
                        building_count,
                    )
                )
    assert any(0.1 < row[3] < 0.9 and row[5] for row in expected)
    assert_rows_equal(
        crosswalk.division_crosswalk(spark, world.folder), expected, rel=1e-7
    )
