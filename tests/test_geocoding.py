"""Test spatial joins of places and buildings to administrative areas against brute force."""

import re
from collections import Counter

from mapstead.model.vocabulary import DIVISION_SUBTYPES
from mapstead.plans import exports, geocoding
from tests.support import plain
from tests.support.tables import (
    assert_rows_equal,
    join_covering_areas,
    group_by_key,
    meeting_pairs,
)


def get_territories(tables):
    return [
        area
        for area in tables.features("division_areas", is_territorial=True)
        if area["subtype"] in ("country", "dependency") and area["country"] is not None
    ]


def countries_by_id(tables, layer):
    matches = meeting_pairs(tables.rows(layer), get_territories(tables))
    pairs = {(row["id"], area["country"]) for row, area in matches}
    return group_by_key(sorted(pairs))


def test_reverse_geocode_places(spark, tables):
    places = tables.rows("places")
    areas = tables.features("division_areas", is_territorial=True)
    matches = group_by_key(
        (place["id"], area) for place, area in meeting_pairs(places, areas)
    )

    def reverse_geocode(place_id):
        ids = group_by_key((area["subtype"], area["id"]) for area in matches[place_id])
        hierarchy = [
            (min(ids[subtype]), subtype)
            for subtype in DIVISION_SUBTYPES
            if ids[subtype]
        ]
        admin_ids = (
            min(ids[subtype], default=None)
            for subtype in ("country", "region", "locality")
        )
        return (
            place_id,
            len(matches[place_id]),
            *admin_ids,
            *(hierarchy[-1] if hierarchy else (None, None)),
        )

    expected = [reverse_geocode(place["id"]) for place in places]
    assert_rows_equal(geocoding.reverse_geocode_places(spark, tables.folder), expected)


def test_address_country_check(spark, tables):
    countries_by_place = countries_by_id(tables, "places")
    expected = []
    for place in tables.rows("places"):
        first_address = (place["addresses"] or [None])[0]
        codes = countries_by_place[place["id"]]
        if first_address and first_address["country"] is not None:
            address_country = first_address["country"].strip(" ").upper()
            status = (
                "match"
                if address_country in codes
                else "mismatch" if codes else "unlocated"
            )
            expected.append(
                (
                    place["id"],
                    address_country,
                    ",".join(codes) if codes else None,
                    status,
                )
            )
    assert_rows_equal(geocoding.address_country_check(spark, tables.folder), expected)


def test_brand_presence(spark, tables):
    countries_by_place = countries_by_id(tables, "places")
    expected = []
    places_by_brand_country = group_by_key(
        ((brand, country), place)
        for place in tables.rows("places")
        if (brand := plain.normalize_text(place["brand.names.primary"]))
        for country in countries_by_place[place["id"]]
    )
    for key, places in places_by_brand_country.items():
        wikidata_counts = Counter(
            p["brand.wikidata"] for p in places if p["brand.wikidata"] is not None
        )
        top_wikidata_id = min(
            wikidata_counts, key=lambda qid: (-wikidata_counts[qid], qid), default=None
        )
        open_count = sum(place["operating_status"] == "open" for place in places)
        expected.append((*key, len(places), open_count, top_wikidata_id))
    assert_rows_equal(geocoding.brand_presence(spark, tables.folder), expected)


def test_offshore_places(spark, tables):
    land, maritime = (
        tables.features("division_areas", class_=k) for k in ("land", "maritime")
    )
    coastal_ids = {a["division_id"] for a in land} & {
        a["division_id"] for a in maritime
    } - {None}
    areas = [area for area in land + maritime if area["division_id"] in coastal_ids]
    matches = group_by_key(
        ((place["id"], area["division_id"]), area)
        for place, area in meeting_pairs(tables.rows("places"), areas)
    )
    expected = [
        (*key, *min((area["id"], area["subtype"]) for area in matched_areas))
        for key, matched_areas in matches.items()
        if all(area["class"] == "maritime" for area in matched_areas)
    ]
    assert_rows_equal(geocoding.offshore_places(spark, tables.folder), expected)


def test_division_top_categories(spark, tables):
    places = [place for place in tables.rows("places") if place["basic_category"]]
    global_counts = Counter(place["basic_category"] for place in places)
    expected = []
    localities = tables.features(
        "division_areas", subtype="locality", is_territorial=True
    )
    categories_by_area = group_by_key(
        (area["id"], p["basic_category"])
        for p, area in meeting_pairs(places, localities)
    )
    for area_id, categories in categories_by_area.items():
        ranked = sorted(
            Counter(categories).items(), key=lambda item: (-item[1], item[0])
        )
        for rank, (category, count) in enumerate(ranked[:5], start=1):
            share = count / len(categories)
            lift = share * len(places) / global_counts[category]
            expected.append((area_id, rank, category, count, share, lift))
    assert_rows_equal(geocoding.division_top_categories(spark, tables.folder), expected)


def test_country_building_extracts(spark, tables):
    countries_by_building = countries_by_id(tables, "buildings")
    bboxes_by_country = group_by_key(
        (code, row.box)
        for row in tables.rows("buildings")
        for code in countries_by_building[row["id"]]
    )
    expected = [
        (code, len(bboxes), *plain.union_bbox(bboxes))
        for code, bboxes in bboxes_by_country.items()
    ]
    assert_rows_equal(exports.country_building_extracts(spark, tables.folder), expected)


def test_contested_ground(spark, tables):
    localities = tables.features(
        "division_areas", subtype="locality", is_territorial=True
    )
    areas = get_territories(tables) + localities
    claims = [
        area for area in areas if re.fullmatch("[A-Z][A-Z]", area["country"] or "")
    ]
    disputed_points = group_by_key(())
    for layer in "places", "buildings":
        centres = {
            row["id"]: plain.bbox_centre(row.box)
            for row in tables.rows(layer)
            if row.box
        }
        matches = join_covering_areas(centres.items(), claims)
        for key, codes in group_by_key(
            sorted({(key, a["country"]) for key, a in matches})
        ).items():
            if len(codes) > 1:
                disputed_points[layer, ",".join(codes)].append(centres[key])
    expected = [
        (*key, len(points), *plain.box_around(points))
        for key, points in disputed_points.items()
    ]
    assert_rows_equal(geocoding.contested_ground(spark, tables.folder), expected)
