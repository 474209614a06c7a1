"""Test nearest neighbours, radius counts, clustering and deduplication against brute force."""

from collections import Counter

import numpy as np

from mapstead.plans import nearby
from tests.support import plain
from tests.support.tables import assert_rows_equal, by_confidence


def get_located_places(tables, in_business=False):
    excluded_status = "permanently_closed" if in_business else object()
    return [
        p
        for p in tables.rows("places")
        if p.position and p["operating_status"] != excluded_status
    ]


def make_nearest_place_finder(places):
    """Return a function that lists (distance in metres, id, place) for a position's nearest places."""
    lon, lat = np.radians([place.position for place in places]).reshape(-1, 2).T

    def find_nearest(position, radius_m=0.0, k=0):
        x, y = np.radians(position)
        cosine = np.sin(y) * np.sin(lat) + np.cos(y) * np.cos(lat) * np.cos(lon - x)
        approx_distances = plain.EARTH_RADIUS_M * np.arccos(np.clip(cosine, -1, 1))
        search_radius_m = max([radius_m, *np.sort(approx_distances)[:k]]) + 1
        candidates = (
            places[i] for i in np.flatnonzero(approx_distances <= search_radius_m)
        )
        ranked = sorted(
            (plain.haversine_m(position, p.position), p["id"], p) for p in candidates
        )
        return ranked[:k] or [entry for entry in ranked if entry[0] <= radius_m]

    return find_nearest


def test_nearest_places(spark, tables):
    find_nearest = make_nearest_place_finder(
        get_located_places(tables, in_business=True)
    )
    expected = [
        (row["request_id"], rank, place_id, distance_m)
        for row in tables.features("geocode_requests")
        if plain.is_valid_lon_lat(*(position := (row["lon"], row["lat"])))
        for rank, (distance_m, place_id, _) in enumerate(
            find_nearest(position, k=3), start=1
        )
    ]
    assert_rows_equal(
        nearby.nearest_places(spark, tables.folder), expected, absolute=1e-7
    )


def test_service_access(spark, tables):
    categories = ("grocery", "pharmacy", "school")
    expected = []
    find_nearest = make_nearest_place_finder(
        [
            p
            for p in get_located_places(tables, True)
            if p["categories.primary"] in categories
        ]
    )
    for building in (
        row for row in tables.features("buildings", subtype="residential") if row.box
    ):
        neighbours = find_nearest(plain.bbox_centre(building.box), radius_m=500)
        counts = Counter(place["categories.primary"] for *_, place in neighbours)
        expected.append(
            (
                building["id"],
                *(counts[category] for category in categories),
                neighbours[0][0] if neighbours else None,
            )
        )
    assert_rows_equal(
        nearby.service_access(spark, tables.folder), expected, absolute=1e-7
    )


def test_place_clusters(spark, tables):
    places = get_located_places(tables)
    find_nearest = make_nearest_place_finder(places)
    neighbours = {
        p["id"]: [key for _, key, _ in find_nearest(p.position, radius_m=50)]
        for p in places
    }
    core_ids = {key for key in neighbours if len(neighbours[key]) >= 5}
    edges = ((a, b) for a in core_ids for b in neighbours[a] if b in core_ids)
    cluster_by_id = {
        key: ids[0] for ids in plain.groups(core_ids, edges) for key in ids
    }

    def build_expected_row(key):
        cluster_id = min(
            (cluster_by_id[other] for other in neighbours[key] if other in core_ids),
            default=None,
        )
        role = "core" if key in core_ids else "border" if cluster_id else "noise"
        return key, role, cluster_id, len(neighbours[key])

    assert_rows_equal(
        nearby.place_clusters(spark, tables.folder), map(build_expected_row, neighbours)
    )


def test_duplicate_place_groups(spark, tables):
    names = {
        p["id"]: plain.normalize_text(p["names.primary"]) for p in tables.rows("places")
    }
    places = {p["id"]: p for p in get_located_places(tables) if names[p["id"]]}
    find_nearest = make_nearest_place_finder(list(places.values()))
    expected = []
    edges = (
        (key, other)
        for key, place in places.items()
        for _, other, _ in find_nearest(place.position, radius_m=50)
        if names[other] == names[key]
    )
    for ids in plain.groups(places, edges):
        canonical = min(map(places.get, ids), key=by_confidence)
        expected += [(key, canonical["id"], len(ids)) for key in ids if len(ids) > 1]
    assert_rows_equal(nearby.duplicate_place_groups(spark, tables.folder), expected)
