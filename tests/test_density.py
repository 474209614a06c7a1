"""Test point thinning and the adaptive grid against naive reference implementations."""

import math

import pytest

from mapstead.plans import density
from tests.support import plain
from tests.support.tables import assert_rows_equal, by_confidence, group_by_key


def test_thin_places(spark, tables):
    def get_tile(zoom, lon, lat):
        northing = math.asinh(math.tan(math.radians(lat)))
        return int(2**zoom * (lon + 180) / 360), int(
            2**zoom * (1 - northing / math.pi) / 2
        )

    places = [
        place
        for place in sorted(tables.rows("places"), key=by_confidence)
        if place.position and place["operating_status"] != "permanently_closed"
        if place.position[0] < 180 and abs(place.position[1]) <= 85
    ]
    min_zoom_tiles = {place["id"]: (None, None, None) for place in places}
    for zoom in reversed(range(17)):
        for tile, ids in group_by_key(
            (get_tile(zoom, *p.position), p["id"]) for p in places
        ).items():
            min_zoom_tiles.update(dict.fromkeys(ids[:4], (zoom, *tile)))
    assert_rows_equal(
        density.thin_places(spark, tables.folder),
        [(k, *v) for k, v in min_zoom_tiles.items()],
    )


@pytest.mark.parametrize("capacity", [100, 3])
def test_adaptive_grid(spark, tables, capacity):
    def build_leaf_cells(cell_id, box, centres):
        if len(centres) <= capacity or len(cell_id) == 21:
            return [(cell_id, len(cell_id) - 1, len(centres), *box)] if centres else []
        (west, south, east, north), (x, y) = box, plain.bbox_centre(box)
        x_ranges = ((west, x), (x, east))
        y_ranges = ((south, y), (y, north))
        quadrants = [
            (xmin, ymin, xmax, ymax)
            for ymin, ymax in y_ranges
            for xmin, xmax in x_ranges
        ]
        by_quadrant = group_by_key(((c[0] >= x) + 2 * (c[1] >= y), c) for c in centres)
        return [
            leaf
            for n in range(4)
            for leaf in build_leaf_cells(f"{cell_id}{n}", quadrants[n], by_quadrant[n])
        ]

    root_bbox = (-10.0, 35.0, 30.0, 65.0)
    centres = (
        plain.bbox_centre(row.box) for row in tables.rows("buildings") if row.box
    )
    expected = build_leaf_cells(
        "r",
        root_bbox,
        [centre for centre in centres if plain.boxes_overlap(centre * 2, root_bbox)],
    )
    assert_rows_equal(
        density.adaptive_grid(spark, tables.folder, capacity=capacity), expected, rel=0
    )
