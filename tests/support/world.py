"""Synthetic test dataset that deliberately includes every kind of invalid value.

Nearly all coordinates lie on one grid, so geometries often share vertices, touch or have collinear
edges. A third of the places share one position, and others cluster near a pole and the antimeridian.
"""

import math
import random
import struct
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mapstead.sources.inputs import SCHEMAS
from tests.support.plain import Shape, corners, line, multi, point, polygon, rectangle
from tests.support.tables import BBOX_FIELDS

NAN, INF = math.nan, math.inf
GRID_STEP_DEGREES = 2.0**-13

SQUARE_WKB = rectangle(9.5, 48.5, 9.501, 48.501).wkb()
INVALID_GEOMETRIES = (
    None,
    b"",
    b"\x01\x01\x00",
    SQUARE_WKB[:-3],
    SQUARE_WKB + b"\x00",
    b"\x02" + SQUARE_WKB[1:],
    struct.pack("<BII", 1, 7, 0),
    struct.pack("<BII", 1, 6, 2**32 - 1),
    struct.pack("<BII", 1, 5, 1) + SQUARE_WKB,
    struct.pack("<BIddd", 1, 1001, 9.5, 48.5, 3),
    Shape(3, [[]]).wkb(),
    Shape(3, [[[]]]).wkb(),
    Shape(6, []).wkb(),
    Shape(3, [[corners(9.5, 48.5, 9.501, 48.501)]]).wkb(),
    polygon([(9.5, 48.5), (9.501, 48.5)]).wkb(),
    line().wkb(),
    line((9.5, 48.5)).wkb(),
    point(NAN, NAN).wkb(),
    point(9.5, NAN).wkb(),
    point(181, 0).wkb(),
    multi(point(NAN, NAN)).wkb(),
    rectangle(9, 48, 10, 91).wkb(),
)

INVALID_BOXES = (
    None,
    (None, 48, 10, 49),
    (9, 48, NAN, 49),
    (NAN, 48, 10, 49),
    (10, 48, 9, 49),
    (9, 48, INF, 49),
    (-60, -10, 60, 80),
    (-1e30, -1e30, 1e30, 1e30),
    (9.5, 48.5, 9.5, 48.5),
    (30, 65, 31, 66),
    (369.5, 48.5, 369.5, 48.5),
)

SAMPLE_TEXTS = (
    None,
    "",
    " ",
    "Café Nord",
    " CAFE\N{COMBINING ACUTE ACCENT}  nord\n",
    "Cafe Nord",
)
SAMPLE_TEXTS += ('It\'s "quoted" \\ \N{LINE SEPARATOR} \N{WATER WAVE}', "Ωμέγα")

SAMPLE_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2024-02-30",
    "2024-06-17",
    "2024-06-17T01:59:59+02:00",
)
SAMPLE_TIMESTAMPS += (
    "2025-01-02T03:04:05.678Z",
    "2024-06-16T20:00:00-04:30",
    "2025-01-02T24:00:00Z",
)
SAMPLE_TIMESTAMPS += ("2025-01-02 03:04:05Z", "2025-01-02T03:04:05", "2025-01-02\n")

EXTREME_POSITIONS = [
    (sign * (180 - n * GRID_STEP_DEGREES), 10) for sign in (1, -1) for n in range(4)
]
EXTREME_POSITIONS += [
    (lon, 90 - n * GRID_STEP_DEGREES) for n, lon in enumerate((0, 77, -120, 180, 13))
]
EXTREME_POSITIONS += [(0.0, 0.0), (-0.0, 5e-324), (-10, 35), (30, 65), (-70, -85)]


def grid_position(column, row):
    """Return the (lon, lat) of a grid point. One step is about 9 m east or 14 m north."""
    return 9.5 + column * GRID_STEP_DEGREES, 48.5 + row * GRID_STEP_DEGREES


def grid_corners(west, south, east, north):
    return corners(*grid_position(west, south), *grid_position(east, north))


class RawTableGenerator:
    """Generate rows for each raw table from a single seeded random number generator."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.serial = count()

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, make_item):
        return self.pick(
            None, *([make_item() for _ in range(n)] for n in (0, 1, 1, 2, 3))
        )

    def spot(self, max_index=60):
        return self.random.randint(0, max_index), self.random.randint(0, max_index)

    def scribble(self, num_vertices, size):
        column, row = self.spot()
        return [
            grid_position(column + x, row + y)
            for x, y in (self.spot(size) for _ in range(num_vertices))
        ]

    def star(self, column, row, radius, num_vertices):
        """Generate a roughly circular ring of jittered vertices around a grid point."""
        angles = [2 * math.pi * n / num_vertices for n in range(num_vertices)]
        polar_coords = [(a, radius * self.random.uniform(0.9, 1)) for a in angles]
        return [
            grid_position(column + int(r * math.cos(a)), row + int(r * math.sin(a)))
            for a, r in polar_coords
        ]

    def patch(self, size):
        """Generate a random polygon: simple, self-intersecting, with a hole or in two parts."""
        (x, y), (width, height) = self.spot(), self.spot(size)
        return self.pick(
            polygon(grid_corners(x, y, x + width, y + height)[:: self.pick(1, -1)]),
            polygon(self.scribble(3, size)),
            polygon(self.scribble(6, size)),
            polygon(
                grid_corners(x, y, x + size, y + size),
                grid_corners(x + 1, y + 1, x + size - 1, y + size - 1),
            ),
            multi(
                polygon(grid_corners(x, y, x + 2, y + 2)),
                polygon(grid_corners(x + width, y, x + size, y + 3)),
            ),
        )

    def names(self):
        def make_rule():
            perspectives = {
                "mode": self.pick("accepted_by", "disputed_by", "other", None),
                "countries": self.some(lambda: self.pick("XG", "xg", "XA", None)),
            }
            between = self.some(lambda: self.pick(0.0, 0.5, None))
            entry = {"value": self.pick(*SAMPLE_TEXTS), "between": between}
            return self.pick(None, entry, entry | {"perspectives": perspectives})

        language_tags = self.random.sample(
            ("fr", "FR", "fr-CA", "de", "el"), self.random.randint(0, 3)
        )
        common = self.pick(
            None, [(tag, self.pick(*SAMPLE_TEXTS)) for tag in language_tags]
        )
        names = {
            "primary": self.pick(*SAMPLE_TEXTS),
            "common": common,
            "rules": self.some(make_rule),
        }
        return self.pick(None, names, names, names)

    def source(self):
        entry = {
            "dataset": self.pick("atlas", "Atlas", "", None),
            "license": self.pick("open", None),
            "update_time": self.pick(*SAMPLE_TIMESTAMPS),
            "confidence": self.pick(0.25, 1.0, NAN, None),
        }
        return self.pick(None, entry, entry, entry)

    def feature(self, shape, **values):
        return {
            "id": f"{self.random.getrandbits(16):04x}-{next(self.serial)}",
            "version": self.pick(None, 1, 2, 3),
            "names": self.names(),
            "sources": self.some(self.source),
            "geometry": shape.wkb(self.pick("<", "<", ">")),
            "bbox": dict(zip(BBOX_FIELDS, shape.envelope)),
            **values,
        }

    def spoiled(self, make_row):
        """Generate one row per invalid geometry or bounding box, using `make_row` for other fields."""
        boxes = (box and dict(zip(BBOX_FIELDS, box)) for box in INVALID_BOXES)
        overrides = [{"geometry": wkb} for wkb in INVALID_GEOMETRIES] + [
            {"bbox": box} for box in boxes
        ]
        return [make_row() | override for override in overrides]

    def place(self, shape=None):
        def pick_category():
            return self.pick("grocery", "pharmacy", "school", "School", "", None)

        return self.feature(
            shape or point(*grid_position(*self.spot())),
            categories=self.pick(
                None,
                *[{"primary": pick_category(), "alternate": self.some(pick_category)}]
                * 5,
            ),
            confidence=self.pick(0.0, 0.5, 0.5, 1.0, 1.5, -INF, NAN, None),
            websites=self.some(lambda: self.pick("a.example", "b.example")),
            brand=self.pick(
                None, {"wikidata": self.pick("Q1", "Q2", None), "names": self.names()}
            ),
            addresses=self.some(
                lambda: self.pick(None, {"country": self.pick("XA", " xb ", "", None)})
            ),
            operating_status=self.pick(
                "open", "open", "Open", "permanently_closed", None
            ),
            basic_category=pick_category(),
            taxonomy=self.pick(
                None,
                {"primary": pick_category(), "hierarchy": self.some(pick_category)},
            ),
        )

    def places(self):
        cluster = [
            grid_position(self.random.uniform(40, 46), self.random.uniform(8, 12))
            for _ in range(60)
        ]
        positions = [grid_position(20, 20)] * 150 + cluster + EXTREME_POSITIONS
        positions += [grid_position(*self.spot(900)) for _ in range(60)]
        rows = [self.place(point(*position)) for position in positions]
        rows += [
            self.place(multi(*(point(*p) for p in self.scribble(2, 30))))
            for _ in range(8)
        ]
        return rows + [self.place() for _ in range(130)] + self.spoiled(self.place)

    def next_places(self, places):
        def revise_row(row):
            replacement = self.place()
            column = self.pick(*list(row)[1:])
            common = row["names"] and row["names"]["common"]
            reordered = (
                {"names": row["names"] | {"common": common[::-1]}} if common else {}
            )
            return self.pick(
                row, row | reordered, row | {column: replacement[column]}, replacement
            )

        return [revise_row(row) for row in places]

    def building(self, shape=None):
        return self.feature(
            shape or self.patch(4),
            level=self.pick(None, -1, 0, 2),
            height=self.pick(None, NAN, INF, -3.0, 0.0, 7.5, 900.0),
            min_height=self.pick(None, NAN, 2.0),
            is_underground=self.pick(None, False, True),
            num_floors=self.pick(None, 0, 2, 2**31 - 1),
            num_floors_underground=self.pick(None, 1),
            min_floor=self.pick(None, -1, 3),
            subtype=self.pick("residential", "residential", "civic", "castle", None),
            facade_color=self.pick(None, "#fff", "#A0b1C2", "#ffff", "#fff\n", "red"),
            roof_shape=self.pick(None, "flat", "Flat", ""),
            **{"class": self.pick("house", " house", None)},
        )

    def buildings(self):
        shapes = [polygon(grid_corners(19, 19, 22, 22))] * 12 + [
            polygon(self.star(30, 45, 8, 200))
        ]
        shapes += [polygon(grid_corners(70 + n, 0, 71 + n, 1)) for n in range(40)]
        shapes += [polygon(grid_corners(0, 70, 9 + n, 77)) for n in (0, 2, 12)]
        shapes += [point(*position) for position in EXTREME_POSITIONS]
        shapes += [line(*self.scribble(3, 6)) for _ in range(5)]
        rows = [self.building(shape) for shape in shapes] + [
            self.building() for _ in range(220)
        ]
        return rows + self.spoiled(self.building)

    def deliveries(self, buildings):
        ids = [row["id"] for row in buildings[::8]] + [f"new-{n}" for n in range(10)]
        keys = {
            (self.pick(1, 2, 5), self.pick(*ids), self.pick(1, 2, 3, 4))
            for _ in range(150)
        }
        rows = [
            self.building(self.pick(None, None, rectangle(-70, 10, -69.9, 10.1)))
            | {"delivery": delivery, "id": feature_id, "version": version}
            for delivery, feature_id, version in sorted(keys)
        ]
        rows[0]["bbox"] = None
        return rows + rows[::5]

    def body_of_water(self, shape=None, subtype=None):
        tags = self.random.sample(
            ("natural", "width", "Width", "waterway"), self.pick(0, 1, 3)
        )
        return self.feature(
            shape or self.patch(12),
            subtype=subtype
            or self.pick("lake", "river", "pond", "physical", "Lake", None),
            source_tags=self.pick(
                None, [(tag, self.pick(" 3 m", "", None)) for tag in tags]
            ),
            is_intermittent=self.pick(None, False, True),
            **{"class": self.pick("sea", "lake", "puddle", None)},
        )

    def water(self):
        def pick_junction():
            return grid_position(*(10 * n for n in self.spot(6)))

        shapes = [
            line(pick_junction(), *self.scribble(1, 9), pick_junction())
            for _ in range(45)
        ]
        shapes += [
            line(*endpoints)
            for endpoints in pairwise(
                grid_position(100 + 3 * n, n % 2) for n in range(80)
            )
        ]
        shapes += [
            line(*endpoints)
            for endpoints in pairwise(
                grid_corners(0, 200, 5, 205) + [grid_position(0, 200)]
            )
        ]
        shapes += [
            line(*grid_corners(20, 200, 25, 205), grid_position(20, 200)),
            line(grid_position(3, 3), grid_position(3, 3)),
        ]
        shapes += [
            line((-1, 0.0), (0.0, 0.0)),
            line((-0.0, 0.0), (1, 1)),
            line((0, 89.995), (9, 89)),
        ]
        shapes += [
            multi(line(), line(*self.scribble(3, 20))),
            multi(point(*grid_position(7, 7))),
        ]
        shapes += [
            line(*self.star(500, 500, 300, 300)),
            polygon(self.star(700, 200, 150, 400)),
        ]
        shapes += [point(*grid_position(*self.spot())) for _ in range(12)] + [None] * 25

        ocean = [
            polygon(grid_corners(x, y, x + 10, y + 10))
            for x, y in product((-40, -30, -20), repeat=2)
        ]
        ocean[4] = ocean[0]
        ocean += [
            polygon(grid_corners(-10, -10, 3, 3)),
            polygon(grid_corners(-10, -37, 0, -25)),
        ]
        ocean += [self.patch(14) for _ in range(14)]
        rows = [self.body_of_water(shape) for shape in shapes] + self.spoiled(
            self.body_of_water
        )
        rows += [self.body_of_water(shape, "ocean") for shape in ocean]
        return rows + rows[::7] + rows[:1] * 20

    def area(self, shape=None, subtype=None, area_class=None, **values):
        defaults = {
            "country": self.pick("XA", "XB", "xa", "", None),
            "subtype": subtype
            or self.pick("locality", "county", "microhood", "village", None),
            "class": area_class
            or self.pick("land", "land", "land", "maritime", "Land", None),
            "admin_level": self.pick(None, 0, 1, 2),
            "is_land": self.pick(None, False, True, True),
            "is_territorial": self.pick(None, False, True, True, True),
            "region": self.pick(None, "XA-01", "XA-1234", "xa-1"),
            "division_id": self.pick(
                None, "crowded", "crowded", f"single-{next(self.serial)}"
            ),
            "theme": self.pick("divisions", "other", None),
        }
        return self.feature(shape or self.patch(20), **defaults | values)

    def division_areas(self):
        islands = multi(
            polygon(self.star(0, 0, 700, 900)), rectangle(-180, 5, -179, 15)
        )
        polygon_with_hole = polygon(
            self.star(30, 30, 50, 700), self.star(20, 40, 12, 150)
        )
        area_specs = [
            (islands, "country", "maritime", "XA"),
            (polygon_with_hole, "country", "land", "XA"),
            (polygon(self.star(80, 10, 60, 500)), "dependency", "land", "XB"),
            (polygon(grid_corners(0, 0, 12, 12)), "country", "land", ""),
            (polygon(self.star(35, 25, 45, 600)), "locality", "land", "XB"),
        ]
        rows = [
            self.area(
                *spec, country=code, division_id=code, is_territorial=True, is_land=True
            )
            for *spec, code in area_specs
        ]
        towns = [
            polygon(grid_corners(x, y, x + 20, y + 20))
            for x, y in product((0, 20, 40), repeat=2)
        ]
        rows += [self.area(town, "locality", "land") for town in towns + towns[4:5] * 2]
        rows += [
            self.area(
                line(grid_position(0, 30), grid_position(60, 30)),
                "locality",
                "land",
                is_territorial=True,
            )
        ]
        return rows + [self.area() for _ in range(40)] + self.spoiled(self.area)

    def requests(self):
        def make_request(request_id):
            requested_at = datetime(2026, 6, 17, tzinfo=UTC) + timedelta(
                minutes=10 * self.spot(90)[0]
            )
            edge_case = self.pick(
                (None, 1.0),
                (NAN, 1.0),
                (200.0, 1.0),
                (-150.0, -40.0),
                *EXTREME_POSITIONS,
            )
            lon, lat = self.pick(
                edge_case,
                grid_position(20, 20),
                grid_position(*self.spot()),
                grid_position(*self.spot()),
            )
            return {
                "request_id": request_id,
                "device_id": self.pick(1, 1, 1, 2, 3, None),
                "requested_at": requested_at,
                "received_at": requested_at
                + timedelta(minutes=self.pick(0, 10, 11, 3_000, 6_000)),
                "lon": lon,
                "lat": lat,
            }

        rows = [make_request(request_id) for request_id in range(400)]
        return rows + rows[::9]

    def viewports(self):
        def make_bbox():
            (x, y), (width, height) = self.spot(self.pick(60, 60, 900)), self.spot(25)
            return (*grid_position(x, y), *grid_position(x + width, y + height))

        boxes = [make_bbox() for _ in range(50)] + [
            box or (None,) * 4 for box in INVALID_BOXES
        ]
        return [
            dict(zip(BBOX_FIELDS, box), viewport_id=viewport_id)
            | {
                "lang": self.pick("fr", "de", None),
                "category": self.pick("school", "", None),
            }
            for viewport_id, box in enumerate(boxes + boxes[:2])
        ]

    def search_areas(self):
        shapes = [rectangle(-10, 35, 30, 65), polygon(self.star(30, 30, 25, 300))]
        shapes += [rectangle(100, -50, 102, -48), *(self.patch(30) for _ in range(6))]
        rows = [self.feature(shape) for shape in shapes]
        rows += [rows[0] | {"geometry": None}, rows[0] | {"bbox": None}]
        return [row | {"area_id": area_id} for area_id, row in enumerate(rows)]

    def tables(self):
        places = self.places()
        buildings = self.buildings()
        tables = {
            "raw_places": places,
            "raw_places_next": self.next_places(places),
            "raw_buildings": buildings,
            "building_deliveries": self.deliveries(buildings),
            "raw_water": self.water(),
            "raw_division_areas": self.division_areas(),
            "geocode_requests": self.requests(),
            "viewports": self.viewports(),
            "search_areas": self.search_areas(),
        }
        merged_areas = [
            self.area(polygon(grid_corners(x, 10, x + 30, 40)), "locality", "land")
            for x in (0, 30)
        ]
        return tables | {
            "raw_division_areas_next": tables["raw_division_areas"][1::2] + merged_areas
        }


def write_tables(folder, **tables):
    """Write all raw tables to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
