"""Helpers to load raw tables as Python rows and compare Spark results with expected rows."""

import math
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from mapstead.sources.inputs import SCHEMAS
from tests.support import plain

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
LAYER_NAMES = ("places", "buildings", "water", "division_areas")
REGION_BBOX = (-10, 35, 30, 65)


class Feature(dict):
    """A table row. ``row["a.b"]`` reads a nested field, returning None if a parent is null."""

    def __missing__(self, path):
        value = self
        for field in path.split("."):
            value = value and dict(value)[field]
        return value

    @cached_property
    def parsed(self):
        return plain.parse(self["geometry"])

    @property
    def shape(self):
        """The parsed geometry, or None if it is missing, empty or invalid."""
        return self.parsed[1]

    @property
    def position(self):
        """The coordinates if the geometry is a valid Point, otherwise None."""
        return self.shape.vertices[0] if self.shape and self.shape.code == 1 else None

    @property
    def is_polygon(self):
        return bool(self.shape) and self.shape.dimension == 2

    @cached_property
    def sides(self):
        """The declared bounding box, with nulls replaced by NaN."""
        bbox = self.get("bbox", self) or {}
        return tuple(
            math.nan if bbox.get(field) is None else bbox[field]
            for field in BBOX_FIELDS
        )

    @cached_property
    def box(self):
        """The declared bounding box if it is valid, otherwise None."""
        west, south, east, north = self.sides
        is_valid = (
            all(map(math.isfinite, self.sides)) and west <= east and south <= north
        )
        return self.sides if is_valid else None

    @property
    def in_region(self):
        return plain.boxes_overlap(self.sides, REGION_BBOX)

    def covers(self, position):
        in_bbox = self.box and plain.boxes_overlap(self.box, position * 2)
        return bool(in_bbox and self.shape) and plain.covers_position(
            self.shape, position
        )


class RawTables:
    """Reader for the raw Parquet tables in a folder."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, table):
        """Return all rows of a table or layer, including duplicates."""
        name = f"raw_{table}" if table in LAYER_NAMES else table
        return [
            Feature(row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def features(self, table, **filters):
        """Deduplicate rows on the first column, then apply any equality filters."""
        distinct = {next(iter(row.values())): row for row in self.rows(table)}.values()
        return [
            r
            for r in distinct
            if all(r[k.rstrip("_")] == v for k, v in filters.items())
        ]

    def sql(self, query):
        """Run a DuckDB query over the tables and return its rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return connection.sql(query).fetchall()


def box_pairs(left, right):
    """Yield all pairs of rows whose valid bounding boxes overlap."""
    right = [row for row in right if row.box]
    west, south, east, north = np.array([row.box for row in right]).reshape(-1, 4).T
    for row in (row for row in left if row.box):
        xmin, ymin, xmax, ymax = row.box
        for n in np.flatnonzero(
            (east >= xmin) & (west <= xmax) & (north >= ymin) & (south <= ymax)
        ):
            yield row, right[n]


def meeting_pairs(left, right):
    """Return all row pairs whose valid bounding boxes overlap and whose valid geometries intersect."""
    pairs = box_pairs(left, right)
    return [
        (a, b)
        for a, b in pairs
        if a.shape and b.shape and plain.intersects(a.shape, b.shape)
    ]


def join_covering_areas(row_positions, areas):
    """Join (row, position) pairs to every area covering the position, returning (row, area) pairs."""
    points = [
        Feature(zip(BBOX_FIELDS, position * 2), row=row)
        for row, position in row_positions
        if plain.is_valid_lon_lat(*position)
    ]
    return [
        (p["row"], area)
        for p, area in box_pairs(points, areas)
        if area.covers(p.box[:2])
    ]


def group_by_key(pairs):
    """Group (key, value) pairs into a dict of lists. Missing keys default to an empty list."""
    result = defaultdict(list)
    for key, value in pairs:
        result[key].append(value)
    return result


def by_confidence(row):
    """Return a sort key ordering by confidence descending (null and NaN last), then by ID."""
    is_missing = row["confidence"] is None or math.isnan(row["confidence"])
    return is_missing, 0 if is_missing else -row["confidence"], row["id"]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def assert_rows_equal(df, expected, rel=1e-9, absolute=0.0):
    """Assert that a DataFrame has the expected rows in any order, with a tolerance for floats."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
        return a == b

    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
