"""Test data quality reports against row-level checks. A check is None if its rule does not apply."""

import math
import re
from collections import Counter

import pytest

from mapstead.model import vocabulary
from mapstead.model.layers import WATER
from mapstead.plans import quality
from mapstead.sources import inputs
from tests.support import plain
from tests.support.tables import LAYER_NAMES, assert_rows_equal, group_by_key

EXPECTED_GEOMETRY_CODES = {
    "places": (1,),
    "water": (1, 2, 3, 6),
    "buildings": (3, 6),
    "division_areas": (3, 6),
}


def check_if_not_null(value, predicate):
    return None if value is None else bool(predicate(value))


def check_allowed_values(row, **allowed_values):
    columns = ((name.rstrip("_"), values) for name, values in allowed_values.items())
    return {
        f"{name}_allowed": check_if_not_null(row[name], values.__contains__)
        for name, values in columns
    }


def place_checks(row):
    primary = row["taxonomy.primary"]
    leaf = (row["taxonomy.hierarchy"] or [None])[-1]
    is_closed = check_if_not_null(row["operating_status"], "permanently_closed".__eq__)
    return check_allowed_values(row, operating_status=vocabulary.OPERATING_STATUSES) | {
        "confidence_range": check_if_not_null(
            row["confidence"], lambda value: 0 <= value <= 1
        ),
        **{
            f"{name}_list": check_if_not_null(
                row[name], lambda items: len(set(items)) == len(items) > 0
            )
            for name in ("websites", "emails", "socials", "phones")
        },
        "addresses_list": check_if_not_null(row["addresses"], len),
        "zero_confidence_closed": is_closed if row["confidence"] == 0 else None,
        "basic_category_empty": (
            None if row["categories.primary"] else not row["basic_category"]
        ),
        "taxonomy_primary_last": None if None in (primary, leaf) else primary == leaf,
    }


def building_checks(row):
    match_hex = re.compile("#([0-9a-fA-F]{3}|[0-9a-fA-F]{6})").fullmatch
    colour_checks = {
        f"{name}_hex": check_if_not_null(row[name], match_hex)
        for name in ("facade_color", "roof_color")
    }
    return colour_checks | check_allowed_values(
        row,
        subtype=vocabulary.BUILDING_SUBTYPES,
        class_=vocabulary.BUILDING_CLASSES,
        facade_material=vocabulary.FACADE_MATERIALS,
        roof_material=vocabulary.ROOF_MATERIALS,
        roof_shape=vocabulary.ROOF_SHAPES,
        roof_orientation=vocabulary.ROOF_ORIENTATIONS,
    )


def water_checks(row):
    value_checks = check_allowed_values(
        row, subtype=vocabulary.WATER_SUBTYPES, class_=vocabulary.WATER_CLASSES
    )
    return value_checks | {
        "geometry_type": check_geometry("water", row)["geometry_type"]
    }


def division_checks(row):
    subtype = row["subtype"]
    level = row["admin_level"]
    is_land_class = check_if_not_null(row["class"], "land".__eq__)
    allowed_levels = {
        "country": [0],
        "region": [1],
        "macrocounty": range(2, 2**31),
        "county": range(2, 2**31),
    }
    requires_level = subtype in (*allowed_levels, "dependency", "macroregion")
    is_valid_level = (
        check_if_not_null(level, allowed_levels[subtype].__contains__)
        if subtype in allowed_levels
        else None
    )
    return check_allowed_values(
        row, subtype=vocabulary.DIVISION_SUBTYPES, class_=("land", "maritime")
    ) | {
        "admin_level_present": level is not None if requires_level else None,
        "admin_level_value": is_valid_level,
        "country_code": check_if_not_null(
            row["country"], re.compile("[A-Z][A-Z]").fullmatch
        ),
        "region_code": check_if_not_null(
            row["region"], re.compile("[A-Z][A-Z]-[A-Z0-9]{1,3}").fullmatch
        ),
        "theme_constant": check_if_not_null(row["theme"], "divisions".__eq__),
        "type_constant": check_if_not_null(row["type"], "division_area".__eq__),
        "is_land_matches_class": (
            None
            if is_land_class is None
            else check_if_not_null(row["is_land"], is_land_class.__eq__)
        ),
    }


def check_geometry(layer, row):
    (status, shape), is_finite = row.parsed, all(map(math.isfinite, row.sides))
    is_readable = status in ("ok", "out_of_range")
    padded_bbox = row.box and [
        bound + margin for bound, margin in zip(row.box, (-1e-5, -1e-5, 1e-5, 1e-5))
    ]
    return {
        "box_present": is_finite,
        "geometry_present": status != "missing",
        "box_order": bool(row.box) if is_finite else None,
        "geometry_readable": None if status == "missing" else is_readable,
        "coordinate_range": status == "ok" if is_readable else None,
        "geometry_type": shape and shape.code in EXPECTED_GEOMETRY_CODES[layer],
        "box_covers": shape
        and padded_bbox
        and all(plain.boxes_overlap(v * 2, padded_bbox) for v in shape.vertices),
    }


def count_rule_outcomes(checked_rows):
    outcomes_by_rule = group_by_key(
        item for checks in checked_rows for item in checks.items()
    )
    return [
        (rule, len(outcomes) - outcomes.count(None), outcomes.count(False))
        for rule, outcomes in outcomes_by_rule.items()
    ]


@pytest.mark.parametrize(
    ("job", "layer", "checks"),
    [
        (quality.quality_places, "places", place_checks),
        (quality.quality_buildings, "buildings", building_checks),
        (quality.quality_water, "water", water_checks),
        (quality.quality_division_areas, "division_areas", division_checks),
    ],
)
def test_value_rules(spark, tables, job, layer, checks):
    assert_rows_equal(
        job(spark, tables.folder), count_rule_outcomes(map(checks, tables.rows(layer)))
    )


def test_vocabularies_have_documented_sizes():
    expected_sizes = {
        vocabulary.BUILDING_SUBTYPES: 13,
        vocabulary.BUILDING_CLASSES: 87,
        vocabulary.FACADE_MATERIALS: 11,
        vocabulary.ROOF_MATERIALS: 14,
        vocabulary.ROOF_SHAPES: 14,
        vocabulary.WATER_SUBTYPES: 12,
        vocabulary.WATER_CLASSES: 35,
        vocabulary.DIVISION_SUBTYPES: 12,
    }
    assert [len(set(values)) for values in expected_sizes] == list(
        expected_sizes.values()
    )


def test_quality_geometry(spark, tables):
    expected = []
    for layer in LAYER_NAMES:
        rows = tables.rows(layer)
        id_counts = Counter(row["id"] for row in rows)
        checks = (
            check_geometry(layer, r) | {"id_unique": id_counts[r["id"]] == 1}
            for r in rows
        )
        expected += [(layer, *result) for result in count_rule_outcomes(checks)]
    assert_rows_equal(quality.quality_geometry(spark, tables.folder), expected)


def test_quarantine_features(spark, tables):
    def get_failure_reasons(layer, row):
        checks = check_geometry(layer, row)
        failures = {
            "bad_box": not row.box,
            "bad_geometry": not row.shape,
            "wrong_type": checks["geometry_type"] is False,
            "box_mismatch": checks["box_covers"] is False,
        }
        return ",".join(name for name, failed in failures.items() if failed)

    row_counts = Counter(
        (layer, row["id"], get_failure_reasons(layer, row))
        for layer in LAYER_NAMES
        for row in tables.rows(layer)
    )
    expected = [(*key, count) for key, count in row_counts.items() if key[2]]
    assert_rows_equal(quality.quarantine_features(spark, tables.folder), expected)


def test_quarantine_keeps_every_row_unchanged(spark, world, tmp_path):
    source_df = inputs.rows(spark, world.folder, WATER)
    written_df = quality.quarantine(source_df, WATER, str(tmp_path))
    result_df = written_df.drop("verdict")
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, source_df.collect())
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/verdict=accepted")
    assert (
        accepted_df.columns == source_df.columns
        and 0 < accepted_df.count() < source_df.count()
    )


def test_column_completeness(spark, tables):
    column_values = (
        ((layer, c), v)
        for layer in LAYER_NAMES
        for row in tables.rows(layer)
        for c, v in row.items()
    )
    expected = []
    for key, values in group_by_key(column_values).items():
        null_count = values.count(None)
        empty_count = sum(value in ("", b"", []) for value in values)
        expected.append(
            (
                *key,
                len(values),
                null_count,
                empty_count,
                1 - (null_count + empty_count) / len(values),
            )
        )
    assert_rows_equal(quality.column_completeness(spark, tables.folder), expected)
