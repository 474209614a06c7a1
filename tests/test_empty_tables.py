"""Test jobs on empty layers, such as a region with no water. Reports should show zero counts."""

import pytest

from mapstead.plans import (
    buildings,
    geocoding,
    layout,
    nearby,
    quality,
    rivers,
    updates,
)
from tests.support.tables import assert_rows_equal
from tests.support.world import write_tables


@pytest.fixture
def empty(tmp_path):
    return write_tables(tmp_path)


@pytest.mark.parametrize(
    ("report", "rules"),
    [
        (quality.quality_places, 10),
        (quality.quality_buildings, 8),
        (quality.quality_water, 3),
        (quality.quality_division_areas, 9),
        (quality.quality_geometry, 4 * 8),
    ],
)
def test_every_rule_is_reported(spark, empty, report, rules):
    assert_rows_equal(
        report(spark, empty).select("checked", "failed"), [(0, 0)] * rules
    )


def test_every_column_is_profiled(spark, empty):
    profile_df = quality.column_completeness(spark, empty).drop("layer", "column_name")
    assert_rows_equal(profile_df, [(0, 0, 0, None)] * (17 + 24 + 13 + 16))


def test_empty_release_is_reported_as_delivery_zero(spark, empty):
    null_bbox = (None,) * 4
    assert_rows_equal(
        updates.incremental_cluster_append(spark, empty), [(0, 0, 0, *null_bbox, 0, 0)]
    )


@pytest.mark.parametrize(
    "job",
    [
        layout.skipping_window_scan,
        geocoding.reverse_geocode_places,
        buildings.building_blocks,
        nearby.nearest_places,
        rivers.river_outlet_distance,
    ],
)
def test_join_and_graph_jobs_return_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
