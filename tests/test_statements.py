"""Test jobs that can be expressed in SQL against their reference queries on DuckDB."""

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
from tests.support.tables import assert_rows_equal

SQL_BY_JOB = {
    buildings.building_vertical_extent: buildings.BUILDING_VERTICAL_EXTENT_SQL,
    density.tile_density_pyramid: density.TILE_DENSITY_PYRAMID_SQL,
    divisions.division_levels: divisions.DIVISION_LEVELS_SQL,
    divisions.land_maritime_pairs: divisions.LAND_MARITIME_PAIRS_SQL,
    exports.land_custom_regions: exports.LAND_CUSTOM_REGIONS_SQL,
    names.localized_names: names.LOCALIZED_NAMES_SQL,
    names.name_variants: names.NAME_VARIANTS_SQL,
    places.place_addresses: places.PLACE_ADDRESSES_SQL,
    places.place_categories: places.PLACE_CATEGORIES_SQL,
    places.taxonomy_rollup: places.TAXONOMY_ROLLUP_SQL,
    provenance.license_attribution: provenance.LICENSE_ATTRIBUTION_SQL,
    provenance.source_freshness: provenance.SOURCE_FRESHNESS_SQL,
    provenance.source_lineage: provenance.SOURCE_LINEAGE_SQL,
    updates.merge_building_deliveries: updates.MERGE_BUILDING_DELIVERIES_SQL,
    viewports.viewport_display_list: viewports.VIEWPORT_DISPLAY_LIST_SQL,
    viewports.viewport_place_search: viewports.VIEWPORT_PLACE_SEARCH_SQL,
    water.water_tag_lookup: water.WATER_TAG_LOOKUP_SQL,
    windows.box_window_places: windows.BOX_WINDOW_PLACES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, job):
    assert_rows_equal(job(spark, tables.folder), tables.sql(SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        divisions.land_maritime_pairs,
        viewports.viewport_display_list,
        viewports.viewport_place_search,
    ],
)
def test_job_matches_reference_sql_on_large_data_code_path(
    spark, world, tight_limits, job
):
    assert_rows_equal(job(spark, world.folder), world.sql(SQL_BY_JOB[job]))
