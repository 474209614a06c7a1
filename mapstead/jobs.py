"""The analyses that the command line offers, by topic.

Each takes a session and a source of tables, and returns a DataFrame. The first line of its
docstring says what it is for, and its keyword arguments are its options.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mapstead.plans import (
    buildings,
    changes,
    crosswalk,
    density,
    divisions,
    estimates,
    exports,
    geocoding,
    names,
    nearby,
    ocean,
    places,
    predictions,
    provenance,
    quality,
    rivers,
    shapes,
    vector_tiles,
    viewports,
    water,
    windows,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Windows and viewports": (
        windows.box_window_places,
        windows.intersects_window,
        windows.search_area_counts,
        viewports.viewport_display_list,
        viewports.viewport_place_search,
        viewports.viewport_water_clip,
    ),
    "Administrative areas": (
        geocoding.reverse_geocode_places,
        geocoding.offshore_places,
        geocoding.contested_ground,
        geocoding.brand_presence,
        geocoding.division_top_categories,
        divisions.division_levels,
        divisions.land_maritime_pairs,
        divisions.division_parents,
        divisions.division_neighbours,
        buildings.division_building_stock,
    ),
    "Places and buildings": (
        buildings.places_in_buildings,
        buildings.overlapping_buildings,
        buildings.building_blocks,
        nearby.nearest_places,
        nearby.service_access,
        nearby.place_clusters,
        nearby.duplicate_place_groups,
    ),
    "Water": (
        water.water_kinds,
        water.buildings_on_water,
        water.water_by_division,
        water.water_overlay_localities,
        water.nearest_water,
        water.waterside_buildings,
        rivers.water_networks,
        rivers.river_outlet_distance,
        ocean.dissolve_ocean,
    ),
    "Attributes": (
        names.localized_names,
        names.name_variants,
        places.place_addresses,
        places.place_categories,
        places.taxonomy_rollup,
        water.water_tag_lookup,
        buildings.building_vertical_extent,
        provenance.source_lineage,
        provenance.source_freshness,
        provenance.license_attribution,
    ),
    "Quality and change": (
        quality.quality_places,
        quality.quality_buildings,
        quality.quality_water,
        quality.quality_division_areas,
        quality.quality_geometry,
        quality.quarantine_features,
        quality.column_completeness,
        windows.region_filter_audit,
        windows.corrected_boxes,
        geocoding.address_country_check,
        changes.release_diff_places,
        changes.moved_places,
        crosswalk.division_crosswalk,
    ),
    "Geometry": (
        shapes.geometry_profile,
        shapes.geometry_measures,
        shapes.self_crossing_rings,
        shapes.repair_polygons,
        shapes.polygon_label_points,
        shapes.simplify_division_areas,
    ),
    "Maps and extracts": (
        density.tile_density_pyramid,
        density.thin_places,
        density.adaptive_grid,
        vector_tiles.vector_tiles,
        exports.land_custom_regions,
        exports.country_building_extracts,
        exports.export_geojson,
    ),
    "Estimates and predictions": (
        estimates.approx_height_quantiles,
        estimates.approx_distinct_names,
        estimates.approx_window_counts,
        predictions.predict_building_height,
        predictions.predict_building_subtype,
        predictions.predict_place_category,
    ),
}

JOBS_BY_NAME = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}


def get_summary(job: Callable) -> str:
    """What a job is for, in one line."""
    return inspect.getdoc(job).partition("\n")[0]


def get_options(job: Job) -> dict[str, object]:
    """A job's keyword arguments with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}
