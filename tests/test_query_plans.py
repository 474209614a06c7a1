"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapstead.functions.geometry import describe
from mapstead.model.layers import BUILDINGS, PLACES
from mapstead.operators.clustering import Clustering
from mapstead.plans import (
    buildings,
    geocoding,
    landing,
    nearby,
    quality,
    viewports,
    water,
    windows,
)
from mapstead.settings import configured
from mapstead.sources import inputs
from mapstead.sources.tables import Target


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def decoded(spark, monkeypatch):
    """Return an accumulator that counts geometries whose envelope is computed in Python."""
    counter = spark.sparkContext.accumulator(0)
    original_extent = describe.extent.func

    def counting_extent(geometry: pa.Array) -> pa.Array:
        counter.add(len(geometry))
        return original_extent(geometry)

    monkeypatch.setattr(
        describe, "extent", F.arrow_udf(counting_extent, describe.extent.returnType)
    )
    return counter


def get_range_pushdown_columns(plan):
    return set(re.findall(r"(?:Greater|Less)ThanOrEqual\(([\w.]+),", plan))


def test_region_filter_is_pushed_down_to_parquet(spark, world, plan_of):
    plan = plan_of(landing.landed_rows(inputs.rows(spark, world.folder, BUILDINGS)))
    assert get_range_pushdown_columns(plan) == {
        "bbox.xmin",
        "bbox.ymin",
        "bbox.xmax",
        "bbox.ymax",
    }


def test_window_filter_is_pushed_down_on_clustering_columns(spark, world, plan_of):
    target = landing.land_raw_tables(world.folder, Target.fresh(spark), [PLACES])
    plan = plan_of(windows.box_window_places(spark, target))
    assert get_range_pushdown_columns(plan) == {"xmin", "ymin", "xmax", "ymax"}
    assert "geometry" not in plan


@pytest.mark.parametrize("folder_key", [None, "subtype"])
def test_clustering_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, world, plan_of, folder_key
):
    df = landing.landed_rows(inputs.rows(spark, world.folder, BUILDINGS))
    plan = plan_of(
        Clustering.fitted(df, df.count(), min_files=4).arrange(
            df, folder_key, bool(folder_key)
        )
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        geocoding.reverse_geocode_places,
        buildings.overlapping_buildings,
        viewports.viewport_water_clip,
    ],
)
def test_spatial_joins_are_equi_joins(spark, world, both_routes, plan_of, job):
    plan = plan_of(job(spark, world.folder))
    assert re.search(r"Join \[_cell", plan)
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize("job", [nearby.nearest_places, quality.quality_places])
def test_point_and_attribute_jobs_use_no_python_udfs(spark, world, plan_of, job):
    assert "Python" not in plan_of(job(spark, world.folder))


@pytest.mark.parametrize(
    "job", [buildings.places_in_buildings, water.buildings_on_water]
)
def test_join_decodes_each_footprint_once(spark, world, both_routes, decoded, job):
    job(spark, world.folder).collect()
    assert 0 < decoded.value <= len(world.rows("buildings")) + len(world.rows("water"))


def test_simple_points_are_not_decoded_in_python(spark, world, decoded):
    geocoding.reverse_geocode_places(spark, world.folder).collect()
    assert decoded.value <= sum(row.position is None for row in world.rows("places"))


def test_all_value_rules_share_one_scan(spark, world, plan_of):
    plan = plan_of(quality.quality_buildings(spark, world.folder))
    assert plan.count("FileScan") == 1 and "geometry" not in plan
