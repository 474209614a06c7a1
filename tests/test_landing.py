"""Test release ingestion: landed rows, table documentation, schema drift, reruns and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.pipelines.graph_element_registry import (
    GraphElementRegistry,
    graph_element_registration_context,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapstead.model.drift import SchemaDriftError
from mapstead.model.layers import (
    BUILDINGS,
    DIVISION_AREAS,
    LAYERS,
    PLACES,
    TEXT,
    WATER,
    column,
)
from mapstead.plans import declarative, landing, native
from mapstead.sources import inputs, releases
from mapstead.sources.folders import Folder
from mapstead.sources.releases import Release
from mapstead.sources.tables import StoredTable, Target, table_properties
from tests.conftest import LATER_RELEASE
from tests.support import plain
from tests.support.tables import BBOX_FIELDS, assert_rows_equal, collect_rows


def assert_landed(target, layer, source_rows):
    expected = [
        (*list(row.values())[:-1], *row.sides) for row in source_rows if row.in_region
    ]
    landed_df = target.table(layer).read()
    assert landed_df.columns == [*list(source_rows[0])[:-1], *BBOX_FIELDS]
    assert sorted(map(repr, collect_rows(landed_df))) == sorted(map(repr, expected))


def test_land_release_preserves_all_in_region_rows(spark, world, release):
    target = Target.fresh(spark)
    summary_df = landing.land_release(
        spark, release.root, schema=target.schema, location=target.location
    )
    expected = []
    for layer, column_count in zip(LAYERS, (20, 27, 16, 19)):
        source_rows = world.rows(layer.name)
        assert_landed(target, layer, source_rows)
        bboxes = [row.sides for row in source_rows if row.in_region]
        assert landing.build_table_listing(target, layer).count() == len(bboxes)
        counts = len(source_rows), len(bboxes), column_count
        expected.append(
            (layer.name, layer.theme, layer.type, *counts, *plain.union_bbox(bboxes))
        )
    assert_rows_equal(summary_df, expected)


def test_rerun_is_idempotent_and_new_release_overwrites_rows(spark, world, release):
    target = Target.fresh(spark)
    for _ in range(2):
        assert landing.update_tables(release, target, layers=[PLACES]) == [PLACES]
        assert_landed(target, PLACES, world.rows("places"))

    refreshed_df = landing.refresh_table(
        Release(release.root, LATER_RELEASE), target, PLACES
    )
    old_ids = {row["id"] for row in world.rows("places") if row.in_region}
    new_ids = [row["id"] for row in world.rows("raw_places_next") if row.in_region]
    assert_rows_equal(
        refreshed_df.select("id", "was_landed"),
        [(key, key in old_ids) for key in new_ids],
    )
    assert_landed(target, PLACES, world.rows("raw_places_next"))
    assert target.table(PLACES).read().schema == PLACES.table_schema


def test_interrupted_update_resumes_from_persisted_state(
    spark, world, release, monkeypatch
):
    target = Target.fresh(spark)
    original_write_text = Folder.write_text

    def fail_on_water_marker(marker, text):
        if "/water/" in marker.path:
            original_write_text(marker, text[:9])
            raise ConnectionError("the cluster is gone")
        original_write_text(marker, text)

    monkeypatch.delattr(Folder, "rename")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_text", fail_on_water_marker)
        landing.update_tables(release, target, workers=1)
    assert list(Path(target.location).glob("water/v*/*.parquet"))
    assert target.table(WATER).read().count() == 0

    unregistered_target = replace(target, schema=f"{target.schema}_restarted")
    assert landing.update_tables(release, unregistered_target) == [
        WATER,
        DIVISION_AREAS,
    ]
    for layer in LAYERS:
        assert_landed(unregistered_target, layer, world.rows(layer.name))


def test_missing_source_folder_fails_before_any_write(spark, release):
    target = Target.fresh(spark)
    with pytest.raises(
        FileNotFoundError, match=f"Release {LATER_RELEASE} has no buildings"
    ):
        landing.update_tables(Release(release.root, LATER_RELEASE), target)
    assert not list(Path(target.location).glob("places/*"))


def build_schema_drift_cases(df):
    return {
        ("missing_column", "version"): df.drop("version"),
        ("missing_column", "bbox"): df.drop("bbox"),
        ("extra_column", "note"): df.withColumn("note", F.lit("")),
        ("wrong_type", "version"): df.withColumn(
            "version", F.col("version").cast("long")
        ),
        ("wrong_type", "names"): df.withColumn(
            "names", F.col("names").dropFields("rules")
        ),
        ("wrong_order", "id"): df.selectExpr("names", "* EXCEPT (names)"),
    }


def test_schema_drift_is_rejected_and_leaves_table_unchanged(spark, world, release):
    target = Target.fresh(spark)
    df = inputs.rows(spark, world.folder, WATER)
    landing.update_tables(release, target, layers=[WATER])
    for (problem, column_name), drifted_df in build_schema_drift_cases(df).items():
        drifted_release = Release(release.root, f"{problem}-{column_name}")
        drifted_df.write.parquet(drifted_release.folder(WATER))
        with pytest.raises(SchemaDriftError, match=f"'{column_name}'") as exc_info:
            landing.update_tables(drifted_release, target, layers=[WATER])
        assert (exc_info.value.problem, exc_info.value.column) == (problem, column_name)
    assert_landed(target, WATER, world.rows("water"))


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_schema_drift_in_single_file_is_rejected(
    spark, world, tmp_path, monkeypatch, arrow_can_open
):
    monkeypatch.setattr(releases, "_arrow_can_open", lambda folder: arrow_can_open)
    target = Target.fresh(spark)
    df = inputs.rows(spark, world.folder, WATER)
    for (problem, column_name), drifted_df in build_schema_drift_cases(df).items():
        mixed_release = Release(f"{tmp_path}/a b", f"{problem}-{column_name}")
        drifted_df.write.parquet(mixed_release.folder(WATER))
        (drifted_file,) = Path(mixed_release.folder(WATER)).glob("*.parquet")
        for valid_stem in "0", "z":
            shutil.copyfile(
                f"{world.folder}/raw_water.parquet", drifted_file.with_stem(valid_stem)
            )
        with pytest.raises(
            SchemaDriftError, match=f"{drifted_file.name}: column '{column_name}'"
        ) as exc_info:
            landing.update_tables(mixed_release, target, layers=[WATER])
        assert exc_info.value.problem == problem
    assert not list(Path(target.location).glob("water/*"))


def test_cleanup_removes_only_unused_versions_created_by_current_process(
    spark, world, release
):
    target = Target.fresh(spark)
    for name in release.name, LATER_RELEASE:
        landing.update_tables(Release(release.root, name), target, layers=[PLACES])
    other_run_dir = Path(target.location, "places/v000009-of-another-run")
    other_run_dir.mkdir()
    assert len(target.table(PLACES).versions.unused()) == 2
    assert [folder.name for folder in landing.clean_tables(target)] == [
        other_run_dir.name
    ]
    assert len(list(other_run_dir.parent.glob("v*"))) == 2 and other_run_dir.exists()
    assert_landed(target, PLACES, world.rows("raw_places_next"))
    assert (
        table_properties(spark, target.qualified("places"))["source.release"]
        == LATER_RELEASE
    )


def test_data_dictionary(spark, world):
    entries = landing.build_data_dictionary(spark, world.folder).collect()
    columns = [
        (x.name, n, i)
        for x in LAYERS
        for i, n in enumerate(x.table_schema.names, start=1)
    ]
    assert [tuple(entry[:3]) for entry in entries] == columns
    assert all(
        entry.column_comment and "\n" in entry.table_comment for entry in entries
    )
    enum_entries = [entry for entry in entries if entry.allowed_values]
    assert len(enum_entries) == 11
    assert all(
        e.allowed_values.replace(",", ", ") in e.column_comment for e in enum_entries
    )


def test_comments_update_on_replace_and_preserve_special_characters(spark):
    target = Target.fresh(spark)
    df = spark.sql("SELECT 'a' AS id")
    for comment in "first", 'It\'s "quoted",\nwith `ticks`, a \\ and ${a:variable}':
        table = StoredTable(
            target, "notes", StructType([column("id", TEXT, comment)]), comment
        )
        table.replace(df)
        assert spark.catalog.getTable(table.full_name).description == comment
        assert table.read().schema["id"].metadata["comment"] == comment


def test_landed_tables_are_read_with_native_geometry(spark, world):
    expected = []
    for layer in LAYERS:
        for row in (row for row in world.rows(layer.name) if row.in_region):
            is_unreadable = row.parsed[0] in ("missing", "malformed")
            srid_and_size = (
                (None, None) if is_unreadable else (4326, len(row["geometry"]))
            )
            expected.append(
                (
                    layer.name,
                    row["id"],
                    *srid_and_size,
                    "geometry(4326)",
                    "xmin,ymin,xmax,ymax",
                )
            )
    assert PLACES.table_schema["geometry"].metadata["srid"] == 4326
    assert_rows_equal(native.read_native_geometry(spark, world.folder), expected)


def test_inventory(spark, world, release):
    def make_entry(name, layer, table, is_latest):
        rows = world.rows(table)
        return name, layer.theme, layer.type, len(rows), ",".join(rows[0]), is_latest, 1

    expected = [
        make_entry(release.name, layer, layer.name, layer is not PLACES)
        for layer in LAYERS
    ]
    expected.append(make_entry(LATER_RELEASE, PLACES, "raw_places_next", True))
    assert_rows_equal(releases.inventory(spark, release.root), expected)
    assert releases.inventory(spark, f"{release.root}/nothing").count() == 0


class RecordingRegistry(GraphElementRegistry):
    def __init__(self):
        self.outputs, self.flows = {}, {}

    def register_output(self, output):
        self.outputs[output.name] = output

    def register_flow(self, flow):
        self.flows[flow.target] = flow

    def register_sql(self, sql_text, file_path):
        raise AssertionError("no SQL is declared")


def test_declare_tables_registers_pipeline_outputs_and_flows(spark, world, release):
    with graph_element_registration_context(registry := RecordingRegistry()):
        declarative.declare_tables(spark, release)
    declared = {
        name: (output.comment, output.schema)
        for name, output in registry.outputs.items()
    }
    assert declared == {
        layer.name: (layer.description, layer.table_schema) for layer in LAYERS
    }
    assert all(
        output.cluster_by == list(BBOX_FIELDS) for output in registry.outputs.values()
    )
    expected = [(row["id"],) for row in world.rows("buildings") if row.in_region]
    buildings_df = registry.flows["buildings"].func()
    assert buildings_df.columns == BUILDINGS.table_schema.names
    assert_rows_equal(buildings_df.select("id"), expected)
