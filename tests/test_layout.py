"""Tests for spatial clustering, file bounding boxes and file skipping."""

from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest

from mapstead.functions.boxes import Box
from mapstead.model.layers import BUILDINGS, WATER
from mapstead.plans import landing, layout
from mapstead.settings import ROWS_PER_FILE, configured
from mapstead.sources import inputs
from mapstead.sources.tables import UnclusteredTable, Target
from tests.support import plain
from tests.support.tables import (
    LAYER_NAMES,
    BBOX_FIELDS,
    Feature,
    assert_rows_equal,
    group_by_key,
    meeting_pairs,
)
from tests.support.world import RawTableGenerator, write_tables


def area(box):
    return (box[2] - box[0]) * (box[3] - box[1])


@pytest.fixture
def buildings(spark, sample):
    target = landing.land_raw_tables(
        sample.folder, Target.fresh(spark), [BUILDINGS], min_files=16
    )
    return target.table(BUILDINGS)


def test_manifest_matches_data_files(buildings):
    expected = []
    for path in Path(buildings.target.location).glob("buildings/v*/*.parquet"):
        boxes = [
            tuple(row.values())
            for row in pq.read_table(path, columns=list(BBOX_FIELDS)).to_pylist()
        ]
        expected.append(
            (f"{path.parent.name}/{path.name}", len(boxes), *plain.union_bbox(boxes))
        )
    assert len(expected) == 16
    assert_rows_equal(buildings.manifest(), expected, rel=0)


def test_files_with_large_geometries_are_balanced_by_bytes(spark, tmp_path):
    # Landing never parses geometries, so zero-filled bytes of the right length work as placeholders.
    def make_lake(index):
        x = index / 100
        num_bytes = 50_000 if index < 80 else 100
        bbox = dict(zip(BBOX_FIELDS, (x, 50, x, 50)))
        return {"id": f"lake-{index}", "geometry": bytes(num_bytes), "bbox": bbox}

    folder = write_tables(
        tmp_path, raw_water=[make_lake(index) for index in range(1_000)]
    )
    with configured(spark, {ROWS_PER_FILE.key: 1_000}):
        water = landing.land_raw_tables(folder, Target.fresh(spark), [WATER]).table(
            WATER
        )
    sizes_by_file = group_by_key(
        water.read().selectExpr("input_file_name()", "length(geometry)").collect()
    )
    assert sum(map(len, sizes_by_file.values())) == 1_000
    assert len(sizes_by_file) >= 8 and max(map(sum, sizes_by_file.values())) < 750_000


def test_file_envelope_manifest(spark, sample):
    files_by_layer = group_by_key(
        (row[0], row)
        for row in layout.file_envelope_manifest(spark, sample.folder).collect()
    )
    for layer in LAYER_NAMES:
        landed_boxes = [row.sides for row in sample.rows(layer) if row.in_region]
        assert sum(row.row_count for row in files_by_layer[layer]) == len(landed_boxes)
        assert plain.union_bbox(
            row[3:] for row in files_by_layer[layer]
        ) == plain.union_bbox(landed_boxes)
    envelopes = [row[3:] for row in files_by_layer["buildings"]]
    assert median(map(area, envelopes)) <= area(plain.union_bbox(envelopes)) / 16


def test_scan_skips_files_without_losing_rows(buildings, sample):
    for window, max_files in (Box(9, 48, 10, 49), 6), (Box(-170, -80, -160, -70), 0):
        scan = buildings.scan(window)
        expected = [
            r
            for r in sample.rows("buildings")
            if r.in_region and plain.boxes_overlap(r.sides, window)
        ]
        assert_rows_equal(scan.rows.select("id"), [(row["id"],) for row in expected])
        assert len(scan.rows.inputFiles()) == scan.files_opened <= max_files
        assert scan.files_opened + scan.files_skipped == 16


def test_spatial_join_skips_files_without_losing_matches(spark, buildings, sample):
    landed_rows = [row for row in sample.rows("buildings") if row.in_region and row.box]
    centres = [plain.bbox_centre(row.box) for row in landed_rows[:2]]
    triangles = [
        plain.polygon([(x - 0.01, y), (x + 0.01, y), (x, y + 0.01)]) for x, y in centres
    ]
    areas = [
        Feature(
            area_id=index,
            geometry=shape.wkb(),
            bbox=dict(zip(BBOX_FIELDS, shape.envelope)),
        )
        for index, shape in enumerate(triangles)
    ]
    bbox_ddl = ", ".join(f"{field}: double" for field in BBOX_FIELDS)
    areas_df = spark.createDataFrame(
        areas, f"area_id int, geometry binary, bbox struct<{bbox_ddl}>"
    )
    expected = [
        (row["id"], shape["area_id"])
        for row, shape in meeting_pairs(landed_rows, areas)
    ]

    scan = layout.scan_intersecting(buildings, areas_df)
    assert_rows_equal(scan.rows.select("id", "area_id"), expected)
    assert expected and scan.files_opened < scan.files_skipped


def test_skipping_window_scan(spark, tables):
    window = (5, 45, 15, 52)
    expected = [
        (row["id"], row["class"], row["height"], *row.box)
        for row in tables.rows("buildings")
        if row.box and row.shape and plain.boxes_overlap(row.box, window)
        if plain.intersects(row.shape, plain.rectangle(*window))
    ]
    result_df = layout.skipping_window_scan(spark, tables.folder)
    assert_rows_equal(result_df, expected, rel=0)
    assert result_df.schema["id"].metadata["files_opened"] == len(
        result_df.inputFiles()
    )


def test_layout_skipping_report(spark, tables):
    report = layout.layout_skipping_report(spark, tables.folder).collect()
    boxes_by_layer = {
        layer: [row.sides for row in tables.rows(layer) if row.in_region]
        for layer in LAYER_NAMES
    }
    assert sorted(row[:5] for row in report) == sorted(
        (
            layer,
            layout_name,
            window["area_id"],
            len(boxes),
            sum(plain.boxes_overlap(b, window.box) for b in boxes),
        )
        for layer, boxes in boxes_by_layer.items()
        for layout_name in ("clustered", "unclustered")
        for window in tables.rows("search_areas")
        if window.box
    )
    assert all(row.rows_matched <= row.rows_read <= row.table_rows for row in report)
    assert all(row.files_hit <= row.file_count for row in report)
    rows_read = group_by_key(
        (row.layout, row.rows_read) for row in report if row.layer == "buildings"
    )
    assert sum(rows_read["clustered"]) < sum(rows_read["unclustered"])


def test_reclustering_preserves_rows_and_shrinks_file_envelopes(spark, sample):
    target = Target.fresh(spark)
    unclustered = UnclusteredTable(
        target, "buildings", BUILDINGS.table_schema, "scattered", 64
    )
    landing.land(unclustered, BUILDINGS, inputs.rows(spark, sample.folder, BUILDINGS))
    original_df = unclustered.read()
    table = target.table(BUILDINGS, min_files=16)

    after, before = sorted(layout.recluster(table).collect())
    assert before[1:4] == after[1:4] and (before.file_count, after.file_count) == (
        64,
        16,
    )
    assert after.mean_envelope_area < before.mean_envelope_area / 2
    assert sorted(map(repr, table.read().collect())) == sorted(
        map(repr, original_df.collect())
    )
    assert table.read().schema == BUILDINGS.table_schema


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_water=[RawTableGenerator(0).body_of_water()] * 800
    )
    table = landing.land_raw_tables(
        folder, Target.fresh(spark), [WATER], min_files=8
    ).table(WATER)
    row_counts = [row.row_count for row in table.manifest().collect()]
    assert sum(row_counts) == 800 and max(row_counts) < 200
