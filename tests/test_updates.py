"""Tests for appending, merging and comparing deliveries and releases."""

from mapstead.model.layers import BUILDINGS
from mapstead.plans import landing, updates
from mapstead.sources import inputs, upserts
from mapstead.sources.tables import Target
from tests.support import plain
from tests.support.tables import BBOX_FIELDS, assert_rows_equal, group_by_key

MERGED_COLUMNS = ("id", "version", "delivery", "class", "height", *BBOX_FIELDS)


def expected_growth_by_delivery(tables):
    rows = tables.rows("buildings") + tables.rows("building_deliveries")
    bboxes = []
    for delivery, delivery_rows in sorted(
        group_by_key((row.get("delivery", 0), row) for row in rows).items()
    ):
        new_bboxes = [row.sides for row in delivery_rows if row.in_region]
        bboxes += new_bboxes
        yield delivery, len(new_bboxes), len(bboxes), *plain.union_bbox(bboxes), 0


def test_incremental_cluster_append(spark, tables):
    report_df = updates.incremental_cluster_append(spark, tables.folder)
    assert_rows_equal(
        report_df.drop("files_added"), expected_growth_by_delivery(tables)
    )


def test_append_deliveries_is_idempotent_even_after_rewrite(spark, world):
    table = Target.fresh(spark).table(BUILDINGS)
    source_dfs = [
        inputs.table(spark, world.folder, name)
        for name in ("raw_buildings", "building_deliveries")
    ]
    updates.append_deliveries(table, *source_dfs)
    files = set(table.read().inputFiles())
    row_count = table.read().count()

    updates.append_deliveries(table, *source_dfs)
    assert set(table.read().inputFiles()) == files
    table.rewrite()
    updates.append_deliveries(table, *source_dfs)
    assert table.read().count() == row_count
    assert_rows_equal(
        updates.growth_report(table).drop("files_added"),
        expected_growth_by_delivery(world),
    )


def test_recluster_recent_rewrites_only_new_files(spark, world):
    table = Target.fresh(spark).table(BUILDINGS)
    release_df = inputs.rows(spark, world.folder, BUILDINGS)
    deliveries_df = inputs.table(spark, world.folder, "building_deliveries")
    updates.append_deliveries(table, release_df, deliveries_df.where("false"))
    base_files = set(table.read().inputFiles())
    updates.append_deliveries(table, release_df, deliveries_df)
    files = set(table.read().inputFiles())
    rows = sorted(map(repr, table.read().collect()))

    report = updates.recluster_recent(table).first()
    assert files & set(table.read().inputFiles()) == base_files
    assert (report.files_replaced, report.files_written) == (len(files - base_files), 1)
    assert sorted(map(repr, table.read().collect())) == rows
    assert_rows_equal(table.manifest().groupBy().sum("row_count"), [(len(rows),)])


def test_recluster_new_files(spark, sample):
    rows = [
        r
        for r in sample.rows("buildings") + sample.rows("building_deliveries")
        if r.in_region
    ]
    expected = []
    for run, previous_delivery, latest_delivery in (1, 0, 3), (2, 3, 6), (3, 6, 6):
        loaded = [row for row in rows if row.get("delivery", 0) <= latest_delivery]
        new_count = sum(row.get("delivery", 0) > previous_delivery for row in loaded)
        expected.append(
            (
                run,
                new_count,
                len(loaded),
                sum(len(r["geometry"] or b"") for r in loaded),
                0,
            )
        )
    report = sorted(updates.recluster_new_files(spark, sample.folder).collect())
    assert [row[:5] for row in report] == expected
    assert report[0].area_after < report[0].area_before and report[2][5:] == (
        0,
        0,
        0,
        0,
    )


def test_merge_into_landed_table_is_order_independent_and_idempotent(
    spark, world, monkeypatch
):
    monkeypatch.setattr(upserts, "SETTLE_BATCHES", 4)
    target = landing.land_raw_tables(world.folder, Target.fresh(spark), [BUILDINGS])
    table = target.table(BUILDINGS)
    release_df = inputs.rows(spark, world.folder, BUILDINGS)
    base_files = set(table.read().inputFiles())
    deliveries_df = inputs.table(spark, world.folder, "building_deliveries")
    for predicate in "delivery = 5", "delivery = 2", "true":
        updates.merge_deliveries(table, release_df, deliveries_df.where(predicate))
    assert base_files < set(
        table.read().inputFiles()
    ), "the landed files were not rewritten"
    assert (
        len(spark.catalog.listTables(target.schema)) == 3
    ), "the view and two entries behind it"
    assert "/*+" not in spark.sql(f"SHOW CREATE TABLE {table.full_name}").first()[0]

    expected = world.sql(updates.MERGE_BUILDING_DELIVERIES_SQL)
    for table_type in "VIEW", "EXTERNAL":
        assert_rows_equal(
            updates.read_with_delivery(table).select(*MERGED_COLUMNS), expected
        )
        for df in (
            inputs.rows(spark, target, BUILDINGS),
            table.scan(landing.REGION).rows,
        ):
            assert_rows_equal(df.select("id", "version"), [row[:2] for row in expected])
        entry = spark.catalog.getTable(table.full_name)
        assert (entry.tableType, entry.description) == (
            table_type,
            BUILDINGS.description,
        )
        comments = [
            field.metadata["comment"] for field in spark.table(table.full_name).schema
        ]
        assert comments == [field.metadata["comment"] for field in table.schema]
        table.rewrite()
