"""End-to-end CLI tests, from reading a release on disk to saving results."""

import json
import shutil
import uuid

import pytest

from mapstead import jobs
from mapstead.__main__ import main
from mapstead.plans import updates
from tests.support import plain
from tests.support.tables import assert_rows_equal, meeting_pairs

SMALL_BBOX = (9.5, 48.5, 9.503, 48.503)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a command in a per-test schema and parses its JSON output."""
    schema = f"by_command_{uuid.uuid4().hex}"

    def run_command(*args):
        main([*map(str, args), "--schema", schema])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_land_recluster_and_query_region(spark, world, release, run, tmp_path):
    region_rows = [
        row
        for row in world.rows("buildings")
        if plain.boxes_overlap(row.sides, SMALL_BBOX)
    ]
    report = run("land", release.root, "--region", *SMALL_BBOX)
    assert {line["table_name"]: line["landed_rows"] for line in report}[
        "buildings"
    ] == len(region_rows)
    assert [line["row_count"] for line in run("recluster", "buildings")] == [
        len(region_rows)
    ] * 2
    (obsolete_entry,) = run("obsolete")
    assert "/buildings/v000001-" in obsolete_entry["path"]
    assert len(run("describe")) == 20 + 27 + 16 + 19

    run("window", "buildings", "--box", *SMALL_BBOX, "--save", tmp_path / "found")
    window = plain.rectangle(*SMALL_BBOX)
    expected = [
        (r["id"],)
        for r in region_rows
        if r.box and r.shape and plain.intersects(r.shape, window)
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "found")).select("id"), expected
    )


def test_job_runs_on_landed_tables(spark, world, release, run, tmp_path):
    run("land", release.root)
    run("run", "places_in_buildings", "--save", tmp_path / "pairs")
    landed_tables = (
        [row for row in world.rows(name) if row.in_region]
        for name in ("places", "buildings")
    )
    expected = [
        (place["id"], building["id"])
        for place, building in meeting_pairs(*landed_tables)
    ]
    saved_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert_rows_equal(saved_df.select("place_id", "building_id"), expected)


def test_job_keyword_arguments_become_cli_options(spark, world, run, tmp_path):
    path_args = "--folder", world.folder, "--save", tmp_path / "places"
    run("run", "box_window_places", "--window", *SMALL_BBOX, *path_args)
    expected = [
        (row["id"],)
        for row in world.rows("places")
        if plain.boxes_overlap(row.sides, SMALL_BBOX)
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "places")).select("id"), expected
    )


def test_merge_after_stream_preserves_release_rows_and_is_idempotent(
    world, release, run, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    shutil.copy(f"{world.folder}/building_deliveries.parquet", input_dir)
    run("stream", "current_buildings", input_dir)
    command = "merge", release.root, f"{world.folder}/building_deliveries.parquet"
    report = run(*command)
    expected = world.sql(updates.MERGE_BUILDING_DELIVERIES_SQL)
    assert sum(line["count"] for line in report) == len(expected)
    assert run(*command) == report


def test_recluster_new_only_rewrites_appended_rows_once(world, release, run):
    in_region_count = sum(row.in_region for row in world.rows("building_deliveries"))
    report = run("append", release.root, f"{world.folder}/building_deliveries.parquet")
    assert sum(line["rows_added"] for line in report) == in_region_count
    for expected_count in in_region_count, 0:
        assert (
            run("recluster", "buildings", "--new-only")[0]["rows_rewritten"]
            == expected_count
        )


def test_stream_processes_available_files_once_and_stops(world, run, tmp_path):
    shutil.copy(f"{world.folder}/building_deliveries.parquet", tmp_path)
    in_region_count = sum(row.in_region for row in world.rows("building_deliveries"))
    for _ in range(2):
        assert run("stream", "delivered_buildings", tmp_path) == [
            {"table_rows": in_region_count}
        ]


def test_lists_inventory_and_jobs(spark, release, capsys):
    main(["inventory", release.root])
    assert len(capsys.readouterr().out.splitlines()) == 5
    main(["jobs"])
    output = capsys.readouterr().out
    assert all(
        name in output and jobs.get_summary(job) in output
        for name, job in jobs.JOBS_BY_NAME.items()
    )
