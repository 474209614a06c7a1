"""Streaming job tests with incremental input, restarts and a batch replayed after a failure."""

from datetime import timedelta
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from mapstead.plans import geocoding
from mapstead.sources.inputs import SCHEMAS
from mapstead.sources.tables import Target
from mapstead.streaming import requests
from mapstead.streaming.buildings import MAIN_COLUMNS, BuildingLanding, BuildingUpserts
from mapstead.streaming.requests import HourlyCountryCounts, LocalityVisits
from tests.support.tables import assert_rows_equal, join_covering_areas, group_by_key


def run_stream_with_failure(job, input_dir, table_name, rows):
    """Stream the rows as three files and return the job's result.

    The job fails after applying the second batch but before Spark commits it, forcing a replay.
    """
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("the cluster is gone")

    for file_index, chunk in enumerate(batched(rows, len(rows) // 3 + 1)):
        arrow_table = pa.Table.from_pylist(chunk, to_arrow_schema(SCHEMAS[table_name]))
        pq.write_table(arrow_table, input_dir / f"{file_index}.parquet")
        if file_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.start(str(input_dir)).awaitTermination()
        else:
            job.start(str(input_dir)).awaitTermination()
    return job.result()


def stream_geocode_requests(job, input_dir, tables):
    rows = sorted(tables.rows("geocode_requests"), key=lambda row: row["received_at"])
    return run_stream_with_failure(job, input_dir, "geocode_requests", rows)


def areas_by_request(tables, areas, column):
    points = (
        (row, (row["lon"], row["lat"])) for row in tables.features("geocode_requests")
    )
    return group_by_key(
        (row["request_id"], area[column])
        for row, area in join_covering_areas(points, areas)
    )


def test_appends_buildings_exactly_once(spark, tables, tmp_path):
    rows = tables.rows("building_deliveries")
    job = BuildingLanding(Target.fresh(spark))
    expected = [
        (
            *map(row.get, MAIN_COLUMNS),
            None if row["geometry"] is None else len(row["geometry"]),
            *row.sides,
        )
        for row in rows
        if row.in_region
    ]
    assert_rows_equal(
        run_stream_with_failure(job, tmp_path, "building_deliveries", rows),
        expected,
        rel=0,
    )
    assert job.table.manifest().groupBy().sum("row_count").first()[0] == len(expected)


def test_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, tables, tmp_path
):
    rows = tables.rows("building_deliveries")
    expected = []
    for records in group_by_key((row["id"], row) for row in rows).values():
        latest = max(records, key=lambda row: (row["version"], row["delivery"]))
        history = len({row["version"] for row in records}), min(
            row["delivery"] for row in records
        )
        expected.append((*map(latest.get, MAIN_COLUMNS), *history))
    job = BuildingUpserts(Target.fresh(spark))
    assert_rows_equal(
        run_stream_with_failure(job, tmp_path, "building_deliveries", rows[::-1]),
        expected,
    )


def expected_hourly_counts(tables):
    areas = tables.features("division_areas", is_territorial=True)
    areas = [
        a
        for a in areas
        if a["subtype"] in ("country", "dependency") and a["country"] is not None
    ]
    countries = areas_by_request(tables, areas, "country")
    late_flags = group_by_key(
        (
            (
                row["requested_at"].replace(minute=0, second=0, microsecond=0),
                min(countries[row["request_id"]], default="unlocated"),
            ),
            row["received_at"] - row["requested_at"] > timedelta(minutes=10),
        )
        for row in tables.features("geocode_requests")
    )
    return [(*key, len(flags), sum(flags)) for key, flags in late_flags.items()]


def test_hourly_counts_include_every_late_request_once(spark, tables, tmp_path):
    job = HourlyCountryCounts(
        Target.fresh(spark), geocoding.countries(spark, tables.folder)
    )
    assert_rows_equal(
        stream_geocode_requests(job, tmp_path, tables), expected_hourly_counts(tables)
    )


def test_hourly_counts_are_independent_of_file_order(spark, world, tmp_path):
    job = HourlyCountryCounts(
        Target.fresh(spark), geocoding.countries(spark, world.folder)
    )
    reversed_rows = world.rows("geocode_requests")[::-1]
    assert_rows_equal(
        run_stream_with_failure(job, tmp_path, "geocode_requests", reversed_rows),
        expected_hourly_counts(world),
    )


def test_future_timestamp_does_not_drop_other_requests_as_late(spark, world, tmp_path):
    rows = world.rows("geocode_requests")
    # Deliberately corrupt record: received_at is about a hundred years in the future.
    outlier = rows[0] | {
        "request_id": -1,
        "received_at": rows[0]["received_at"].replace(year=2126),
    }
    job = HourlyCountryCounts(
        Target.fresh(spark), geocoding.countries(spark, world.folder)
    )
    counts_df = run_stream_with_failure(
        job, tmp_path, "geocode_requests", [outlier, *rows]
    )
    expected_count = len(world.features("geocode_requests")) + 1
    assert_rows_equal(counts_df.groupBy().sum("request_count"), [(expected_count,)])


def test_deduplicates_requests_regardless_of_delay(spark, world, tmp_path, monkeypatch):
    monkeypatch.setattr(requests, "SETTLE_BATCHES", 2)
    rows = world.rows("geocode_requests")
    job = HourlyCountryCounts(
        Target.fresh(spark), geocoding.countries(spark, world.folder)
    )
    assert_rows_equal(
        run_stream_with_failure(job, tmp_path, "geocode_requests", rows + rows),
        expected_hourly_counts(world),
    )
    assert not list(
        Path(job.target.location).glob("_progress/*/state")
    ), "nothing can expire"


def locality_visits(tables):
    localities = tables.features(
        "division_areas", subtype="locality", is_territorial=True
    )
    localities_by_request = areas_by_request(tables, localities, "id")
    visits = []
    for device_id, locality_id, requested_at in sorted(
        (
            row["device_id"],
            min(localities_by_request[row["request_id"]]),
            row["requested_at"],
        )
        for row in tables.features("geocode_requests")
        if row["device_id"] is not None and localities_by_request[row["request_id"]]
    ):
        same_session_key = visits and visits[-1][:2] == [device_id, locality_id]
        if not same_session_key or requested_at - visits[-1][3] > timedelta(minutes=30):
            visits.append([device_id, locality_id, requested_at, requested_at, 0])
        visits[-1][3:] = requested_at, visits[-1][4] + 1
    return visits


def test_late_requests_extend_and_merge_visits(spark, tables, tmp_path):
    job = LocalityVisits(
        Target.fresh(spark), geocoding.localities(spark, tables.folder)
    )
    assert_rows_equal(
        stream_geocode_requests(job, tmp_path, tables), locality_visits(tables)
    )


def test_stream_cleans_up_intermediate_tables(spark, world, tmp_path):
    job = LocalityVisits(Target.fresh(spark), geocoding.localities(spark, world.folder))
    shared_dir = Path(job.target.location).parent
    work_dirs_before = set(shared_dir.glob("work-*"))
    assert stream_geocode_requests(job, tmp_path, world).count() > 0
    assert set(shared_dir.glob("work-*")) == work_dirs_before
