"""Incremental updates to landed tables: append or merge the deliveries that follow a release."""

from dataclasses import replace
from functools import partial, reduce
from operator import call, or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.model.layers import BUILDINGS, VERSION
from mapstead.operators.clustering import with_source_row
from mapstead.operators.skew import Lookup
from mapstead.plans import statements
from mapstead.plans.landing import REGION, flatten_box, land_raw_tables, landed_rows
from mapstead.sources import inputs
from mapstead.sources.tables import (
    BATCH,
    CLUSTERING_PROPERTY,
    FILE_FOLDER_SQL,
    ClusteredTable,
    Target,
    table_properties,
)
from mapstead.sources.upserts import KeyedTable
from mapstead.workspace import run_concurrently

# Schema of the table log entry for each appended delivery.
_LOG_ENTRY = pa.schema(
    {"delivery": pa.int32()}
    | dict.fromkeys(("rows", "files", "files_rewritten"), pa.int64())
    | dict.fromkeys(boxes.BBOX_FIELDS, pa.float64())
)


def _find_pending_deliveries(
    table: ClusteredTable, df: DataFrame, region: boxes.Box
) -> dict[int, int]:
    """Map each uncommitted delivery id, in ascending order, to its row count in the region."""
    version = table.versions.current()
    counts_df = df.groupBy("delivery").agg(
        F.count_if(boxes.intersects_unvalidated("bbox", region.sql))
    )
    return {
        delivery_id: count
        for delivery_id, count in sorted(counts_df.collect())
        if not version.has(str(delivery_id))
    }


def append_deliveries(
    table: ClusteredTable,
    release_df: DataFrame,
    deliveries_df: DataFrame,
    region: boxes.Box = REGION,
) -> None:
    """Append deliveries without rewriting files. A new table loads the release as delivery 0.

    Both inputs must be file-backed. New deliveries are clustered in one shuffle, each into its own
    files, and then committed in order. Already committed deliveries are skipped, so the job is
    safe to restart.
    """

    def write_release() -> dict[int, str]:
        return {0: table.write(landed_rows(release_df, region))}

    def write_deliveries() -> dict[int, str]:
        if not (
            pending_counts := _find_pending_deliveries(table, deliveries_df, region)
        ):
            return {}
        pending_df = with_source_row(deliveries_df).where(
            F.col("delivery").isin(*pending_counts)
        )
        pending_df = landed_rows(pending_df, region).withColumnRenamed(
            "delivery", BATCH
        )
        folder = table.write(pending_df, sum(pending_counts.values()))
        return {
            delivery_id: f"{folder}/{BATCH}={delivery_id}"
            for delivery_id in pending_counts
        }

    version = table.versions.current()
    write_tasks = (
        (write_deliveries,) if version.parts else (write_release, write_deliveries)
    )
    parts = reduce(or_, run_concurrently(table.spark, call, write_tasks))
    if not parts:
        table.register(version)
        return
    part_stats_df = (
        table.manifest(list(parts.values()))
        .groupBy(F.expr(f"{FILE_FOLDER_SQL} AS part"))
        .agg(
            F.sum("row_count").alias("rows"),
            F.count("*").alias("files"),
            *boxes.bounds_aggregates(),
        )
    )
    stats_by_part = {
        row.pop("part"): row for row in part_stats_df.toArrow().to_pylist()
    }
    new_versions = []
    for delivery_id, part in parts.items():
        previous_version = version
        entry = stats_by_part.get(part, {})
        version = version.adding(str(delivery_id), [part] if entry else [], entry)
        if not previous_version.parts:
            version = replace(version, settled=[part], recent=[])
        removed_parts = sorted(set(previous_version.parts) - set(version.parts))
        entry["files_rewritten"] = (
            table.manifest(removed_parts).count() if removed_parts else 0
        )
        new_versions.append(version)
    table.commit(*new_versions)


def growth_report(table: ClusteredTable) -> DataFrame:
    """Report what each appended delivery added, with the table's cumulative row count and extent.

    The statistics come from the table log, so they remain available after files are rewritten.
    """
    delivery_log = table.versions.current().deliveries
    entries = [
        {"delivery": int(name), **stats}
        for name, stats in delivery_log.items()
        if stats
    ]
    cumulative_window = Window.orderBy("delivery")
    return table.spark.createDataFrame(
        pa.Table.from_pylist(entries, _LOG_ENTRY)
    ).select(
        "delivery",
        F.expr("nvl(rows, 0) AS rows_added"),
        F.expr("sum(nvl(rows, 0))").over(cumulative_window).alias("table_rows"),
        *(
            F.expr(f"{field[1:]}({field})").over(cumulative_window).alias(field)
            for field in boxes.BBOX_FIELDS
        ),
        F.expr("nvl(files, 0) AS files_added"),
        "files_rewritten",
    )


def incremental_cluster_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the release and its deliveries to a new buildings table without rewriting files."""
    table = Target.fresh(spark).table(BUILDINGS)
    deliveries_df = inputs.table(spark, folder, "building_deliveries")
    append_deliveries(table, inputs.rows(spark, folder, BUILDINGS), deliveries_df)
    return growth_report(table)


def recluster_recent(table: ClusteredTable) -> DataFrame:
    """Recluster the files appended since the last run and return a one-row summary.

    Each appended batch spans the full extent, so until the batches are reclustered, every window
    query reads a file from each of them.
    """
    clustering_keys = table_properties(table.spark, table.full_name)[
        CLUSTERING_PROPERTY
    ]
    if tuple(clustering_keys.split(",")) != boxes.BBOX_FIELDS:
        raise ValueError(
            f"{table.full_name} is clustered by {clustering_keys}, which is not a box"
        )
    previous_version = table.versions.current()
    written_parts = table.settle()
    area_sql = "(xmax - xmin) * (ymax - ymin)"
    missing_files_df = table.manifest(previous_version.settled).join(
        table.manifest(), "file_name", "left_anti"
    )
    metric_dfs = (
        table.manifest(written_parts).selectExpr(
            "row_count AS rows_rewritten",
            "1 AS files_written",
            f"{area_sql} AS area_after",
        ),
        table.manifest(previous_version.recent).selectExpr(
            "1 AS files_replaced", f"{area_sql} AS area_before"
        ),
        table.read().selectExpr(
            "1 AS table_rows", "length(geometry) AS geometry_bytes"
        ),
        missing_files_df.selectExpr("1 AS other_files_changed"),
    )
    metric_names = (
        "rows_rewritten",
        "table_rows",
        "geometry_bytes",
        "other_files_changed",
    )
    metric_names += "files_replaced", "files_written", "area_before", "area_after"
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined_df.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in metric_names)
    )


def recluster_new_files(
    spark: SparkSession, folder: str, first_run_after: int = 3
) -> DataFrame:
    """Recluster after the first deliveries, after the remaining ones, and once with no new data."""
    table = Target.fresh(spark).table(BUILDINGS)
    release_df = inputs.rows(spark, folder, BUILDINGS)
    deliveries_df = inputs.table(spark, folder, "building_deliveries")
    reports = []
    for run, delivery_filter in enumerate(
        (f"delivery <= {first_run_after}", "true", "true"), start=1
    ):
        append_deliveries(table, release_df, deliveries_df.where(delivery_filter))
        reports.append(recluster_recent(table).selectExpr(f"{run} AS run", "*"))
    return reduce(DataFrame.union, reports)


def as_versioned_table(table: ClusteredTable) -> KeyedTable:
    """Wrap a buildings table to keep each id's highest version; the latest delivery breaks ties."""
    return KeyedTable(table, key=["id"], order=[VERSION, inputs.DELIVERY])


def prepare_delivery_records(deliveries_df: DataFrame) -> DataFrame:
    """Project delivery rows to the landed table's columns, followed by ``delivery``."""
    return flatten_box(deliveries_df).selectExpr("* EXCEPT (delivery)", "delivery")


def merge_deliveries(
    table: ClusteredTable,
    release_df: DataFrame,
    deliveries_df: DataFrame,
    region: boxes.Box = REGION,
) -> None:
    """Upsert one delivery at a time into a table that was landed from ``release_df``.

    A building is deleted if its latest record is outside the region. Only ids and versions are
    read from the release, once. Records outside the region are tracked too, so that a stale
    version inside the region is never inserted.
    """
    versioned_table = as_versioned_table(table)
    versioned_table.track(release_df.selectExpr("id", "version", "0 AS delivery"))
    table.register(table.versions.current())
    is_outside_region = ~boxes.intersects_unvalidated(
        boxes.FLAT_BOX_SQL, region.sql
    ).eqNullSafe(True)
    for delivery_id in _find_pending_deliveries(table, deliveries_df, region):
        updates_df = prepare_delivery_records(
            deliveries_df.where(F.col("delivery") == delivery_id)
        )
        versioned_table.upsert(str(delivery_id), updates_df, removed=is_outside_region)


def read_with_delivery(table: ClusteredTable) -> DataFrame:
    """Read a merged table, adding the ``delivery`` that each row came from."""
    updates_by_id = (
        as_versioned_table(table).ledger().where("delivery != 0").groupBy("id")
    )
    delivery_lookup = Lookup(
        updates_by_id.agg(F.expr("max(struct(version, delivery)).delivery AS delivery"))
    )
    return delivery_lookup.join(table.read(), ["id"], "left").fillna({"delivery": 0})


def merge_building_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land the buildings, merge all deliveries by version, and return the resulting rows."""
    table = land_raw_tables(folder, Target.fresh(spark), [BUILDINGS]).table(BUILDINGS)
    deliveries_df = inputs.table(spark, folder, "building_deliveries")
    merge_deliveries(table, inputs.rows(spark, folder, BUILDINGS), deliveries_df)
    return read_with_delivery(table).select(
        "id", "version", "delivery", "class", "height", *boxes.BBOX_FIELDS
    )


MERGE_BUILDING_DELIVERIES_SQL = f"""
    WITH winners AS (
        FROM (SELECT *, 0 AS delivery FROM raw_buildings UNION ALL FROM building_deliveries)
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY version DESC NULLS LAST, delivery DESC) = 1)
    SELECT id, version, delivery, class, height, {statements.flat_box_columns("bbox")}
    FROM winners WHERE {statements.overlaps_window("bbox", REGION)}"""
