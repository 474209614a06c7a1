"""Data skipping with spatial clustering: per-file envelopes, pruned scans and skipping metrics."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.geometry import relate
from mapstead.model.layers import BUILDINGS, LAYERS, LayerSpec
from mapstead.operators import spatial
from mapstead.operators.grid import join_by_box_range
from mapstead.plans.landing import land, land_raw_tables
from mapstead.plans.windows import CENTRAL_WINDOW
from mapstead.sources import inputs
from mapstead.sources.tables import (
    ClusteredTable,
    PartialScan,
    UnclusteredTable,
    Target,
)
from mapstead.workspace import run_concurrently

# Minimum file count, so that data skipping can be observed even on small tables.
MIN_FILES = 16

LAYOUTS = {"clustered": ClusteredTable, "unclustered": UnclusteredTable}


def file_envelope_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all layers and list each data file with its row count and envelope."""
    target = land_raw_tables(folder, Target.fresh(spark), min_files=MIN_FILES)
    return inputs.union_layers(lambda layer: target.table(layer).manifest())


def scan_window(table: ClusteredTable, window: boxes.Box) -> PartialScan:
    """Scan for rows whose bbox is valid and whose bbox and geometry both intersect a window.

    Files are pruned by envelope, row groups by their statistics and rows by bbox, so only the
    remaining geometries are decoded.
    """
    scan = table.scan(window)
    candidates = scan.rows.where(boxes.is_valid(boxes.FLAT_BOX_SQL))
    return scan._replace(
        rows=candidates.where(relate.intersects_box("geometry", F.expr(window.sql)))
    )


def scan_intersecting(table: ClusteredTable, shapes: DataFrame) -> PartialScan:
    """Spatially join a table's rows to the shapes they intersect, for any number of shapes.

    ``shapes`` must have ``bbox`` and ``geometry``; its other columns are included in the result.
    Only files whose envelope intersects the bbox of at least one shape are opened.
    """

    def prune_files(files: DataFrame) -> DataFrame:
        return join_by_box_range(
            files, boxes.FLAT_BOX_SQL, shapes.select("bbox").distinct(), "bbox"
        )

    scan = table.scan_files(prune_files)
    pairs = spatial.spatial_join(
        scan.rows.selectExpr("*", f"{boxes.FLAT_BOX_SQL} AS bbox"), shapes
    )
    columns = *table.schema.names, *shapes.drop("bbox", "geometry").columns
    return scan._replace(rows=pairs.select(*columns))


def skipping_window_scan(
    spark: SparkSession, folder: str, window: boxes.Box = CENTRAL_WINDOW
) -> DataFrame:
    """Ingest the buildings, then find those that intersect a window using file pruning.

    The metadata of the result's ``id`` column reports ``files_opened`` and ``files_skipped``.
    """
    target = land_raw_tables(folder, Target.fresh(spark), [BUILDINGS], MIN_FILES)
    buildings, opened, skipped = scan_window(target.table(BUILDINGS), window)
    metrics = {"files_opened": opened, "files_skipped": skipped}
    return buildings.select("id", "class", "height", *boxes.BBOX_FIELDS).withMetadata(
        "id", metrics
    )


def skipping_report(
    features: DataFrame, files: DataFrame, windows: DataFrame
) -> DataFrame:
    """Count matching rows, files scanned and rows scanned per layer, layout and window.

    ``features`` has ``layer`` and ``box``; ``files`` also has ``layout`` and ``row_count``.
    ``windows`` has ``area_id`` and a valid ``bbox``.
    """
    group_keys = ["layer", "layout", "area_id"]
    exploded_layouts = F.explode(F.lit(list(LAYOUTS)))
    matches = join_by_box_range(
        features.unionByName(files, allowMissingColumns=True), "box", windows, "bbox"
    )
    matches = matches.groupBy(*group_keys).agg(
        F.expr("count_if(layout IS NULL) AS rows_matched"),
        F.expr("count(layout) AS files_hit"),
        F.expr("sum(row_count) AS rows_read"),
    )
    # One row per layer and layout.
    table_stats = files.groupBy("layer", "layout").agg(
        F.expr("sum(row_count) AS table_rows"), F.expr("count(*) AS file_count")
    )
    count_columns = (
        "table_rows",
        "rows_matched",
        "file_count",
        "files_hit",
        "rows_read",
    )
    return (
        windows.select("area_id", inputs.explode_layers())
        .unionByName(
            matches.withColumnRenamed("layout", "only_in"), allowMissingColumns=True
        )
        .withColumn("layout", exploded_layouts)
        .where("only_in IS NULL OR only_in = layout")
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_matched", "files_hit", "rows_read")
            )
        )
        .join(F.broadcast(table_stats), ["layer", "layout"], "left")
        .selectExpr(
            *group_keys, *(f"nvl({name}, 0) AS {name}" for name in count_columns)
        )
    )


def layout_skipping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every layer with and without clustering, and compare data skipping per search area."""
    target = Target.fresh(spark, "layouts")

    def get_table(layer: LayerSpec, layout: str) -> ClusteredTable:
        table_name = f"{layer.name}_{layout}"
        return LAYOUTS[layout](
            target, table_name, layer.table_schema, layer.description, MIN_FILES
        )

    def write_table(job: tuple[LayerSpec, str]) -> DataFrame:
        layer, layout = job
        land(get_table(*job), layer, inputs.rows(spark, folder, layer))
        labels = f"'{layer.name}' AS layer", f"'{layout}' AS layout"
        return (
            get_table(*job)
            .manifest()
            .selectExpr(*labels, "row_count", f"{boxes.FLAT_BOX_SQL} AS box")
        )

    files = reduce(
        DataFrame.union,
        run_concurrently(spark, write_table, product(LAYERS, LAYOUTS), workers=8),
    )
    features = inputs.union_layers(
        lambda layer: get_table(layer, "clustered").read().select(*boxes.BBOX_FIELDS)
    )
    windows = inputs.table(spark, folder, "search_areas").where(boxes.is_valid("bbox"))
    return skipping_report(
        features.selectExpr("layer", f"{boxes.FLAT_BOX_SQL} AS box"),
        files,
        windows.select("area_id", "bbox"),
    )


def layout_summary(table: ClusteredTable) -> DataFrame:
    """Summarize a table's current contents, file count and mean file envelope area in one row."""
    row_stats = table.read().selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT id) AS distinct_ids",
        "nvl(sum(length(geometry)), 0) AS geometry_bytes",
    )
    file_stats = table.manifest().selectExpr(
        "count(*) AS file_count",
        "avg((xmax - xmin) * (ymax - ymin)) AS mean_envelope_area",
    )
    combined_stats = row_stats.unionByName(file_stats, allowMissingColumns=True)
    return combined_stats.select(
        *(F.max(name).alias(name) for name in combined_stats.columns)
    )


def recluster(table: ClusteredTable) -> DataFrame:
    """Rewrite a table into well-clustered files, and return its summary before and after."""
    before = layout_summary(table).selectExpr("'before' AS stage", "*")
    table.rewrite()
    return before.union(layout_summary(table).selectExpr("'after' AS stage", "*"))
