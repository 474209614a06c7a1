"""Ingest a region's features from a release into documented, spatially clustered landing tables."""

import hashlib
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.model.drift import validate_schema
from mapstead.model.layers import LAYERS, LayerSpec
from mapstead.operators.clustering import with_source_row
from mapstead.sources import inputs
from mapstead.sources.folders import Folder
from mapstead.sources.releases import DEFAULT_RELEASE, Release
from mapstead.sources.tables import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    RELEASE_PROPERTY,
    ClusteredTable,
    Target,
    table_properties,
)
from mapstead.workspace import run_concurrently

# The default landing region: continental Europe.
REGION = boxes.Box(xmin=-10.0, ymin=35.0, xmax=30.0, ymax=65.0)

# Layer-specific columns of a table listing, selected between name and version.
LISTING_ATTRIBUTES = {
    "places": "categories.primary AS category, confidence, operating_status",
    "buildings": "subtype, class, height, num_floors",
    "water": "subtype, class, is_salt, array_size(map_keys(source_tags)) AS tag_count",
    "division_areas": "country, subtype, class, admin_level, division_id, theme, type",
}


def flatten_box(source: DataFrame) -> DataFrame:
    """Flatten ``bbox`` into four trailing double columns that can serve as clustering keys."""
    return source.select("*", *boxes.to_columns("bbox")).drop("bbox")


def landed_rows(source: DataFrame, region: boxes.Box = REGION) -> DataFrame:
    """Filter to the region by bbox and flatten ``bbox``. Geometry is not checked or cleaned."""
    return flatten_box(source.where(boxes.intersects_unvalidated("bbox", region.sql)))


def land(
    table: ClusteredTable,
    layer: LayerSpec,
    source: DataFrame,
    region: boxes.Box = REGION,
    release: str | None = None,
    update_id: str | None = None,
) -> None:
    """Validate a file source's schema and overwrite the table with its rows in the region."""
    validate_schema(layer.name, source.schema, layer.source_schema)
    source = with_source_row(source) if layer.has_copies else source
    table.replace(landed_rows(source, region), release, update_id)


def update_tables(
    release: Release,
    target: Target,
    region: boxes.Box = REGION,
    layers: Sequence[LayerSpec] = LAYERS,
    workers: int = len(LAYERS),
) -> list[LayerSpec]:
    """Ingest layers from a release and return the layers written by this run.

    All source folders are validated before any write. The tables are independent and are written
    concurrently. If the last update with these parameters was interrupted, the tables it
    completed are skipped; rerunning a finished update overwrites all rows again.
    """
    spark = target.spark
    sources = dict(
        zip(
            layers,
            run_concurrently(spark, partial(release.read, spark), layers, workers),
        )
    )
    marker_folder = target.folder / "_finished_updates"
    parameters = (
        release,
        region,
        [layer.name for layer in layers],
        len(marker_folder.glob("*")),
    )
    update_id = hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]

    def write_if_needed(layer: LayerSpec) -> bool:
        table = target.table(layer)
        current_version = table.versions.current()
        if current_version.update == update_id:
            table.register(current_version)
            return False
        land(table, layer, sources[layer], region, release.name, update_id)
        return True

    written = run_concurrently(spark, write_if_needed, layers, workers)
    (marker_folder / update_id).create()
    return [layer for layer, was_written in zip(layers, written) if was_written]


def refresh_table(
    release: Release, target: Target, layer: LayerSpec, region: boxes.Box = REGION
) -> DataFrame:
    """Reload a table from a release and return its rows; ``was_landed`` flags pre-existing ids."""
    table = target.table(layer)
    existing_ids = inputs.deduplicate_features(
        layer, table.read().selectExpr("id", "true AS was_landed")
    )
    update_tables(release, target, region, [layer])
    return table.read().join(existing_ids, "id", "left").fillna({"was_landed": False})


def build_update_summary(
    release: Release, target: Target, layers: Iterable[LayerSpec] = LAYERS
) -> DataFrame:
    """Return each table's source, row counts before and after the region filter, and extent."""

    def summarize_layer(layer: LayerSpec) -> DataFrame:
        landed_df = target.table(layer).read()
        source_df = target.spark.read.schema(layer.source_schema).parquet(
            release.folder(layer)
        )
        combined_df = source_df.selectExpr("false AS landed").unionByName(
            landed_df.selectExpr("true AS landed", *boxes.BBOX_FIELDS),
            allowMissingColumns=True,
        )
        return combined_df.select(
            F.lit(layer.theme).alias("theme"),
            F.lit(layer.type).alias("type"),
            F.expr("count_if(NOT landed) AS source_rows"),
            F.expr("count_if(landed) AS landed_rows"),
            F.lit(len(landed_df.columns)).alias("column_count"),
            *boxes.bounds_aggregates(),
        )

    return inputs.union_layers(summarize_layer, layers).withColumnRenamed(
        "layer", "table_name"
    )


def get_table_states(target: Target) -> DataFrame:
    """Return each landing table's release, current row statistics and unused data file count."""

    def get_table_state(layer: LayerSpec) -> DataFrame:
        table = target.table(layer)
        current_rows = table.read().selectExpr(
            "true AS used", "version", "length(geometry) AS bytes"
        )
        unused_files = (
            folder.files().selectExpr("false", "0", "0")
            for folder in table.versions.unused()
        )
        release = table_properties(target.spark, table.full_name).get(RELEASE_PROPERTY)
        return reduce(DataFrame.union, unused_files, current_rows).select(
            F.lit(release).cast("string").alias("release"),
            F.expr("count_if(used) AS row_count"),
            F.expr("nvl(sum(version), 0) AS version_sum"),
            F.expr("nvl(sum(bytes), 0) AS geometry_bytes"),
            F.expr("count_if(NOT used) AS unused_files"),
        )

    return inputs.union_layers(get_table_state).withColumnRenamed("layer", "table_name")


def clean_tables(target: Target) -> list[Folder]:
    """Delete superseded and orphaned files written by this process; return other unused folders."""
    return [folder for layer in LAYERS for folder in target.table(layer).clean()]


def land_release(
    spark: SparkSession,
    source_root: str,
    release: str = DEFAULT_RELEASE,
    region: boxes.Box = REGION,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    location: str | None = None,
) -> DataFrame:
    """Ingest all four tables of a release into ``catalog.schema`` and return their summary."""
    pinned_release = Release(source_root, release)
    target = Target(spark, catalog, schema, location)
    update_tables(pinned_release, target, region)
    return build_update_summary(pinned_release, target)


def land_raw_tables(
    folder: str,
    target: Target,
    layers: Sequence[LayerSpec] = LAYERS,
    min_files: int = 1,
) -> Target:
    """Ingest layers directly from a folder of raw tables."""

    def write_layer(layer: LayerSpec) -> None:
        land(
            target.table(layer, min_files),
            layer,
            inputs.rows(target.spark, folder, layer),
        )

    run_concurrently(target.spark, write_layer, layers)
    return target


def build_table_listing(target: Target, layer: LayerSpec) -> DataFrame:
    """Project every row of a landing table to scalar columns for easy inspection."""
    return target.spark.sql(
        f"""SELECT id, names.primary AS name, {LISTING_ATTRIBUTES[layer.name]}, version,
                   array_size(sources) AS source_count, length(geometry) AS geometry_bytes,
                   xmin, ymin, xmax, ymax
            FROM {target.qualified(layer.name)}"""
    )


def read_column_documentation(target: Target) -> DataFrame:
    """Return one row per landing table column, with its documentation from the catalog."""
    spark, entries = target.spark, []
    for layer in LAYERS:
        table_name = target.qualified(layer.name)
        table_comment = spark.catalog.getTable(table_name).description
        for ordinal, field in enumerate(spark.table(table_name).schema, start=1):
            data_type = field.dataType.simpleString()
            metadata = field.metadata
            allowed = ",".join(metadata.get("allowed_values", ())) or None
            entries.append(
                (
                    layer.name,
                    field.name,
                    ordinal,
                    data_type,
                    metadata["comment"],
                    table_comment,
                    allowed,
                )
            )
    return spark.createDataFrame(
        entries,
        """table_name string, column_name string, ordinal int, data_type string,
           column_comment string, table_comment string, allowed_values string""",
    )


def build_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy the tables, redeploy them to a second schema, and return its column documentation."""
    land_raw_tables(folder, Target.fresh(spark, "deployed"))
    return read_column_documentation(
        land_raw_tables(folder, Target.fresh(spark, "redeployed"))
    )
