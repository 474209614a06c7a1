"""Optional Spark Declarative Pipelines dataset definitions for the landed tables."""

from pyspark import pipelines
from pyspark.sql import DataFrame, SparkSession

from mapstead.functions import boxes
from mapstead.model.layers import LAYERS, SRID, LayerSpec
from mapstead.operators.clustering import sort_by_spatial_key
from mapstead.plans.landing import REGION, landed_rows
from mapstead.sources.releases import Release
from mapstead.sources.tables import CLUSTERING_PROPERTY, SRID_PROPERTY


def declare_table(
    spark: SparkSession, release: Release, layer: LayerSpec, region: boxes.Box
) -> None:
    """Register one layer as a materialized view. Its source files are validated eagerly."""
    source_df = release.read(spark, layer)

    @pipelines.materialized_view(
        name=layer.name,
        comment=layer.description,
        schema=layer.table_schema,
        cluster_by=list(boxes.BBOX_FIELDS),
        table_properties={
            SRID_PROPERTY: str(SRID),
            CLUSTERING_PROPERTY: ",".join(boxes.BBOX_FIELDS),
        },
    )
    def build_view() -> DataFrame:
        return sort_by_spatial_key(landed_rows(source_df, region))


def declare_tables(
    spark: SparkSession, release: Release, region: boxes.Box = REGION
) -> None:
    """Register all four tables. Call this from a pipeline's source file."""
    for layer in LAYERS:
        declare_table(spark, release, layer, region)
