"""Read landing tables with Spark's native geometry type.

Spark cannot write that type to Parquet, so the tables store WKB and the catalog records its SRID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.geometry import describe
from mapstead.model.layers import LayerSpec
from mapstead.plans.landing import land_raw_tables
from mapstead.sources import inputs
from mapstead.sources.tables import (
    CLUSTERING_PROPERTY,
    SRID_PROPERTY,
    Target,
    table_properties,
)


def open_native(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table with ``geometry`` as ``GEOMETRY``, enabling that type for the whole session.

    Spark does not validate the bytes it converts, so malformed WKB is replaced with null first.
    """
    spark.conf.set("spark.sql.geospatial.enabled", "true")
    srid = int(table_properties(spark, table_name)[SRID_PROPERTY])
    valid_wkb = F.when(
        describe.profile("geometry")["status"] != "malformed", F.col("geometry")
    )
    return spark.table(table_name).withColumn(
        "geometry", F.st_setsrid(F.st_geomfromwkb(valid_wkb), srid)
    )


def read_native_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all layers, read them back by table name, and return each row's geometry metadata."""
    target = land_raw_tables(folder, Target.fresh(spark))

    def read_geometry_metadata(layer: LayerSpec) -> DataFrame:
        table_name = target.qualified(layer.name)
        df = open_native(spark, table_name)
        return df.select(
            "id",
            F.st_srid("geometry").alias("srid"),
            F.length(F.st_asbinary("geometry")).alias("geometry_bytes"),
            F.lit(df.schema["geometry"].dataType.simpleString()).alias("column_type"),
            F.lit(table_properties(spark, table_name)[CLUSTERING_PROPERTY]).alias(
                "cluster_keys"
            ),
        )

    return inputs.union_layers(read_geometry_metadata).withColumnRenamed(
        "layer", "table_name"
    )
