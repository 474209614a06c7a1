"""Input tables for the analyses, read from a folder of raw Parquet files or a landed schema."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from mapstead.functions import boxes
from mapstead.model.layers import (
    BBOX,
    BUILDINGS,
    DIVISION_AREAS,
    DOUBLE,
    INT,
    LAYERS,
    LONG,
    PLACES,
    TEXT,
    TIME,
    LayerSpec,
    column,
    struct_type,
)
from mapstead.sources.tables import Target

# Either a folder with one ``<table>.parquet`` per entry in ``SCHEMAS``, or the catalog schema that
# a release was landed in. Landed table names omit the ``raw_`` prefix.
Source = str | Target

DELIVERY = column(
    "delivery", INT, "Number of the batch that brought the record; 0 is the release."
)

SCHEMAS = {
    **{f"raw_{layer.name}": layer.source_schema for layer in LAYERS},
    "raw_places_next": PLACES.source_schema,
    "raw_division_areas_next": DIVISION_AREAS.source_schema,
    "building_deliveries": StructType([*BUILDINGS.source_schema, DELIVERY]),
    "geocode_requests": struct_type(
        request_id=LONG,
        device_id=LONG,
        requested_at=TIME,
        received_at=TIME,
        lon=DOUBLE,
        lat=DOUBLE,
    ),
    "viewports": struct_type(
        viewport_id=LONG,
        zoom=INT,
        lang=TEXT,
        category=TEXT,
        **dict.fromkeys(boxes.BBOX_FIELDS, DOUBLE),
    ),
    "search_areas": struct_type(
        area_id=LONG, name=TEXT, geometry=BinaryType(), bbox=BBOX
    ),
}


def table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``.

    For landed tables, the ``bbox`` struct is rebuilt from the flattened columns. Predicates on it
    are still pushed down to the file statistics, so they benefit from clustering.
    """
    if not isinstance(source, Target):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    columns = (
        f"{boxes.FLAT_BOX_SQL} AS bbox" if n == "bbox" else n
        for n in SCHEMAS[name].names
    )
    return spark.table(source.qualified(name.removeprefix("raw_"))).selectExpr(*columns)


def rows(spark: SparkSession, source: Source, layer: LayerSpec) -> DataFrame:
    """Read all rows of a layer, including duplicates."""
    return table(spark, source, f"raw_{layer.name}")


def deduplicate_features(layer: LayerSpec, df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate by ``key``, skipping the shuffle for layers that cannot have duplicates."""
    return df.dropDuplicates([key]) if layer.has_copies else df


def features(
    spark: SparkSession, source: Source, layer: LayerSpec, *columns: str | Column
) -> DataFrame:
    """Read the id and the given columns of a layer's features, deduplicated by id."""
    return deduplicate_features(
        layer, rows(spark, source, layer).select("id", *columns)
    )


def union_layers(
    query_layer: Callable[[LayerSpec], DataFrame], layers: Iterable[LayerSpec] = LAYERS
) -> DataFrame:
    """Union the results of ``query_layer`` for each layer, with a leading ``layer`` column."""
    layer_dfs = [
        query_layer(layer).select(F.lit(layer.name).alias("layer"), "*")
        for layer in layers
    ]
    return reduce(DataFrame.unionByName, layer_dfs)


def explode_layers() -> Column:
    """Return a ``layer`` column that explodes each row into one row per layer."""
    return F.explode(F.lit([layer.name for layer in LAYERS])).alias("layer")
