"""Vector tile generation for all layers.

Spark explodes each feature to the tile blocks that it touches at each zoom, a batch function clips
it into per-tile features, and Spark groups those into tiles. Each layer is a separate tileset with
its own zoom range. Map clients overzoom beyond a tileset's maximum zoom, so the ocean and division
areas display at any zoom without street-level tiles. Tiles with the same coordinates can be merged
by concatenating their bytes.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

from mapstead.functions import mvt, tiles
from mapstead.functions.geometry.tiling import (
    BLOCK_TILES,
    BUFFER,
    TILE_GEOMETRY_TYPE,
    tile_drawings,
)
from mapstead.model.layers import BUILDINGS, DIVISION_AREAS, PLACES, WATER, LayerSpec
from mapstead.operators import spatial
from mapstead.operators.skew import Lookup
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize


class TilesetSpec(NamedTuple):
    """A tileset definition: source layer, feature kind column, zoom range and row filter."""

    name: str
    layer: LayerSpec
    kind: str
    min_zoom: int
    max_zoom: int
    condition: str = "true"


TILESETS = (
    TilesetSpec("division_areas", DIVISION_AREAS, "subtype", 0, 9),
    TilesetSpec("ocean", WATER, "class", 0, 9, "subtype IN ('ocean', 'physical')"),
    TilesetSpec(
        "water", WATER, "class", 6, 14, "nvl(subtype, '') NOT IN ('ocean', 'physical')"
    ),
    TilesetSpec("buildings", BUILDINGS, "class", 13, 14),
    TilesetSpec("places", PLACES, "basic_category", 12, 14),
)

# Tile width in pixels. Below the maximum zoom, lines and polygons smaller than a pixel are dropped.
TILE_PIXELS = 256

FEATURES_PER_PART = 10_000

# Features in these layers can span thousands of blocks, so the blocks are rebalanced across tasks.
LARGE_GEOMETRY_LAYERS = (WATER, DIVISION_AREAS)

TILE_KEY = ("layer", *tiles.TILE_KEY_COLUMNS)
PASSTHROUGH_COLUMNS = ("layer", *mvt.PROPERTIES, "dimension", "zoom")


def _blocks_sql(min_coord: str, max_coord: str) -> str:
    """Build SQL that explodes a normalized map coordinate range into one row per block.

    Expects an ``across`` column with the map width in tiles.
    """
    first_tile = f"greatest({min_coord} * across - {BUFFER / mvt.EXTENT}D, 0)"
    last_tile = f"least({max_coord} * across + {BUFFER / mvt.EXTENT}D, across - 1)"
    return f"explode(sequence(floor({first_tile} / {BLOCK_TILES}), floor({last_tile} / {BLOCK_TILES})))"


def explode_to_blocks(features_df: DataFrame) -> DataFrame:
    """Explode features to one row per tile block they touch from ``min_zoom`` to ``max_zoom``."""
    max_lat = tiles.MAX_LATITUDE
    pixel_span_sql = f"greatest(east - west, south - north) * across * {TILE_PIXELS}"
    return (
        spatial.usable(features_df)
        .where(f"envelope.ymin <= {max_lat} AND envelope.ymax >= {-max_lat}")
        .selectExpr(
            "*",
            f"{tiles.map_x_sql('envelope.xmin')} AS west",
            f"{tiles.map_x_sql('envelope.xmax')} AS east",
            f"{tiles.map_y_sql(f'least(envelope.ymax, {max_lat})')} AS north",
            f"{tiles.map_y_sql(f'greatest(envelope.ymin, {-max_lat})')} AS south",
        )
        .selectExpr("*", "explode(sequence(min_zoom, max_zoom)) AS zoom")
        .selectExpr("*", "shiftleft(1L, zoom) AS across")
        .where(f"dimension = 0 OR zoom = max_zoom OR {pixel_span_sql} >= 1")
        .selectExpr("*", f"{_blocks_sql('west', 'east')} AS block_x")
        .selectExpr(
            *PASSTHROUGH_COLUMNS,
            "geometry",
            "block_x",
            f"{_blocks_sql('north', 'south')} AS block_y",
        )
    )


def render_tile_features(blocks_df: DataFrame) -> DataFrame:
    """Render :func:`explode_to_blocks` output to one row per feature and tile it appears in."""
    schema = StructType(
        [
            *blocks_df.select(*PASSTHROUGH_COLUMNS).schema,
            *from_arrow_type(TILE_GEOMETRY_TYPE),
        ]
    )
    return blocks_df.mapInArrow(
        partial(tile_drawings, carried=PASSTHROUGH_COLUMNS), schema
    )


def _compute_value_offsets(split_tiles_df: DataFrame) -> DataFrame:
    """Compute each tile part's offset: the number of property values listed by earlier parts."""
    values_df = split_tiles_df.select(
        *TILE_KEY, "part", F.explode(F.array(*mvt.PROPERTIES)).alias("value")
    )
    counts_df = values_df.groupBy(*TILE_KEY, "part").agg(
        F.count_distinct("value").alias("listed")
    )
    running_total = F.sum("listed").over(Window.partitionBy(*TILE_KEY).orderBy("part"))
    return counts_df.select(
        *TILE_KEY, "part", (running_total - F.col("listed")).alias("first_value")
    )


def encode_tiles(features_df: DataFrame, features_per_part: int) -> DataFrame:
    """Encode all :func:`render_tile_features` rows into one tile per layer and tile coordinate.

    Dense tiles are split into parts that are encoded in parallel and then concatenated. Features
    are passed to Python as sorted rows, so the batch size does not grow with tile density.
    """
    features_df = materialize(features_df)
    part_key = [*TILE_KEY, "part"]
    part_counts_df = features_df.groupBy(*TILE_KEY).agg(
        F.ceil(F.count("*") / features_per_part).alias("parts")
    )
    features_df = Lookup(part_counts_df.where("parts > 1")).join(
        features_df, TILE_KEY, "left"
    )
    features_df = features_df.withColumn(
        "part", F.expr("pmod(xxhash64(id), nvl(parts, 1))")
    )
    features_df = Lookup(_compute_value_offsets(features_df.where("parts > 1"))).join(
        features_df, part_key, "left"
    )
    feature_cols = [*mvt.PROPERTIES, "dimension", "commands"]
    schema = StructType(
        [
            *features_df.select(*part_key).schema,
            *from_arrow_type(mvt.ENCODED_FEATURES_TYPE),
        ]
    )
    return (
        features_df.selectExpr(
            *part_key,
            *feature_cols,
            "vertex_count",
            "nvl(first_value, 0) AS first_value",
        )
        .repartition(*part_key)
        # Sorting is faster when the leading column has high cardinality.
        .sortWithinPartitions(*reversed(TILE_KEY), "part", *feature_cols)
        .mapInArrow(partial(mvt.encoded_features, key=part_key), schema)
        .groupBy(*TILE_KEY)
        .agg(
            F.sum("drawings").alias("feature_count"),
            F.sum("vertices").alias("vertex_count"),
            F.expr("listagg(encoded) WITHIN GROUP (ORDER BY part) AS tile"),
        )
        .withColumn("tile", mvt.encode_tile("layer", "tile"))
    )


def vector_tiles(
    spark: SparkSession,
    source: Source,
    styles: Sequence[TilesetSpec] = TILESETS,
    features_per_part: int = FEATURES_PER_PART,
) -> DataFrame:
    """Build clipped, simplified and encoded vector tiles for each tileset, one row per tile."""

    def read_features(spec: TilesetSpec) -> DataFrame:
        df = inputs.rows(spark, source, spec.layer).where(spec.condition)
        df = df.selectExpr(
            "id", f"{spec.kind} AS kind", "names.primary AS name", "geometry"
        )
        settings = {
            "layer": spec.name,
            "min_zoom": spec.min_zoom,
            "max_zoom": spec.max_zoom,
        }
        literal_cols = {name: F.lit(value) for name, value in settings.items()}
        return inputs.deduplicate_features(spec.layer, df).withColumns(literal_cols)

    block_dfs = []
    for is_large in False, True:
        if matching_specs := [
            spec for spec in styles if (spec.layer in LARGE_GEOMETRY_LAYERS) == is_large
        ]:
            exploded_df = explode_to_blocks(
                reduce(DataFrame.union, map(read_features, matching_specs))
            )
            block_dfs.append(exploded_df.hint("rebalance") if is_large else exploded_df)
    tiles_df = encode_tiles(
        render_tile_features(reduce(DataFrame.union, block_dfs)), features_per_part
    )
    max_zoom_by_layer = F.create_map(
        *(F.lit(x) for spec in styles for x in (spec.name, spec.max_zoom))
    )
    return tiles_df.withColumn("max_zoom", max_zoom_by_layer[F.col("layer")])
