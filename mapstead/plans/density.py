"""Hierarchical grid aggregations: density pyramids, point thinning and balanced partitioning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.functions import boxes, points, tiles
from mapstead.model.layers import BUILDINGS, PLACES, LayerSpec
from mapstead.operators.ranking import top_per_group
from mapstead.operators.skew import Lookup
from mapstead.plans import statements
from mapstead.plans.buildings import read_building_points
from mapstead.plans.landing import REGION
from mapstead.plans.places import IS_NOT_PERMANENTLY_CLOSED, confidence_sort_order
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize

# Number of zoom levels thinned per step. Each step starts from the previous step's output.
ZOOMS_PER_STEP = 6

# All adaptive grid cells are counted down to this depth; only cells over capacity go deeper.
BLOCK_DEPTH = 14


def tile_density_pyramid(
    spark: SparkSession, source: Source, max_zoom: int = 14
) -> DataFrame:
    """Count places and buildings per map tile at ``max_zoom`` and roll up to every lower zoom."""

    def read_centres(layer: LayerSpec) -> DataFrame:
        features = inputs.rows(spark, source, layer).where(boxes.is_valid("bbox"))
        return features.select(*boxes.centre_columns("bbox")).where(
            tiles.in_map_bounds()
        )

    return (
        inputs.union_layers(read_centres, (PLACES, BUILDINGS))
        .groupBy(*tiles.position_to_tile(max_zoom))
        .agg(
            F.expr("count_if(layer = 'places') AS places"),
            F.expr("count_if(layer = 'buildings') AS buildings"),
        )
        .withColumn("zoom", F.expr(f"explode(sequence(0, {max_zoom}))"))
        .withColumns(tiles.ancestor_tile(f"{max_zoom} - zoom"))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("places").alias("place_count"),
            F.sum("buildings").alias("building_count"),
        )
    )


TILE_DENSITY_PYRAMID_SQL = f"""
    WITH centres AS (
        SELECT is_place, {statements.box_centre("bbox")}
        FROM (SELECT true AS is_place, bbox FROM raw_places
              UNION ALL SELECT false, bbox FROM raw_buildings)
        WHERE {statements.is_valid_box("bbox")})
    SELECT z::INT AS zoom, floor(2 ** z * (lon + 180) / 360)::INT AS tile_x,
           floor(2 ** z * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
           count(*) FILTER (is_place) AS place_count,
           count(*) FILTER (NOT is_place) AS building_count
    FROM centres, range(15) t(z) WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85 GROUP BY ALL"""


def top_places_per_tile(places: DataFrame, max_zoom: int, per_tile: int) -> DataFrame:
    """Return each tile's top places by confidence up to ``max_zoom``, with zoom and tile columns.

    A tile's top places are a subset of its children's, so each step ranks only the previous
    step's output. This avoids ranking every place in a low-zoom tile.
    """
    candidates = places.select("*", *tiles.position_to_tile(max_zoom))
    zoom = max_zoom
    step_results = []
    for step_max_zoom in range(max_zoom, -1, -ZOOMS_PER_STEP):
        step_min_zoom = max(step_max_zoom - ZOOMS_PER_STEP + 1, 0)
        exploded = candidates.withColumn(
            "zoom", F.expr(f"explode(sequence({step_min_zoom}, {step_max_zoom}))")
        )
        exploded = exploded.withColumns(tiles.ancestor_tile(f"{zoom} - zoom"))
        top_places = top_per_group(
            exploded, tiles.TILE_KEY_COLUMNS, confidence_sort_order(), per_tile
        ).drop("rank")
        step_results.append(materialize(top_places) if step_min_zoom else top_places)
        candidates = step_results[-1].where(F.col("zoom") == step_min_zoom)
        zoom = step_min_zoom
    return reduce(DataFrame.unionByName, step_results)


def thin_places(
    spark: SparkSession, source: Source, max_zoom: int = 16, per_tile: int = 4
) -> DataFrame:
    """Return the lowest zoom at which each place is in its tile's top ``per_tile``, or null."""
    places = inputs.rows(spark, source, PLACES).where(IS_NOT_PERMANENTLY_CLOSED)
    places = points.extract_valid_points(places.select("id", "confidence", "geometry"))
    places = places.where(tiles.in_map_bounds())
    return (
        top_places_per_tile(places, max_zoom, per_tile)
        .unionByName(places, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("zoom").alias("min_zoom"),
            *(F.min_by(axis, "zoom").alias(axis) for axis in ("tile_x", "tile_y")),
        )
    )


def _grid_index_sql(value: str, low: float, high: float, depth: int) -> str:
    """Build SQL for a value's index among 2 ** depth equal bins; boundaries go to the upper bin."""
    bin_width = f"{(high - low) / 2**depth}D"
    boundary_index = f"floor(({value} - {low}D) / {bin_width} + 0.5)"
    return f"least({boundary_index} - int({value} < {low}D + {boundary_index} * {bin_width}), {2**depth - 1})"


def _roll_up_counts(counts: DataFrame, min_depth: int, depth: int) -> DataFrame:
    """Roll up cell counts at ``depth`` to every level from ``min_depth`` through ``depth``."""
    return (
        counts.withColumn("depth", F.expr(f"explode(sequence({min_depth}, {depth}))"))
        .groupBy(
            "depth",
            *(
                F.expr(f"shiftright({axis}, {depth} - depth) AS {axis}")
                for axis in "xy"
            ),
        )
        .agg(F.sum("count").alias("count"))
    )


def _quadtree_leaves(
    point_cells: DataFrame, capacity: int, max_depth: int
) -> DataFrame:
    """Return each leaf's ``depth``, ``x``, ``y`` and ``count``, given each point's deepest cell.

    All depths are aggregated at once instead of splitting cells iteratively.
    """
    block_depth = min(BLOCK_DEPTH, max_depth - 1)
    block_keys = ["block_x", "block_y"]
    block_exprs = (
        f"shiftright({axis}, {max_depth - block_depth}) AS block_{axis}"
        for axis in "xy"
    )
    point_cells = point_cells.selectExpr("x", "y", *block_exprs)
    block_counts = materialize(point_cells.groupBy(*block_keys).count())
    counts = _roll_up_counts(block_counts.toDF("x", "y", "count"), 0, block_depth)
    dense_blocks = Lookup(
        block_counts.where(F.col("count") > capacity).select(*block_keys)
    )
    if not dense_blocks.is_empty:
        dense_counts = dense_blocks.join(
            point_cells.groupBy(*point_cells.columns).count(), block_keys, "left_semi"
        )
        counts = counts.union(_roll_up_counts(dense_counts, block_depth + 1, max_depth))
    parent_window = Window.partitionBy(
        "depth", F.shiftright("x", 1), F.shiftright("y", 1)
    )
    return (
        counts.withColumn("in_parent", F.sum("count").over(parent_window))
        .where(f"depth = 0 OR in_parent > {capacity}")
        .where(f"depth = {max_depth} OR count <= {capacity}")
    )


def adaptive_grid(
    spark: SparkSession,
    source: Source,
    root: boxes.Box = REGION,
    capacity: int = 100,
    max_depth: int = 20,
) -> DataFrame:
    """Return quadtree cells with at most ``capacity`` buildings each, except at ``max_depth``.

    A cell's id is ``r`` followed by its quadrant path: 0 south-west, 1 south-east, 2 north-west
    and 3 north-east.
    """
    building_points = read_building_points(spark, source).where(
        boxes.intersects(boxes.POINT_BOX_SQL, root.sql)
    )
    point_cells = building_points.selectExpr(
        f"{_grid_index_sql('lon', root.xmin, root.xmax, max_depth)} AS x",
        f"{_grid_index_sql('lat', root.ymin, root.ymax, max_depth)} AS y",
    )
    quadrant = (
        "(shiftright(x, depth - i - 1) & 1) + 2 * (shiftright(y, depth - i - 1) & 1)"
    )
    path = (
        f"array_join(transform(array_repeat(0, depth), (unused, i) -> {quadrant}), '')"
    )
    width = f"{root.xmax - root.xmin}D / pow(2, depth)"
    height = f"{root.ymax - root.ymin}D / pow(2, depth)"
    return _quadtree_leaves(point_cells, capacity, max_depth).selectExpr(
        f"'r' || {path} AS cell",
        "depth",
        "count AS building_count",
        f"{root.xmin}D + x * {width} AS xmin",
        f"{root.ymin}D + y * {height} AS ymin",
        f"{root.xmin}D + (x + 1) * {width} AS xmax",
        f"{root.ymin}D + (y + 1) * {height} AS ymax",
    )
