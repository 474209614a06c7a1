"""Extracts and exports for use outside the catalog. A rerun overwrites the entire output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once
from mapstead.functions.geometry import describe
from mapstead.model.layers import BUILDINGS, PLACES, WATER, LayerSpec
from mapstead.operators import grid, spatial
from mapstead.operators.clustering import Clustering
from mapstead.plans import statements
from mapstead.plans.geocoding import countries
from mapstead.plans.landing import flatten_box
from mapstead.sources import inputs
from mapstead.sources.extracts import export
from mapstead.sources.inputs import Source
from mapstead.sources.tables import with_column_metadata
from mapstead.workspace import new_folder, materialize

# Characters that JSON leaves unescaped but some readers treat as line terminators.
LINE_SEPARATORS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def write_extracts(
    features: DataFrame,
    layer: LayerSpec,
    key: str,
    output_dir: str,
    spread_like: DataFrame,
) -> DataFrame:
    """Write source rows with the landed table's schema, clustered and partitioned by ``key``.

    The spatial partitioning is fitted to the rows of ``spread_like``, so an extract that holds
    most of the rows is spread across most of the write tasks.
    """
    clustering = Clustering.fitted(flatten_box(spread_like), spread_like.count())
    flattened = flatten_box(features).select(*layer.table_schema.names, key)
    clustered = clustering.arrange(
        with_column_metadata(flattened, layer.table_schema), key, each_id_once=True
    )
    return export(clustered, output_dir, key)


def land_custom_regions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the places in each search area's bounding box, partitioned by area, in one job."""
    regions = inputs.table(spark, source, "search_areas").selectExpr(
        "area_id", "bbox AS region"
    )
    regions = regions.where(boxes.is_valid("region"))
    matches = grid.join_by_box_range(
        inputs.rows(spark, source, PLACES), "bbox", regions, "region"
    )
    output_dir = output or new_folder(spark, "regions")
    matched_boxes = materialize(matches.select("bbox"))
    written = write_extracts(
        matches, PLACES, "area_id", output_dir, spread_like=matched_boxes
    )
    region_stats = written.groupBy("area_id").agg(
        F.count("*").alias("place_count"), *boxes.bounds_aggregates()
    )
    return (
        regions.select("area_id")
        .join(region_stats, "area_id", "left")
        .fillna({"place_count": 0})
    )


LAND_CUSTOM_REGIONS_SQL = f"""
    SELECT area_id, count(p.id) AS place_count,
           min(p.bbox.xmin)::DOUBLE AS xmin, min(p.bbox.ymin)::DOUBLE AS ymin,
           max(p.bbox.xmax)::DOUBLE AS xmax, max(p.bbox.ymax)::DOUBLE AS ymax
    FROM search_areas a LEFT JOIN raw_places p ON {statements.overlaps_window("p.bbox", "a.bbox")}
    WHERE {statements.is_valid_box("a.bbox")} GROUP BY area_id"""


def country_building_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write buildings partitioned by country. A building on a border is written to both."""
    buildings = inputs.rows(spark, source, BUILDINGS)
    matches = spatial.spatial_join(buildings, countries(spark, source))
    output_dir = output or new_folder(spark, "countries")
    written = write_extracts(
        matches, BUILDINGS, "country", output_dir, spread_like=buildings
    )
    # An empty country code is read back from its partition directory as null.
    return written.groupBy(F.expr("nvl(country, '') AS country")).agg(
        F.count("*").alias("building_count"), *boxes.bounds_aggregates()
    )


def _geojson_geometry(column: str) -> Column:
    """Serialize a ``describe.COORDINATES_TYPE`` struct column as a GeoJSON geometry."""
    lines = f"transform({column}.members, paths -> flatten(paths))"
    positions = f"transform({column}.members, paths -> flatten(flatten(paths)))"
    coords_by_type = {
        "Point": positions,
        "LineString": lines,
        "Polygon": f"{column}.members",
    }
    cases = " ".join(
        f"WHEN '{type_name}' THEN to_json({coords}[0]) WHEN 'Multi{type_name}' THEN to_json({coords})"
        for type_name, coords in coords_by_type.items()
    )
    return F.expr(f"""nvl('{{"type":"' || {column}.geometry_type || '","coordinates":'
                || CASE {column}.geometry_type {cases} END || '}}', 'null')""")


def to_geojson_lines(features: DataFrame) -> DataFrame:
    """Serialize rows as GeoJSON Features; columns except ``id`` and ``geometry`` are properties."""
    properties = F.struct(
        *(name for name in features.columns if name not in ("id", "geometry"))
    )
    feature_struct = F.struct(
        F.lit("Feature").alias("type"), "id", properties.alias("properties")
    )
    feature_json = F.to_json(feature_struct, {"ignoreNullFields": "false"})
    for separator in LINE_SEPARATORS:
        feature_json = F.replace(
            feature_json, F.lit(separator), F.lit(f"\\u{ord(separator):04x}")
        )
    with_coords = with_column_once(
        features, "shape", describe.oriented_coordinates("geometry")
    )
    json_parts = with_coords.select(
        feature_json.alias("head"), _geojson_geometry("shape").alias("geometry")
    )
    return json_parts.selectExpr(
        """left(head, length(head) - 1) || ',"geometry":' || geometry || '}' AS value"""
    )


def export_geojson(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the water layer as line-delimited GeoJSON and return the parsed output files."""
    columns = F.expr("names.primary AS name"), "subtype", "class", "geometry"
    lines = to_geojson_lines(inputs.features(spark, source, WATER, *columns))
    written = export(lines, output or new_folder(spark, "geojson"), file_format="text")
    schema = """id string, properties struct<name: string>,
        geometry struct<type: string, coordinates: string>"""
    return with_column_once(written, "parsed", F.from_json("value", schema)).selectExpr(
        "parsed.id",
        "parsed.properties.name",
        "parsed.geometry.type AS geometry_type",
        r"regexp_count(parsed.geometry.coordinates, r'\[[-0-9]') AS vertex_count",
        "value AS feature",
    )
