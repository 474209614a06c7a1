"""Water network analysis, with junctions as graph nodes and water lines as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import cells
from mapstead.functions.batch import with_struct_fields
from mapstead.functions.curve import with_curve_index
from mapstead.functions.geometry import describe
from mapstead.model.layers import WATER
from mapstead.operators.components import connected_components
from mapstead.operators.routing import compute_outlet_distances
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize

# Lines are first merged within grid cells of this level, two degrees wide.
PARTITION_CELL_LEVEL = 4


def _read_lines_with_network(spark: SparkSession, source: Source) -> DataFrame:
    """Read every usable LineString with its endpoints, length, envelope and network label."""
    water_df = inputs.rows(spark, source, WATER).select("id", "geometry")
    measured_df = with_struct_fields(water_df, describe.line_course("geometry")).where(
        "length IS NOT NULL"
    )
    lines_df = materialize(
        inputs.deduplicate_features(WATER, measured_df.drop("geometry"))
    )
    partition_key = cells.partition_key_sql(
        "envelope.xmin", "envelope.ymin", PARTITION_CELL_LEVEL
    )
    edges_df = lines_df.selectExpr(
        "start AS a", "end AS b", f"{partition_key} AS district"
    )
    return Lookup(connected_components(edges_df).toDF("start", "network")).join(
        lines_df, ["start"]
    )


def water_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each water line with its network: the lines connected to it by shared endpoints."""
    network_metrics = {
        "network_id": "min(id)",
        "line_count": "count(*)",
        "network_length_m": "sum(length)",
    }
    lines_df = _read_lines_with_network(spark, source).select("id", "network", "length")
    aggregates = (
        F.expr(f"{agg_sql} AS {name}") for name, agg_sql in network_metrics.items()
    )
    return with_group_aggregates(lines_df, "network", *aggregates).select(
        "id", *network_metrics
    )


def river_outlet_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each water line's nearest downstream outlet and the network distance to it."""
    lines_df = _read_lines_with_network(spark, source)
    edges_df = with_curve_index(
        lines_df, "place", "envelope.xmin", "envelope.ymin"
    ).drop("envelope")
    return compute_outlet_distances(edges_df).toDF("id", "outlet_id", "distance_m")
