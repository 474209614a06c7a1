"""Exact k-nearest-neighbour join on the sphere, with no distance limit.

Targets are sorted along a Hilbert curve and packed into an R-tree with a fan-out of 16, stored as
one table per level. Probes traverse it with one join per level, pruning a node as soon as k targets
are known to be closer than its bounding box. The work per probe is logarithmic in the number of
targets, in both dense and sparse regions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapstead.functions import sphere
from mapstead.functions.curve import with_curve_index
from mapstead.operators.ranking import top_per_group, with_ordinal
from mapstead.operators.skew import Lookup
from mapstead.workspace import materialize

FAN_OUT = 16

# Added to every bound so that rounding error never prunes a target at exactly that distance.
TOLERANCE_M = 1e-6


def _build_leaves(targets: DataFrame, target_id: str, k: int) -> DataFrame:
    """Return the candidate targets, numbered in Hilbert curve order.

    Only the ``k`` smallest ids at each position are candidates, since ties go to the smaller id.
    """
    positions = targets.select(target_id, "lon", "lat")
    candidates = top_per_group(positions, ["lon", "lat"], [target_id], k).drop("rank")
    indexed_df = with_curve_index(candidates, "_curve", "lon", "lat")
    return with_ordinal(indexed_df, ["_curve", "lon", "lat"], "_number").selectExpr(
        target_id,
        "_number",
        f"_number DIV {FAN_OUT} AS _node",
        "lon AS _to_lon",
        "lat AS _to_lat",
        *sphere.cartesian_sql("lon", "lat", "_to_"),
    )


def _build_branches(leaves: DataFrame, span: int, k: int) -> DataFrame:
    """Build one tree level, with one bounding box per ``span`` targets.

    Each node also gets a bounding ball around the middle ``k`` targets of its span, if all exist.
    """
    witness_start = max(span - k, 0) // 2
    is_witness = f"_number % {span} BETWEEN {witness_start} AND {witness_start + k - 1}"
    witness_bounds = {
        axis: [f"{func}(IF({is_witness}, _to_{axis}, NULL))" for func in ("min", "max")]
        for axis in sphere.AXES
    }
    squared_diagonal = " + ".join(
        f"pow({high} - {low}, 2)" for low, high in witness_bounds.values()
    )
    agg_exprs = [
        *sphere.bounds_sql("_to_"),
        *(
            f"({low} + {high}) / 2 AS _ball_{axis}"
            for axis, (low, high) in witness_bounds.items()
        ),
        f"IF(count_if({is_witness}) = {k}, sqrt({squared_diagonal}) / 2 + {TOLERANCE_M}, NULL) AS _radius",
    ]
    return (
        leaves.groupBy(F.expr(f"_number DIV {span} AS _child"))
        .agg(*map(F.expr, agg_exprs))
        .withColumn("_node", F.expr(f"_child DIV {FAN_OUT}"))
    )


def nearest_neighbours(
    probes: DataFrame, probe_id: str, targets: DataFrame, target_id: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest targets per probe, with both ids, ``rank`` and ``distance_m``.

    Both inputs must have a unique id and valid ``lon`` and ``lat`` coordinates.
    """
    leaves = Lookup(_build_leaves(targets, target_id, k), rows=F.count("*"))
    leaf_count = leaves.metrics["rows"]
    spans = [FAN_OUT]
    while 4 * spans[-1] < leaf_count:
        spans.append(spans[-1] * FAN_OUT)

    probe_cols = [probe_id, "lon", "lat", *sphere.AXES, "_bound"]
    # Probe rows are small but compute-heavy, so AQE must not coalesce these partitions by size.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = probes.repartition(num_partitions, probe_id).selectExpr(
        probe_id,
        "lon",
        "lat",
        *sphere.cartesian_sql("lon", "lat", ""),
        "double('inf') AS _bound",
        f"explode(sequence(0L, {leaf_count // spans.pop()}L)) AS _node",
    )

    def descend(level: Lookup, min_distance: str) -> DataFrame:
        open_nodes = frontier if level.is_small else materialize(frontier)
        return level.join(
            open_nodes, ["_node"], condition=F.expr(f"{min_distance} <= _bound")
        )

    lower_bound = sphere.min_distance_to_bounds_sql("")
    upper_bound = f"{sphere.chord_length_sql('', '_ball_')} + _radius"
    for span in reversed(spans):
        frontier = (
            descend(Lookup(_build_branches(leaves.rows, span, k)), lower_bound)
            .withColumn("_bound", F.expr(f"least(_bound, {upper_bound})"))
            .selectExpr(*probe_cols, "_child AS _node", f"{lower_bound} AS _least")
            .withColumn("_bound", F.min("_bound").over(Window.partitionBy(probe_id)))
            .where("_least <= _bound")
            .drop("_least")
        )
    distance = sphere.great_circle_sql("lon", "lat", "_to_lon", "_to_lat")
    pairs = descend(leaves, sphere.chord_length_sql("", "_to_"))
    pairs = pairs.selectExpr(probe_id, target_id, f"{distance} AS distance_m")
    return top_per_group(pairs, [probe_id], ["distance_m", target_id], k)
