"""Shortest distances to the outlets of directed networks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.graphs import local_routes
from mapstead.operators.ranking import with_ordinal
from mapstead.operators.skew import Lookup
from mapstead.settings import ROWS_PER_TASK
from mapstead.workspace import materialize, materialize_with_metrics


def _init_outlet_routes(arcs: DataFrame) -> DataFrame:
    """Initialize a route at each outlet, i.e. each arc with no other arc downstream."""
    out_degrees = Lookup(
        arcs.groupBy(F.col("start").alias("end")).agg(F.count("*").alias("_out"))
    )
    is_outlet = "nvl(_out, 0) = int(start = end)"
    return out_degrees.join(arcs, ["end"], "left").selectExpr(
        *arcs.columns,
        f"IF({is_outlet}, length, NULL) AS distance",
        f"IF({is_outlet}, id, NULL) AS outlet",
    )


def _solve_blocks(routes: DataFrame) -> DataFrame:
    """Compute shortest paths locally within each ``_block`` of arcs."""
    routes = routes.select(
        "_block", "id", "start", "end", "length", "distance", "outlet"
    )
    return routes.groupBy("_block").applyInArrow(local_routes, routes.schema)


def _solve_across_blocks(routes: DataFrame) -> DataFrame:
    """Solve each block and propagate routes to upstream blocks, repeating until convergence."""
    while True:
        routes = materialize(_solve_blocks(routes))
        best_downstream = Lookup(
            routes.where("distance IS NOT NULL")
            .groupBy(F.col("start").alias("end"))
            .agg(F.expr("min(struct(distance, outlet)) AS _onward"))
        )
        candidate = (
            "struct(length + _onward.distance AS distance, _onward.outlet AS outlet)"
        )
        is_better = "_onward IS NOT NULL AND (distance IS NULL OR _offer < struct(distance, outlet))"
        routes, metrics = materialize_with_metrics(
            best_downstream.join(routes, ["end"], "left")
            .withColumn("_offer", F.expr(candidate))
            .withColumn("_better", F.expr(is_better))
            .withColumns(
                {
                    n: F.expr(f"IF(_better, _offer.{n}, {n})")
                    for n in ("distance", "outlet")
                }
            )
            .drop("_onward", "_offer"),
            improved=F.count_if("_better"),
        )
        if not metrics["improved"]:
            return routes


def compute_outlet_distances(arcs: DataFrame) -> DataFrame:
    """Return each arc's ``id``, nearest ``outlet`` and ``distance``, including both arcs' lengths.

    ``arcs`` must have ``id``, the nodes ``start`` and ``end``, ``length``, ``network`` and the
    spatial sort key ``place``. Ties go to the smaller outlet ID; both values are null if no outlet
    is reachable. Networks that fit in one task are solved in a single pass. Larger ones are
    partitioned into blocks of nearby arcs and need an extra iteration per block boundary crossed.
    """
    spark = arcs.sparkSession
    max_arcs = ROWS_PER_TASK(spark)
    routes, metrics = materialize_with_metrics(
        _init_outlet_routes(arcs), arcs=F.count("*")
    )
    large_networks = Lookup(
        routes.groupBy("network").count().where(F.col("count") > max_arcs).drop("count")
    )

    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(4 * metrics["arcs"] / max_arcs)
    )
    small_network_arcs = (
        routes
        if large_networks.is_empty
        else large_networks.join(routes, ["network"], "left_anti")
    )
    bucketed = small_network_arcs.withColumn(
        "_block", F.expr(f"pmod(xxhash64(network), {num_buckets})")
    )
    small_results = _solve_blocks(bucketed).select("id", "outlet", "distance")
    if large_networks.is_empty:
        return small_results
    large_network_arcs = large_networks.join(routes, ["network"], "left_semi")
    numbered = with_ordinal(large_network_arcs, ["network", "place", "id"], "_n")
    large_results = _solve_across_blocks(
        numbered.withColumn("_block", F.expr(f"_n DIV {max_arcs}"))
    )
    return small_results.unionByName(large_results.select(*small_results.columns))
