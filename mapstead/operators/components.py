"""Connected components by iterative contraction, for graphs of any diameter or node degree."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.graphs import local_components
from mapstead.operators.skew import Lookup
from mapstead.settings import ROWS_PER_TASK
from mapstead.workspace import materialize, materialize_with_metrics


def _contract_partitions(edges: DataFrame, max_links: int) -> DataFrame:
    """Compute components per partition. A node in several partitions gets a label from each."""
    node_type = edges.schema["a"].dataType.simpleString()
    find_components = partial(local_components, max_links=max_links)
    return edges.select("a", "b").mapInArrow(
        find_components, f"node {node_type}, component {node_type}"
    )


def _relabel_components(labels: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Replace each node's component with the component that it was merged into."""
    label_lookup = Lookup(merged_labels.toDF("component", "_merged"))
    return label_lookup.join(labels, ["component"], "left").selectExpr(
        "node", "nvl(_merged, component) AS component"
    )


def _merge_remaining_components(
    edges: DataFrame, edge_count: int, depth: int = 0
) -> DataFrame:
    """Compute the components of at most ``edge_count`` materialized edges with no locality left.

    Until the edges fit in one task, each node is contracted into the node with the smallest hash
    among itself and its neighbours. Each round shrinks the graph by a constant factor and is a plain
    aggregation even for a node with millions of neighbours (Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    if edge_count <= ROWS_PER_TASK(edges.sparkSession):
        return _contract_partitions(edges.repartition(1), edge_count + 1)
    leaders = Lookup(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(xxhash64(neighbour, {depth}), neighbour)).neighbour AS component"
            )
        )
    )
    for endpoint in "a", "b":
        edges = leaders.join(edges.withColumnRenamed(endpoint, "node"), ["node"])
        edges = materialize(edges.drop("node").withColumnRenamed("component", endpoint))
    edges, metrics = materialize_with_metrics(
        edges.where("a != b").distinct(), links=F.count("*")
    )
    return materialize(
        _relabel_components(
            leaders.rows,
            _merge_remaining_components(edges, metrics["links"], depth + 1),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, any one member's id.

    Edges in the same ``district`` are contracted first. If districts are spatial partitions, this
    resolves most components, leaving only those that cross a district boundary. The step is
    skipped if there is no ``district`` column.
    """
    if "district" not in edges.columns:
        edges, metrics = materialize_with_metrics(
            edges.where("a != b").select("a", "b"), links=F.count("*")
        )
        return _merge_remaining_components(edges, metrics["links"])
    edges_by_district = edges.hint("rebalance", "district")
    local_labels = materialize(
        _contract_partitions(edges_by_district, ROWS_PER_TASK(edges.sparkSession))
    )
    labels, boundary_metrics = materialize_with_metrics(
        local_labels.groupBy("node").agg(
            F.min("component").alias("component"), F.count("*").alias("_sightings")
        ),
        links=F.sum(F.col("_sightings") - 1),
    )
    if not boundary_metrics["links"]:
        return labels.drop("_sightings")
    boundary_edges = (
        Lookup(labels.where("_sightings > 1").selectExpr("node", "component AS a"))
        .join(local_labels.withColumnRenamed("component", "b"), ["node"])
        .where("a != b")
        .select("a", "b")
    )
    return _relabel_components(
        labels.drop("_sightings"),
        _merge_remaining_components(boundary_edges, boundary_metrics["links"]),
    )
