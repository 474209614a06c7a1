"""Assembly of directed edges into ordered rings of any length.

An edge runs from (``x0``, ``y0``) to (``x1``, ``y1``) with the interior on its left, and edges meet
only at their endpoints. Edges are ordered by pointer jumping, so no task has to hold a whole ring.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapstead.workspace import materialize, materialize_with_metrics

# Each materialized iteration multiplies the pointer stride by this factor.
POINTER_JUMPS = 4


def _with_successor(edges: DataFrame, shape_col: str) -> DataFrame:
    """Pair each ``edge`` with its successor, ``ahead``, taking the leftmost turn at a junction."""
    endpoints = edges.selectExpr(
        shape_col,
        "struct(x0, y0, x1, y1) AS edge",
        """stack(2, x0, y0, atan2(y1 - y0, x1 - x0), true,
                    x1, y1, atan2(y0 - y1, x0 - x1), false) AS (x, y, bearing, leaves)""",
    )
    vertex_window = Window.partitionBy(shape_col, "x", "y").orderBy("bearing", "leaves")
    unbounded_window = vertex_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_outgoing = F.last(F.when(F.col("leaves"), F.col("edge")), ignorenulls=True)
    successor = F.coalesce(
        last_outgoing.over(vertex_window), last_outgoing.over(unbounded_window), "edge"
    )
    return (
        endpoints.withColumn("ahead", successor)
        .where("NOT leaves")
        .select(shape_col, "edge", "ahead")
    )


def order_ring_edges(edges: DataFrame, shape_col: str) -> DataFrame:
    """Label each ``edge`` of a shape with its ``ring`` and the ``steps`` to the end of that ring.

    A ring is identified by its minimum edge, which is also its last and has ``steps`` = 0.
    """
    pointers = materialize(
        _with_successor(edges, shape_col).selectExpr("*", "edge AS ring", "0L AS steps")
    )
    stride = 1
    while True:
        jump_table = pointers.toDF(
            shape_col, "ahead", "further", "lesser", "more_steps"
        )
        next_pointers = pointers.withColumn("improved", F.lit(False))
        for jump in range(1, POINTER_JUMPS):
            next_pointers = next_pointers.join(
                jump_table, [shape_col, "ahead"]
            ).selectExpr(
                shape_col,
                "edge",
                "further AS ahead",
                "least(ring, lesser) AS ring",
                f"IF(lesser < ring, {jump * stride}L + more_steps, steps) AS steps",
                "improved OR lesser < ring AS improved",
            )
        pointers, metrics = materialize_with_metrics(
            next_pointers, improved=F.count_if("improved")
        )
        pointers = pointers.drop("improved")
        stride = POINTER_JUMPS * stride
        if not metrics["improved"]:
            return pointers.drop("ahead")
