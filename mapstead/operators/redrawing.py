"""Repair invalid polygons by rebuilding them from a table of their edges.

Edges are split wherever they intersect another edge of the same shape (noding). Ray casting from
each segment's midpoint gives every ring's winding number on both sides, and segments with the
interior on exactly one side form the new boundary. Both steps join edges within horizontal strips
of their shape, which distributes a complex boundary across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapstead.functions.geometry import repair, rings
from mapstead.workspace import materialize


def _strip_index_sql(y: str) -> str:
    return f"floor(({y}) / strip_height)"


def _explode_to_strips(edges: DataFrame) -> DataFrame:
    strips = f"sequence({_strip_index_sql('edge.y0')}, {_strip_index_sql('edge.y1')})"
    return edges.withColumn("strip", F.explode(F.expr(strips)))


def _split_edges(edges: DataFrame) -> DataFrame:
    """Split edges at intersections and orient them north or west; ``turn`` is -1 if reversed."""
    strip_edges = _explode_to_strips(
        edges.select("shape", "strip_height", "edge").distinct()
    )
    other_edges = strip_edges.selectExpr("shape", "strip", "edge AS other")
    sides = (("edge", "other"), ("other", "edge"))
    overlap_conditions = (
        f"least({a}.{c}0, {a}.{c}1) <= greatest({b}.{c}0, {b}.{c}1)"
        for a, b in sides
        for c in "xy"
    )
    split_points = (
        strip_edges.join(other_edges, ["shape", "strip"])
        .where(" AND ".join(overlap_conditions))
        .select("shape", "edge", F.inline(repair.contact_points("edge", "other")))
        .distinct()
    )
    order_along_edge = F.expr("x * sign(edge.x1 - edge.x0)"), F.expr(
        "y * sign(edge.y1 - edge.y0)"
    )
    next_point = F.lead(F.struct("x", "y")).over(
        Window.partitionBy("shape", "edge").orderBy(*order_along_edge)
    )
    oriented_segment = """IF(y > next.y OR y = next.y AND x < next.x,
        struct(struct(next.x AS x0, next.y AS y0, x AS x1, y AS y1) AS piece, -1 AS turn),
        struct(struct(x AS x0, y AS y0, next.x AS x1, next.y AS y1) AS piece, 1 AS turn))"""
    segments = split_points.withColumn("next", next_point).where("next IS NOT NULL")
    return (
        segments.selectExpr("shape", "edge", f"inline(array({oriented_segment}))")
        .join(edges, ["shape", "edge"])
        .selectExpr("* EXCEPT (edge, piece)", "piece AS edge")
    )


def _compute_winding_numbers(segments: DataFrame) -> DataFrame:
    """Compute each ring's winding number ``left`` and ``right`` of each distinct ``line``."""
    midpoint_cols = (f"(edge.{axis}0 + edge.{axis}1) / 2 AS {axis}" for axis in "xy")
    lines = segments.selectExpr(
        "shape", "edge AS line", *midpoint_cols, f"{_strip_index_sql('y')} AS strip"
    )
    crossed_by_ray = """edge.y0 <= y AND y < edge.y1
        AND (edge.x0 - x) * (edge.y1 - y) > (edge.y0 - y) * (edge.x1 - x)"""
    return (
        lines.distinct()
        .join(_explode_to_strips(segments), ["shape", "strip"])
        .where(f"edge = line OR {crossed_by_ray}")
        .groupBy("shape", "line", "member", "ring", "is_hole")
        .agg(
            F.expr("sum(turn) AS left"),
            F.expr("sum(IF(edge = line, 0, turn)) AS right"),
        )
    )


def _extract_boundary_edges(windings: DataFrame, even_odd: bool) -> DataFrame:
    """Return each line separating interior from exterior as an ``edge``, interior on its left."""

    def aggregate_both_sides(agg_template: str) -> list[Column]:
        return [
            F.expr(f"{agg_template.format(side)} AS {side}")
            for side in ("left", "right")
        ]

    if even_odd:
        interior_flags = windings.groupBy("shape", "line").agg(
            *aggregate_both_sides("sum({0}) % 2 != 0")
        )
    else:
        in_member = (
            "bool_or({0} != 0 AND NOT is_hole) AND NOT bool_or({0} != 0 AND is_hole)"
        )
        member_flags = windings.groupBy("shape", "line", "member").agg(
            *aggregate_both_sides(in_member)
        )
        interior_flags = member_flags.groupBy("shape", "line").agg(
            *aggregate_both_sides("bool_or({0})")
        )
    reversed_line = "struct(line.x1 AS x0, line.y1 AS y0, line.x0 AS x1, line.y0 AS y1)"
    return interior_flags.where("left != right").selectExpr(
        "shape", f"IF(left, line, {reversed_line}) AS edge"
    )


def redrawn(polygons: DataFrame, even_odd: bool = False) -> DataFrame:
    """Replace each row's ``geometry`` with a valid polygon, or null if its interior is empty.

    By default the interior is everything inside an outer ring and outside that ring's holes, so
    overlapping loops and members stay filled. Set ``even_odd`` to use the even-odd fill rule.
    """
    polygons = materialize(
        polygons.withColumn("shape", F.monotonically_increasing_id())
    )
    edges = materialize(
        polygons.select("shape", F.inline(repair.closed_ring_edges("geometry")))
    )
    repaired = (
        _extract_boundary_edges(
            _compute_winding_numbers(materialize(_split_edges(edges))), even_odd
        )
        .groupBy("shape")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .select("shape", rings.polygon_from_edges("edges").alias("geometry"))
    )
    return polygons.drop("geometry").join(repaired, "shape", "left").drop("shape")
