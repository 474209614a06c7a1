"""Spatial joins: a grid join on envelopes, then an exact geometry test of each candidate pair.

The left side, the *probes*, keeps its columns. The right side's ``geometry`` and ``bbox`` become
``other_geometry`` and ``other_bbox``; all other column names must differ between the sides.

Complex right-side geometries are subdivided first, so a pair carries a few dozen vertices of a
country's border instead of all of it. A null ``other_geometry`` means that the probe lies well
inside the polygon and needs no exact test.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions import boxes, cells, points
from mapstead.functions.batch import with_column_once, with_struct_fields
from mapstead.functions.geometry import describe, relate
from mapstead.functions.geometry.pieces import make_subdivide_udf
from mapstead.functions.sphere import METRES_PER_DEGREE
from mapstead.operators.grid import (
    PROBE_LEVEL,
    BoxIndex,
    ProbeStats,
    materialize_with_probe_stats,
    compute_probe_stats,
)


def usable(features: DataFrame) -> DataFrame:
    """Keep features with a usable geometry and add its ``dimension`` and ``envelope``."""
    if "envelope" in features.columns:
        return features
    return with_struct_fields(features, describe.extent("geometry")).where(
        "dimension IS NOT NULL"
    )


def _with_other_prefix(features: DataFrame) -> DataFrame:
    columns = ("geometry", "bbox", "dimension", "envelope")
    return features.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _padded_box_sql(box: str, reach_m: float) -> str:
    """Return SQL that expands a box to cover all positions on the globe within ``reach_m``."""
    if not reach_m:
        return box
    dy = f"{1.001 * reach_m / METRES_PER_DEGREE}D"
    max_abs_lat = f"least(90, greatest(abs({box}.ymin), abs({box}.ymax)) + {dy})"
    dx = f"least(360, {dy} / cos(radians({max_abs_lat})))"
    return boxes.box_sql(
        f"{box}.xmin - {dx}",
        f"{box}.ymin - {dy}",
        f"{box}.xmax + {dx}",
        f"{box}.ymax + {dy}",
    )


def _index(shapes: DataFrame, pieces: Column, reach_m: float = 0.0) -> BoxIndex:
    """Index the shapes' subdivided ``pieces`` by envelope, padded by ``reach_m``."""
    entries = shapes.select(*shapes.drop("geometry").columns, F.inline(pieces))
    padded = entries.withColumn(
        "envelope", F.expr(_padded_box_sql("envelope", reach_m))
    )
    return BoxIndex.build(_with_other_prefix(padded), "other_envelope")


def _combine_conditions(first: Column, second: Column | None) -> Column:
    return first if second is None else first & second


class Probes(NamedTuple):
    """Features with their ``dimension`` and ``envelope``, which are null for an unusable geometry.

    A join may scan its probes several times, so their WKB is decoded once and materialized.
    """

    rows: DataFrame
    census: ProbeStats

    @classmethod
    def of(cls, features: "DataFrame | Probes") -> "Probes":
        """Build probes from any geometry type, skipping decoding if ``envelope`` is present."""
        if isinstance(features, Probes):
            return features
        if "envelope" in features.columns:
            return cls(features, compute_probe_stats(features, "envelope"))
        return cls(
            *materialize_with_probe_stats(
                with_struct_fields(features, describe.extent("geometry")), "envelope"
            )
        )

    @classmethod
    def of_points(cls, features: DataFrame) -> "Probes":
        """Build probes from a point layer: decode points in the JVM, materialize only the rest."""
        with_coords = points.with_position(features)
        other_rows, stats = cls.of(
            with_coords.where("lon IS NULL").select(*features.columns)
        )
        point_rows = with_coords.where(points.is_valid_position())
        point_rows = point_rows.selectExpr(
            *features.columns, "0 AS dimension", f"{boxes.POINT_BOX_SQL} AS envelope"
        )
        weights = {**stats.weights, cells.POINT_LEVEL: math.inf}
        return cls(point_rows.unionByName(other_rows), stats._replace(weights=weights))

    def where(self, condition: Column | str) -> "Probes":
        """Return the probes that satisfy ``condition``."""
        return self._replace(rows=self.rows.where(condition))


def find_candidate_pairs(
    probes: DataFrame | Probes, shapes: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return each pair of usable geometries that may intersect, exactly once.

    Within the probe's envelope, ``other_geometry`` is equivalent to the full right-side geometry.
    Probes that already have an ``envelope`` need no geometry column.
    """
    probe_rows, stats = Probes.of(probes).where("envelope IS NOT NULL")
    index = _index(
        shapes, make_subdivide_udf(list(stats.weights), stats.widest)("geometry")
    )
    join_condition = _combine_conditions(
        F.expr(f"{PROBE_LEVEL} BETWEEN _coarsest AND _finest"), condition
    )
    return index.join(probe_rows, "envelope", join_condition, stats).drop(
        "_coarsest", "_finest"
    )


def find_box_candidate_pairs(
    probes: DataFrame | Probes, shapes: DataFrame
) -> DataFrame:
    """Restrict :func:`find_candidate_pairs` to valid, overlapping ``bbox`` values.

    The grid is still keyed on computed envelopes, so an incorrectly large bbox adds no cost.
    """
    has_valid_bbox = boxes.is_valid("bbox")
    return find_candidate_pairs(
        probes.where(has_valid_bbox),
        shapes.where(has_valid_bbox),
        boxes.intersects("bbox", "other_bbox"),
    )


def geometry_for_exact_test(geometry_col: str = "geometry") -> Column:
    """Return the probe's geometry if the candidate pair needs an exact test, otherwise null."""
    return F.expr(f"IF(other_geometry IS NULL, NULL, {geometry_col})")


def filter_intersecting(pairs: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose geometries intersect."""
    return pairs.where(
        F.isnull("other_geometry")
        | relate.intersects(geometry_for_exact_test(), "other_geometry")
    )


def spatial_join(probes: DataFrame | Probes, shapes: DataFrame) -> DataFrame:
    """Return pairs with valid, overlapping bboxes and usable, intersecting geometries."""
    return filter_intersecting(find_box_candidate_pairs(probes, shapes))


class ShapeSet:
    """Features with usable geometries, decoded and materialized once for spatial self-joins."""

    def __init__(self, features: DataFrame):
        self._index = BoxIndex.build(usable(features), "envelope")
        self.rows = self._index.rows.drop("_tier")

    def candidate_pairs(self, condition: Column | None = None) -> DataFrame:
        """Return pairs ``id`` < ``other_id`` whose envelopes overlap, with both full geometries."""
        return self._index.self_join(
            _combine_conditions(F.expr("id < other_id"), condition)
        )


class PointLocator:
    """A reusable spatial index of shapes for ``lon``, ``lat`` point lookups."""

    def __init__(self, shapes: DataFrame, reach_m: float = 0.0):
        subdivide = make_subdivide_udf(
            [cells.POINT_LEVEL], widest_probe=0.0, reach_m=reach_m
        )
        self.reach_m = reach_m
        self.index = _index(shapes, subdivide("geometry"), reach_m)

    def covering(self, points: DataFrame) -> DataFrame:
        """Join each point to every shape whose valid bbox and usable geometry both cover it."""
        in_bbox = boxes.is_valid("other_bbox") & boxes.intersects(
            boxes.POINT_BOX_SQL, "other_bbox"
        )
        is_covered = F.isnull("other_geometry") | relate.covers_point(
            "other_geometry", "lon", "lat"
        )
        return self.index.join(points, boxes.POINT_BOX_SQL, in_bbox).where(is_covered)

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Join each point to every shape at most ``reach_m`` away and add ``distance_m``."""
        distance = F.nvl(relate.distance_m("other_geometry", "lon", "lat"), F.lit(0.0))
        pairs = with_column_once(
            self.index.join(points, boxes.POINT_BOX_SQL), "distance_m", distance
        )
        return pairs.where(F.col("distance_m") <= self.reach_m)
