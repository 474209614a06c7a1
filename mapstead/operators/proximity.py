"""Fixed-radius searches between points on the sphere.

Points are joined on grid cells about as wide as the search circle. To avoid pairwise comparison,
dense cells are recursively subdivided into cubes, and a cube fully contained in a probe's radius
is returned as one pre-aggregated row.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions import cells, sphere
from mapstead.operators.components import connected_components
from mapstead.operators.skew import Lookup
from mapstead.settings import POINTS_PER_CELL
from mapstead.workspace import materialize_with_metrics

# Cubes are not subdivided below this width in metres.
MIN_CUBE_WIDTH_M = 1e-6

# Connected points are first merged within grid cells of this level, about 14 km high.
PARTITION_CELL_LEVEL = 6


def _with_cells(points: DataFrame, radius_m: float, around: bool) -> DataFrame:
    """Add each point's ``_cell``; with ``around``, emit a row per cell its radius may overlap.

    Latitude bands are one search diameter high. Each band is split into as many diameter-wide
    cells as fit, down to a single cell at the poles, and wraps at the antimeridian.
    """
    radius_rad = 1.001 * radius_m / sphere.EARTH_RADIUS_M
    band = f"lat / {math.degrees(2 * radius_rad)}D"
    max_abs_lat = (
        f"least(pi() / 2, greatest(abs(_band), abs(_band + 1)) * {2 * radius_rad}D)"
    )
    sine = f"{math.sin(min(radius_rad, math.pi / 2))}D / cos({max_abs_lat})"
    num_cells = f"IF({sine} < 1, floor(pi() / asin({sine})), 1)"
    column = "(lon + 180) / 360 * _cells"
    if around:
        band = f"explode(array(floor({band} - 0.5), floor({band} - 0.5) + 1))"
        west_column = f"floor({column} - 0.5)"
        column = (
            f"explode(sequence({west_column}, {west_column} + least(_cells, 2) - 1))"
        )
    else:
        band = f"floor({band})"
        column = f"floor({column})"
    return (
        points.selectExpr("*", f"{band} AS _band")
        .selectExpr("*", f"{num_cells} AS _cells")
        .selectExpr("*", f"{column} AS _column")
        .selectExpr(
            *points.columns, "shiftleft(_band, 32) + pmod(_column, _cells) AS _cell"
        )
    )


def _cube_key_sql(prefix: str, width: float) -> str:
    """Return SQL for the key of the ``width``-metre cube containing a Cartesian point."""
    return f"concat_ws(' ', {', '.join(f'floor({prefix}{a} / {width}D)' for a in sphere.AXES)})"


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    aggregations: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join probes to the targets within ``radius_m`` (inclusive) that match on the ``by`` columns.

    Both sides must have valid ``lon`` and ``lat``. ``aggregations`` maps each requested target
    column to ``sum`` or ``min``, and the caller must apply the same aggregation to the result:
    a row is either a single target with its ``distance_m``, or a pre-aggregated cube of targets
    with a null distance. Each target within the radius contributes to exactly one row per probe.
    """
    max_chord = sphere.chord_length(radius_m)
    chord_sql = sphere.chord_length_sql("", "_to_")
    join_keys = [*by, "_cell"]
    output_cols = [*probes.columns, *aggregations]
    target_aggs = [f"{func}({name}) AS {name}" for name, func in aggregations.items()]

    probes = probes.selectExpr("*", *sphere.cartesian_sql("lon", "lat", ""))
    pending_probes = _with_cells(probes, radius_m, around=True)
    target_lookup = Lookup(
        _with_cells(targets, radius_m, around=False).selectExpr(
            *join_keys, *aggregations, *sphere.cartesian_sql("lon", "lat", "_to_")
        )
    )
    results, width = [], max_chord / 2
    while True:
        cell_counts = target_lookup.rows.groupBy(*join_keys).count()
        dense_cells = cell_counts.where(
            F.col("count") > POINTS_PER_CELL(probes.sparkSession)
        ).drop("count")
        is_last_level = width < MIN_CUBE_WIDTH_M or dense_cells.isEmpty()
        if is_last_level:
            sparse_targets = target_lookup
        else:
            dense_cells = Lookup(dense_cells)
            sparse_targets = Lookup(
                dense_cells.join(target_lookup.rows, join_keys, "left_anti")
            )
        pairs = sparse_targets.join(
            pending_probes, join_keys, condition=F.expr(f"{chord_sql} <= {max_chord}D")
        )
        results.append(
            pairs.selectExpr(
                *output_cols, f"{sphere.arc_length_sql(chord_sql)} AS distance_m"
            )
        )
        if is_last_level:
            return reduce(DataFrame.union, results)

        dense_targets = dense_cells.join(target_lookup.rows, join_keys, "left_semi")
        dense_targets = dense_targets.withColumn(
            "_cube", F.expr(_cube_key_sql("_to_", width))
        )
        cube_aggs = map(F.expr, [*target_aggs, *sphere.bounds_sql("_to_")])
        overlaps_radius = F.expr(
            f"{sphere.min_distance_to_bounds_sql('')} <= {max_chord}D"
        )
        cube_matches, metrics = materialize_with_metrics(
            Lookup(dense_targets.groupBy(*join_keys, "_cube").agg(*cube_aggs))
            .join(pending_probes, join_keys, condition=overlaps_radius)
            .selectExpr(
                *probes.columns,
                *aggregations,
                "_cell",
                "_cube",
                f"{sphere.max_distance_to_bounds_sql('')} <= {max_chord}D AS _whole",
            ),
            partly=F.expr("count_if(NOT _whole)"),
        )
        results.append(
            cube_matches.where("_whole").selectExpr(
                *output_cols, "double(NULL) AS distance_m"
            )
        )
        if not metrics["partly"]:
            return reduce(DataFrame.union, results)

        child_cell = F.expr("concat_ws('/', split_part(string(_cell), '/', 1), _cube)")
        pending_probes = cube_matches.where("NOT _whole").select(
            *probes.columns, child_cell.alias("_cell")
        )
        target_lookup = Lookup(
            dense_targets.withColumn("_cell", child_cell).drop("_cube")
        )
        width /= 2


def with_proximity_cluster(
    points: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add a single-linkage cluster label, ``chain``, linking points at most ``radius_m`` apart.

    All points in a cube half that wide are connected, so the graph uses cubes as nodes and scales
    with the area covered rather than the number of nearby pairs.
    """
    cube_key = f"concat_ws('/', {', '.join((*by, _cube_key_sql('', sphere.chord_length(radius_m) / 2)))})"
    points = points.selectExpr("*", *sphere.cartesian_sql("lon", "lat", "")).selectExpr(
        *points.columns, f"{cube_key} AS node"
    )
    join_sides = [
        points.select(*by, "lon", "lat", F.col("node").alias(side)) for side in "ab"
    ]
    links = (
        join_within_radius(*join_sides, radius_m, {"b": "min"}, by)
        .where("a < b")
        .groupBy("a", "b")
        .agg(
            F.expr(
                f"min({cells.partition_key_sql('lon', 'lat', PARTITION_CELL_LEVEL)}) AS district"
            )
        )
    )
    labelled = Lookup(connected_components(links)).join(points, ["node"], "left")
    return labelled.withColumn("chain", F.coalesce("component", "node")).drop(
        "node", "component"
    )
