"""Test distributed operators against brute force on the small-data and large-data code paths."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from mapstead.functions.curve import with_curve_index
from mapstead.model.layers import BUILDINGS, DIVISION_AREAS
from mapstead.operators import grid, spatial
from mapstead.operators.clustering import compute_range_boundaries
from mapstead.operators.components import connected_components
from mapstead.operators.nearest import nearest_neighbours
from mapstead.operators.proximity import join_within_radius
from mapstead.operators.ranking import with_row_number
from mapstead.operators.routing import compute_outlet_distances
from mapstead.operators.skew import Lookup
from mapstead.settings import ROWS_PER_TASK, configured
from mapstead.sources import inputs
from tests.support import plain
from tests.support.tables import assert_rows_equal, group_by_key, meeting_pairs
from tests.support.world import EXTREME_POSITIONS, grid_position

BBOX_SCHEMA = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"


def generate_multiscale_boxes(seed):
    """Return (id, bbox) pairs from point to continent size. Many are on cell borders; a third are identical."""
    rng = random.Random(seed)

    def generate_box():
        unit = 2.0 ** rng.randint(-13, 5)
        x, y, width, height = (unit * rng.randint(low, 4) for low in (-4, -4, 0, 0))
        return x, y, x + width, y + height

    return list(
        enumerate([generate_box() for _ in range(120)] + [(0.0, 0.0, 1e-4, 1e-4)] * 60)
    )


def generate_skewed_positions():
    """Return (id, lon, lat) rows: a dense cluster, duplicates, and polar and antimeridian points."""
    rng = random.Random(3)
    cluster = [grid_position(rng.uniform(0, 9), rng.uniform(0, 6)) for _ in range(90)]
    positions = cluster + [grid_position(30, 30)] * 50 + EXTREME_POSITIONS
    return [(n, float(lon), float(lat)) for n, (lon, lat) in enumerate(positions)]


def test_box_join_finds_each_overlapping_pair_once(spark, both_routes):
    rows = generate_multiscale_boxes(1)
    windows = generate_multiscale_boxes(2)
    invalid = [(-1, None), (-2, (1.0, 0.0, 0.0, 1.0)), (-3, (0.0, 0.0, math.nan, 1.0))]
    left_df = spark.createDataFrame(rows + invalid, f"a int, box {BBOX_SCHEMA}")
    right_df = spark.createDataFrame(windows + invalid, f"b int, window {BBOX_SCHEMA}")
    expected = [
        (a, b)
        for a, box in rows
        for b, window in windows
        if plain.boxes_overlap(box, window)
    ]
    assert_rows_equal(
        grid.box_join(left_df, "box", right_df, "window").select("a", "b"), expected
    )
    assert grid.box_join(left_df, "box", right_df.where("b < 0"), "window").count() == 0


def test_hot_cell_in_broadcast_index_is_distributed_across_tasks(spark):
    def make_skewed_df(count, id_col, bbox_col):
        x = "IF(id = 0, 5D, 1D)"
        bbox_expr = (
            f"struct({x} AS xmin, 1D AS ymin, {x} AS xmax, 1D AS ymax) AS {bbox_col}"
        )
        return spark.range(0, count, 1, 1).selectExpr(f"id AS {id_col}", bbox_expr)

    with configured(spark, {ROWS_PER_TASK.key: 40, "spark.sql.shuffle.partitions": 16}):
        pairs_df = grid.box_join(
            make_skewed_df(321, "a", "box"),
            "box",
            make_skewed_df(301, "b", "window"),
            "window",
        )
        rows = pairs_df.select("a", "b", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 1 + 320 * 300
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_spatial_join_when_neither_side_can_be_broadcast(spark, world, tight_limits):
    buildings_df, areas_df = (
        inputs.rows(spark, world.folder, layer).selectExpr(
            f"id AS {layer.name}", "bbox", "geometry"
        )
        for layer in (BUILDINGS, DIVISION_AREAS)
    )
    expected_pairs = meeting_pairs(
        world.rows("buildings"), world.rows("division_areas")
    )
    result_df = spatial.spatial_join(buildings_df, areas_df).select(
        "buildings", "division_areas"
    )
    assert_rows_equal(
        result_df, [(building["id"], area["id"]) for building, area in expected_pairs]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    left_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 7)) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 8)) AS key", "id AS b"
    )
    lookup = Lookup(right_df)
    assert not lookup.is_small
    assert_rows_equal(
        lookup.join(left_df, ["key"], how), left_df.join(right_df, "key", how).collect()
    )


@pytest.mark.parametrize("payload", ["id", "'equal'"])
def test_hot_key_is_distributed_across_tasks(spark, tight_limits, payload):
    left_df = spark.range(0, 960, 1, 32).selectExpr(
        "0L AS key", f"{payload} AS payload"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = Lookup(spark.range(100).toDF("key")).join(left_df, ["key"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 960 and max(partition_sizes.values()) <= 960 / 4


def test_left_join_distributes_right_side_hot_key(spark, tight_limits):
    right_df = spark.range(0, 960, 1, 32).selectExpr("0L AS key", "id AS payload")
    with configured(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = Lookup(right_df).join(spark.range(3).toDF("key"), ["key"], "left")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 962 and max(partition_sizes.values()) <= 960 / 4


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, tight_limits):
    left_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "int(nullif(id % 100, 7)) AS key", "id AS a"
    )
    right_df = spark.range(100).selectExpr("id AS key", "-id AS b")
    with configured(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = Lookup(right_df).join(left_df, ["key"], "left")
        rows = joined_df.select(
            "key", "b", F.spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 40_000 and all(
        row.key is None or row.b == -row.key for row in rows
    )
    partitions_by_key = group_by_key((row.key, row.task) for row in rows)
    assert len(partitions_by_key) == 100 and all(
        len(set(ids)) > 3 for ids in partitions_by_key.values()
    )


@pytest.mark.parametrize(
    ("keys", "shares", "expected"),
    [(100, 4, [25, 50, 75]), (10, 3, [4, 7]), (3, 8, [1, 2]), (1, 2, []), (0, 2, [])],
)
def test_range_boundaries_match_on_both_code_paths(
    spark, both_routes, keys, shares, expected
):
    duplicated_df = spark.range(keys).union(spark.range(keys))
    assert compute_range_boundaries(duplicated_df, 200, shares) == expected


def test_connected_components_of_long_chains_and_large_hubs(spark, both_routes):
    nodes = random.Random(4).sample(range(10_000), 300)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], n) for n in nodes[151:280]),
        (nodes[299],) * 2,
    ]
    rows = [(a, b, index % 7) for index, (a, b) in enumerate(edges)]
    result_df = connected_components(
        spark.createDataFrame(rows, "a int, b int, district int")
    )
    components = group_by_key(
        (row.component, row.node) for row in result_df.collect()
    ).values()
    connected_nodes = {node for edge in edges for node in edge}
    assert sorted(map(sorted, components)) == sorted(
        plain.groups(connected_nodes, edges)
    )


def test_outlet_distances_use_shortest_path_and_are_null_for_cycles(spark, both_routes):
    river = [(f"r{n:03}", n + 1, n, 1.0, "river", n) for n in range(100)]
    shortcut = [("shortcut", 90, 10, 5.0, "river", 50)]
    cycle = [(f"l{n}", 200 + n, 200 + (n + 1) % 3, 1.0, "loop", n) for n in range(3)]
    schema = "id string, start int, end int, length double, network string, place int"
    result_df = compute_outlet_distances(
        spark.createDataFrame(river + shortcut + cycle, schema)
    )
    expected = [
        (f"r{n:03}", "r000", n + 1.0 if n < 90 else n - 74.0) for n in range(100)
    ]
    expected += [("shortcut", "r000", 15.0), *((f"l{n}", None, None) for n in range(3))]
    assert_rows_equal(result_df, expected)


def test_row_numbers_are_consecutive_for_any_group_size(spark, both_routes):
    rows = [(0 if n % 3 else n % 50, n * 7919 % 1009) for n in range(400)]
    df = spark.createDataFrame(rows, "key int, value int")
    expected = [
        (key, value, row_number)
        for key, values in group_by_key(rows).items()
        for row_number, value in enumerate(sorted(values), start=1)
    ]
    assert_rows_equal(with_row_number(df, ["key"], ["value"], "number"), expected)


def test_radius_join_counts_are_exact_for_dense_clusters(spark, both_routes):
    positions = generate_skewed_positions()
    points_df = spark.createDataFrame(positions, "id int, lon double, lat double")
    joined_df = join_within_radius(
        points_df, points_df.selectExpr("lon", "lat", "1L AS n"), 50, {"n": "sum"}
    )
    expected = [
        (key, sum(plain.haversine_m(origin, target) <= 50 for _, *target in positions))
        for key, *origin in positions
    ]
    assert_rows_equal(joined_df.groupBy("id").sum("n"), expected)


@pytest.mark.parametrize("targets", [2, 150])
def test_nearest_neighbours_at_any_distance(spark, both_routes, targets):
    positions = generate_skewed_positions()
    probes_df = spark.createDataFrame(positions, "probe int, lon double, lat double")
    targets_df = spark.createDataFrame(
        positions[:targets], "target int, lon double, lat double"
    )
    expected = []
    for key, *origin in positions:
        distances = sorted(
            (plain.haversine_m(origin, target), n) for n, *target in positions[:targets]
        )
        expected += [
            (key, n, distance_m, rank)
            for rank, (distance_m, n) in enumerate(distances[:3], start=1)
        ]
    assert_rows_equal(
        nearest_neighbours(probes_df, "probe", targets_df, "target", 3),
        expected,
        absolute=1e-7,
    )


def test_consecutive_curve_indices_map_to_adjacent_cells(spark):
    cells_df = spark.range(256**2).selectExpr("id DIV 256 AS x", "id % 256 AS y")
    centre_exprs = (f"({axis} + 0.5) * 360 / 256 - 180" for axis in "xy")
    ordered_cells = (
        with_curve_index(cells_df, "step", *centre_exprs, bits=8)
        .orderBy("step")
        .collect()
    )
    assert [row.step for row in ordered_cells] == list(range(256**2))
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in pairwise(ordered_cells)} == {1}
