"""Spatial joins on overlapping bounding boxes, as equi-joins on the cells of a hierarchical grid.

One side, the *index*, is materialized and measured. The other side, the *probes*, is read in place.

Bboxes range from metres to continents, so no single cell size fits. Each bbox is assigned the level
that matches its size, and a pair is matched at the level of its larger bbox. A *slot* combines a
level with the side that is larger there; separating the two sides means that small bboxes are never
compared with each other in a large cell. A row is replicated to at most four cells in each slot
where the other side has candidates. Of the cells two bboxes share, only the one containing the
south-west corner of their intersection emits the pair, so no deduplication is needed.

Slots where one side is measured to be small use a broadcast join, which typically covers countries
and oceans; there, only rows in skewed cells are shuffled, to spread them across all tasks. The
remaining slots use a shuffle join, with skewed cells salted.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions import boxes, cells
from mapstead.operators.skew import (
    PAIRS_PER_ROW,
    Lookup,
    join_on,
    row_bytes_sql,
    salted_join,
    repartition_skewed_rows,
)
from mapstead.settings import BROADCAST_BYTES, ROWS_PER_TASK
from mapstead.workspace import materialize_with_metrics

# An index row's tier is its level, plus this offset if it is pinned to a single cell.
PINNED_TIER_OFFSET = len(cells.LEVELS)
TIERS = range(2 * PINNED_TIER_OFFSET)

# Column holding the probe's grid level. Join conditions may reference it.
PROBE_LEVEL = "_probe_level"

# A cell key packs the slot in its high bits, then a grid column and row of this many bits each.
AXIS_BITS = 24

# Assumed probe row size for choosing a join strategy. The actual size is measured before broadcast.
PROBE_BYTES = 256

# Fraction of the broadcast limit that an index may use when replicated for all probe levels,
# which avoids the pass that computes probe statistics.
ANY_SIZE_SHARE = 1 / 8

# Counters in the top-k sketch that detects an index's densest cell, if it has at least 1% of rows.
TRACKED_CELLS = 256


class ProbeStats(NamedTuple):
    """Estimated probe bytes per level, and the longest side of any probe bbox."""

    weights: Mapping[int, int]
    widest: float = cells.ROOT_DEGREES


class JoinSlot(NamedTuple):
    """The probe levels and index tiers that are joined at one grid level.

    ``number`` is twice the level, plus one if the probe bboxes are larger.
    """

    number: int
    probe_levels: frozenset[int]
    index_tiers: frozenset[int]


def compute_probe_stats(probes: DataFrame, box: str) -> ProbeStats:
    """Compute probe statistics in one pass over only the inputs of ``box``, which must be valid."""
    level_stats = (
        probes.groupBy(F.expr(cells.level_sql(box, cells.POINT_LEVEL)))
        .agg(F.count("*"), F.expr(f"max({cells.extent_sql(box)})"))
        .collect()
    )
    bytes_by_level = {level: count * PROBE_BYTES for level, count, _ in level_stats}
    return ProbeStats(
        bytes_by_level, max((extent for *_, extent in level_stats), default=0.0)
    )


def materialize_with_probe_stats(
    probes: DataFrame, box: str
) -> tuple[DataFrame, ProbeStats]:
    """Materialize probes with an expensive bbox, collecting their statistics in the same pass."""
    level = f"IF({box} IS NULL, NULL, {cells.level_sql(box, cells.POINT_LEVEL)})"
    counts = ", ".join(f"count_if(_level = {number})" for number in cells.LEVELS)
    materialized_df, metrics = materialize_with_metrics(
        probes.selectExpr("*", f"{level} AS _level"),
        counts=F.expr(f"array({counts})"),
        widest=F.expr(f"nvl(max({cells.extent_sql(box)}), 0)"),
    )
    bytes_by_level = {
        level: count * PROBE_BYTES
        for level, count in enumerate(metrics["counts"])
        if count
    }
    return materialized_df.drop("_level"), ProbeStats(bytes_by_level, metrics["widest"])


def _get_join_slots(
    probe_levels: Iterable[int], index_tiers: Iterable[int]
) -> list[JoinSlot]:
    """Return the slots in which the given probe levels can match the given index tiers."""
    pairs_by_slot = defaultdict(list)
    for probe_level, tier in product(probe_levels, index_tiers):
        level = tier % PINNED_TIER_OFFSET
        if tier < PINNED_TIER_OFFSET or level < probe_level:
            slot_id = 2 * min(level, probe_level) + (probe_level < level)
            pairs_by_slot[slot_id].append((probe_level, tier))
    return [
        JoinSlot(slot_id, *map(frozenset, zip(*pairs)))
        for slot_id, pairs in pairs_by_slot.items()
    ]


def _split_slots_by_budget(
    slots: Iterable[JoinSlot], estimate_bytes: Callable[[JoinSlot], int], budget: int
) -> tuple[list[JoinSlot], list[JoinSlot]]:
    """Split slots into those that together fit the byte budget, smallest first, and the rest."""
    within_budget, over_budget = [], []
    for slot in sorted(slots, key=estimate_bytes):
        budget -= estimate_bytes(slot)
        (within_budget if budget >= 0 else over_budget).append(slot)
    return within_budget, over_budget


def _explode_to_cells(
    df: DataFrame,
    box: str,
    tier_col: str,
    tiers_by_slot: Mapping[int, Collection[int]],
    corner_col: str,
) -> DataFrame:
    """Explode each row to the cells it covers in every slot that includes its tier.

    Adds the join key ``_cell``, and two bits in ``corner_col`` that flag whether the cell is in the
    bbox's first grid column and first grid row.
    """
    slots = (
        ", ".join(str(n) for n in sorted(tiers_by_slot) if t in tiers_by_slot[n])
        for t in TIERS
    )
    slots_by_tier = f"array({', '.join(f'array({slot_ids})' for slot_ids in slots)})"
    sides = boxes.BBOX_FIELDS[:2] if box == boxes.POINT_BOX_SQL else boxes.BBOX_FIELDS
    finest_cells = (f"{cells.cell_sql(f'{box}.{side}')} AS _{side}" for side in sides)
    exploded_df = df.selectExpr("*", *finest_cells).selectExpr(
        "*", f"explode(get({slots_by_tier}::ARRAY<ARRAY<INT>>, {tier_col})) AS _slot"
    )
    west, south, east, north = (
        cells.parent_cell_sql(f"_{side}", "shiftright(_slot, 1)")
        for side in boxes.BBOX_FIELDS
    )
    if box == boxes.POINT_BOX_SQL:
        cell_x, cell_y, corner_bits = west, south, "3"
    else:
        cell_x = "_x"
        cell_y = "_y"
        corner_bits = f"IF(_x = {west}, 1, 0) | IF(_y = {south}, 2, 0)"
        if "_column" in df.columns:
            west, east = (f"nvl(_column, {edge})" for edge in (west, east))
            south, north = (f"nvl(_row, {edge})" for edge in (south, north))
            corner_bits = f"IF(_column IS NULL, {corner_bits}, 0)"
        exploded_df = exploded_df.selectExpr(
            "*", f"explode(sequence({west}, {east}, 1L)) AS _x"
        )
        exploded_df = exploded_df.selectExpr(
            "*", f"explode(sequence({south}, {north}, 1L)) AS _y"
        )
    cell_key = f"shiftleft(shiftleft(bigint(_slot), {AXIS_BITS}) + {cell_x}, {AXIS_BITS}) + {cell_y}"
    output_cols = [
        f"`{name}`" for name in df.columns if name not in ("_tier", "_column", "_row")
    ]
    return exploded_df.selectExpr(
        *output_cols, f"{cell_key} AS _cell", f"{corner_bits} AS {corner_col}"
    )


@dataclass(frozen=True)
class BoxIndex:
    """Materialized rows with a valid ``box`` and a ``_tier``, plus each tier's size in bytes.

    ``crowd`` is the approximate row count of the densest cell, counted by south-west bbox corner.
    """

    rows: DataFrame
    box: str
    weights: Mapping[int, int]
    crowd: int

    @classmethod
    def build(cls, df: DataFrame, box: str) -> "BoxIndex":
        """Materialize the rows and collect size and skew statistics in one pass.

        A row may be pinned to one cell by columns ``_level``, ``_column`` and ``_row``. It then
        matches only bboxes at finer levels whose south-west corner lies in that cell.
        """
        tier = cells.level_sql(box, cells.FINEST_LEVEL)
        if "_level" in df.columns:
            tier = f"nvl(_level + {PINNED_TIER_OFFSET}, {tier})"
        west, south, east, north = (
            cells.parent_cell_sql(cells.cell_sql(f"{box}.{side}"), "_tier")
            for side in boxes.BBOX_FIELDS
        )
        cell_count = f"IF(_tier >= {PINNED_TIER_OFFSET}, 1, ({east} - {west} + 1) * ({north} - {south} + 1))"
        weighted_df = df.selectExpr(
            "*",
            f"{tier} AS _tier",
            f"{row_bytes_sql(df)} * {cell_count} AS _weight",
            f"xxhash64(_tier, {west}, {south}) AS _home",
        )
        tier_sums = ", ".join(f"sum(IF(_tier = {tier}, _weight, 0))" for tier in TIERS)
        materialized_df, metrics = materialize_with_metrics(
            weighted_df.drop("_level"),
            weights=F.expr(f"array({tier_sums})"),
            crowd=F.expr(
                f"nvl(get(approx_top_k(_home, 1, {TRACKED_CELLS}), 0).count, 0)"
            ),
        )
        bytes_by_tier = {
            tier: size for tier, size in zip(TIERS, metrics["weights"]) if size
        }
        return cls(
            materialized_df.drop("_weight", "_home"),
            box,
            bytes_by_tier,
            metrics["crowd"],
        )

    def join(
        self,
        probes: DataFrame,
        box: str,
        condition: Column | None = None,
        probe_stats: ProbeStats | None = None,
    ) -> DataFrame:
        """Join probes to index rows where the bboxes overlap and ``condition`` holds.

        The probes' ``box`` must be valid, and the two sides must not share a column name.
        """
        broadcast_index_slots, broadcast_probe_slots, shuffle_slots = self._routes(
            probes, box, probe_stats
        )
        level = (
            cells.POINT_LEVEL
            if box == boxes.POINT_BOX_SQL
            else cells.level_sql(box, cells.POINT_LEVEL)
        )
        probes = probes.selectExpr("*", f"{level} AS {PROBE_LEVEL}")
        join_condition = F.expr(
            "(_probe_corner | _index_corner) = 3"
        ) & boxes.intersects(box, self.box)
        join_condition = (
            join_condition if condition is None else join_condition & condition
        )

        def build_join_inputs(slots: list[JoinSlot]) -> tuple[DataFrame, DataFrame]:
            probe_levels = {slot.number: slot.probe_levels for slot in slots}
            index_tiers = {slot.number: slot.index_tiers for slot in slots}
            return (
                _explode_to_cells(
                    probes, box, PROBE_LEVEL, probe_levels, "_probe_corner"
                ),
                _explode_to_cells(
                    self.rows, self.box, "_tier", index_tiers, "_index_corner"
                ),
            )

        joined_dfs = []
        if broadcast_index_slots or not (broadcast_probe_slots or shuffle_slots):
            left, right = build_join_inputs(broadcast_index_slots)
            if self._crowd_outweighs_a_task(probe_stats):
                left = repartition_skewed_rows(left, right, ["_cell"])
            joined_dfs.append(
                join_on(left, F.broadcast(right), ["_cell"], condition=join_condition)
            )
        if broadcast_probe_slots:
            left, right = build_join_inputs(broadcast_probe_slots)
            probe_lookup = Lookup(left.hint("rebalance"))
            if probe_lookup.is_small:
                right = repartition_skewed_rows(right, probe_lookup.rows, ["_cell"])
            joined_dfs.append(
                probe_lookup.join(right, ["_cell"], condition=join_condition)
            )
        if shuffle_slots:
            joined_dfs.append(
                salted_join(
                    *build_join_inputs(shuffle_slots),
                    ["_cell"],
                    condition=join_condition,
                )
            )
        pairs = reduce(DataFrame.unionByName, joined_dfs)
        return pairs.drop("_cell", "_probe_corner", "_index_corner", PROBE_LEVEL)

    def self_join(self, condition: Column) -> DataFrame:
        """Self-join on bbox overlap, prefixing the right side's columns with ``other_``."""
        probes = self.rows.drop("_tier")
        renamed_df = self.rows.withColumnsRenamed(
            {name: f"other_{name}" for name in probes.columns}
        )
        other_index = BoxIndex(
            renamed_df, f"other_{self.box}", self.weights, self.crowd
        )
        # As probes, the smallest bboxes get their own level. Their bytes count in the finest tier.
        probe_stats = ProbeStats({**self.weights, cells.POINT_LEVEL: 0})
        return other_index.join(probes, self.box, condition, probe_stats)

    def _crowd_outweighs_a_task(self, probe_stats: ProbeStats | None) -> bool:
        """Return whether the densest cell could exceed the per-task limit on candidate pairs."""
        probe_count = (
            sum(probe_stats.weights.values()) / PROBE_BYTES if probe_stats else math.inf
        )
        max_pairs = PAIRS_PER_ROW * ROWS_PER_TASK(self.rows.sparkSession)
        return self.crowd > PAIRS_PER_ROW and self.crowd * probe_count > max_pairs

    def _weight(self, slot: JoinSlot) -> int:
        return sum(self.weights[tier] for tier in slot.index_tiers)

    def _routes(
        self, probes: DataFrame, box: str, probe_stats: ProbeStats | None
    ) -> tuple[list[JoinSlot], ...]:
        """Group slots by join strategy: broadcast the index, broadcast the probes, or shuffle."""
        budget = BROADCAST_BYTES(probes.sparkSession)
        if probe_stats is None:
            only_points = box == boxes.POINT_BOX_SQL
            slots = _get_join_slots(
                [cells.POINT_LEVEL] if only_points else cells.LEVELS, self.weights
            )
            if sum(map(self._weight, slots)) <= budget * (
                1 if only_points else ANY_SIZE_SHARE
            ):
                return slots, [], []
            probe_stats = compute_probe_stats(probes, box)

        def estimate_probe_bytes(slot: JoinSlot) -> int:
            return sum(probe_stats.weights[level] for level in slot.probe_levels)

        broadcast_index_slots, remaining_slots = _split_slots_by_budget(
            _get_join_slots(probe_stats.weights, self.weights), self._weight, budget
        )
        return broadcast_index_slots, *_split_slots_by_budget(
            remaining_slots, estimate_probe_bytes, budget
        )


def box_join(
    df: DataFrame,
    box: str,
    windows: DataFrame,
    window_box: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join rows to query windows where both bboxes are valid and overlap or touch, once per pair.

    Either side may be large; pass the smaller one as ``windows``, which is materialized.
    """
    index = BoxIndex.build(windows.where(boxes.is_valid(window_box)), window_box)
    return index.join(df.where(boxes.is_valid(box)), box, condition)


def join_by_box_range(
    df: DataFrame, box: str, windows: DataFrame, window_box: str
) -> DataFrame:
    """Range-join rows to valid query windows, even if a row's bbox is inverted or infinite.

    A bbox that passes the range predicates also overlaps the window once its min and max bounds
    are sorted, so the grid is keyed on that normalized bbox.
    """
    bounds = (
        f"{func}({box}.{axis}min, {box}.{axis}max)"
        for func in ("least", "greatest")
        for axis in "xy"
    )
    normalized_df = df.where(boxes.is_complete(box)).withColumn(
        "_hull", F.expr(boxes.box_sql(*bounds))
    )
    index = BoxIndex.build(windows.where(boxes.is_valid(window_box)), window_box)
    return index.join(normalized_df, "_hull", boxes.intersects(box, window_box)).drop(
        "_hull"
    )
