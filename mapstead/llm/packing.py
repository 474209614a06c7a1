"""Bin-pack document pieces into sequences and report the optimality gap against a lower bound.

Pieces are hash-partitioned into partitions of bounded size, each packed with best-fit decreasing.
A partition that meets its lower bound is optimal and is left unchanged. Partitions with a gap are
paired differently in each exchange round: each pair repacks the pieces of its underfilled sequences
together and splits the result if it uses fewer sequences. Packing shuffles only ids and lengths.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.workspace import materialize_with_metrics

PIECES_PER_PARTITION = 1 << 15

# Number of Fekete-Schepers rounding functions to evaluate (k = 1 to ROUNDINGS).
ROUNDINGS = 12

_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, partition long, bin long, offset long, gap long"


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest bin that fits them. Return (bins, offsets)."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        fit_idx = bisect_left(free_spaces, length)
        if fit_idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_idx]
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions.

    A dual feasible function transforms lengths so that items that fit in a bin together still do,
    so the transformed total also gives a bound. Two families (Fekete and Schepers, 2001) are
    combined. One counts items below a threshold as zero, and items that leave less free space than
    the threshold as a full bin. The other rounds lengths down to multiples of 1/k of the capacity.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    k = np.arange(1, ROUNDINGS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (k + 1), capacity)
    weights = np.vstack(
        (sizes, np.where(remainder == 0, k * sizes, capacity * quotient))
    )
    scaled_capacity = capacity * np.vstack(([1], k))

    cum_weights = np.pad(np.cumsum(weights * counts, axis=1), ((0, 0), (1, 0)))
    cum_counts = np.pad(np.cumsum(counts), (1, 0))
    thresholds = np.arange(capacity // 2 + 1)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    medium_weight = cum_weights[:, large_start] - cum_weights[:, small_end]
    return int(
        (
            len(lengths) - cum_counts[large_start] - -medium_weight // scaled_capacity
        ).max()
    )


def _with_optimality_gap(
    pieces: pa.Table, capacity: int, **placement: np.ndarray
) -> pa.Table:
    """Return the piece placements with ``gap``: the partition's bin count minus its lower bound."""
    lengths = pieces["length"].to_numpy()
    gap = np.zeros(len(pieces), np.int64)
    for partition in np.unique(placement["partition"]):
        mask = placement["partition"] == partition
        gap[mask] = np.sum(placement["offset"][mask] == 0) - bin_count_lower_bound(
            lengths[mask], capacity
        )
    piece_columns = {name: pieces[name] for name in ("doc_id", "piece", "length")}
    return pa.table({**piece_columns, **placement, "gap": gap})


def _sort_pieces(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = _sort_pieces(pieces)
    bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    partition = pieces["partition"].to_numpy()
    return _with_optimality_gap(
        pieces, capacity, partition=partition, bin=bins, offset=offsets
    )


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack the underfilled bins of two partitions, if both have a gap and it saves bins."""
    pieces = _sort_pieces(pieces)
    lengths, partition, bins, offsets, gap = (
        pieces[name].to_numpy().copy()
        for name in ("length", "partition", "bin", "offset", "gap")
    )
    partitions_with_gap = np.unique(partition[gap > 0])
    _, sequence_idx = np.unique(partition << 32 | bins, return_inverse=True)
    repack_mask = (gap > 0) & (
        np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    )
    if len(partitions_with_gap) == 2:
        new_bins, new_offsets = best_fit_decreasing(lengths[repack_mask], capacity)
        if np.sum(new_offsets == 0) < np.sum(offsets[repack_mask] == 0):
            partition[repack_mask] = partitions_with_gap[new_bins % 2]
            bins[repack_mask], offsets[repack_mask] = (
                bins.max() + 1 + new_bins,
                new_offsets,
            )
    return _with_optimality_gap(
        pieces, capacity, partition=partition, bin=bins, offset=offsets
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    exchanges: int = 3,
    pieces_per_partition: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity`` tokens without splitting any piece.

    ``pieces`` is the output of :func:`mapstead.llm.tokens.token_pieces`, or any DataFrame with one
    row per (``doc_id``, ``piece``) and a ``length`` from 1 to ``capacity``. Any other length raises
    ``ValueError``.

    Returns the input columns, adding or replacing ``sequence_id``, ``offset`` (the piece's start
    in its sequence, with no padding between pieces) and ``gap`` (the most sequences its partition
    could save, or 0 if proven optimal). Pieces of equal length are placed in id order. Empty input
    produces empty output.
    """
    is_valid_length = F.col("length").between(1, capacity)
    pieces, metrics = materialize_with_metrics(
        pieces, rows=F.count("*"), fitting=F.count_if(is_valid_length)
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    num_partitions = max(1, math.ceil(metrics["rows"] / pieces_per_partition))
    partition = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_partitions))
    packed_df = (
        pieces.select("doc_id", "piece", "length", partition.alias("partition"))
        .groupBy("partition")
        .applyInArrow(lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA)
    )
    for bit in range(min(exchanges, (num_partitions - 1).bit_length())):
        packed_df, metrics = materialize_with_metrics(packed_df, gap=F.max("gap"))
        if not metrics["gap"]:
            break
        packed_df = (
            packed_df.withColumn("pair", F.col("partition").bitwiseOR(1 << bit))
            .groupBy("pair")
            .applyInArrow(
                lambda table: _repack_partition_pair(table, capacity), _PLACEMENT_SCHEMA
            )
        )
    placements_df = packed_df.selectExpr(
        "doc_id",
        "piece",
        "shiftleft(partition, 32) + bin AS sequence_id",
        "offset",
        "gap",
    )
    return pieces.drop("sequence_id", "offset", "gap").join(
        placements_df, ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids`` and per-piece ``offsets`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )
