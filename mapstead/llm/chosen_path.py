"""Generate set similarity join candidates with chosen-path trees (Christiani, Pagh, Sivertsen, 2018).

Each set is represented by a sketch of MinHash tokens. All sets start at the root of each tree. A
node hashes its path to select sketch positions, then routes each member to the child keyed by its
tokens at those positions. The branching factor is just high enough that two sets at the similarity
threshold are expected to share one path. Small nodes compare all pairs of members. A large cluster
of near-duplicates would never split into small nodes, so large nodes also compare every member
with a pivot and remove those close to it from the tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mapstead.functions.graphs import local_components
from mapstead.functions.ragged import CHUNK_ELEMENTS, expand_ranges, chunk_slices
from mapstead.llm.spans import explode_lists
from mapstead.llm.text import Texts, mix64
from mapstead.operators.skew import Lookup
from mapstead.workspace import materialize, materialize_with_metrics

SKETCH_TOKENS = 128

# Tokens sampled between shuffles. Four 16-bit tokens separate unrelated sets at any corpus size.
TOKENS_PER_STEP = 4

# The recall target assumes pairs take this many steps to reach a leaf; most need only one.
PLANNED_STEPS = 3

# An edge between sets a and b or, if node and sketch are non-null, a set a still active at that node.
_CANDIDATE_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "node": pa.int64(), "sketch": pa.binary()}
)

_PERMUTATIONS = mix64(np.arange(SKETCH_TOKENS)).astype(np.uint32) | 1


def minhash_sketches(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a MinHash sketch for each non-empty set of hashes, given the sets' start offsets."""
    hashes = hashes.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS
    ]
    return mix64(np.column_stack(min_hashes)).astype(np.uint16)


def _decode_sketches(column: pa.Array) -> np.ndarray:
    return Texts.of(column).data.view(np.uint16).reshape(-1, SKETCH_TOKENS)


@dataclass(frozen=True)
class ChosenPathForest:
    """Chosen-path trees that find a pair with similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    leaf_size: int = 64

    @cached_property
    def branches(self) -> int:
        """Branching factor: the number of child nodes each member is routed to."""
        return math.ceil(self.threshold**-TOKENS_PER_STEP)

    @cached_property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        survival = 1.0
        for _ in range(PLANNED_STEPS):
            survival = (
                1 - (1 - survival * self.threshold**TOKENS_PER_STEP) ** self.branches
            )
        return (
            1
            if survival == 1
            else math.ceil(math.log((1 - self.recall) / 2, 1 - survival))
        )

    @cached_property
    def reach(self) -> int:
        """High-probability upper bound on the sketch Hamming distance of a pair at the threshold."""
        mismatch_prob, tail_prob = 1 - self.threshold, 0.0
        for distance in range(SKETCH_TOKENS, 0, -1):
            combinations = math.comb(SKETCH_TOKENS, distance)
            tail_prob += (
                combinations
                * mismatch_prob**distance
                * self.threshold ** (SKETCH_TOKENS - distance)
            )
            if tail_prob > (1 - self.recall) / 2:
                return distance
        return 0

    def branch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each member from its current ``nodes`` to child nodes by hashing its ``tokens``."""
        for members in batches:
            tokens = _decode_sketches(members["tokens"])
            row_idx, node_ids = explode_lists(members["nodes"])
            row_idx = np.repeat(row_idx, self.branches)
            branch_idx = np.arange(self.branches, dtype=np.uint64)
            path_hash = mix64(mix64(node_ids.to_numpy())[:, None] + branch_idx).ravel()
            for _ in range(TOKENS_PER_STEP):
                path_hash = mix64(
                    path_hash + tokens[row_idx, path_hash % SKETCH_TOKENS]
                )
            children = members.drop_columns(["nodes", "tokens"]).take(row_idx)
            yield children.add_column(0, "node", pa.array(path_hash.view(np.int64)))

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare ``members`` of leaves and large-node partitions; see ``_CANDIDATE_SCHEMA``."""
        for nodes in batches:
            is_leaf = nodes["pivot"].is_null()
            for star_edges in local_components(
                self._compare_all(nodes.filter(is_leaf)), CHUNK_ELEMENTS
            ):
                yield _candidate_batch(*star_edges.columns)
            yield from self._compare_with_pivot(nodes.filter(pc.invert(is_leaf)))

    def _compare_all(self, leaves: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        leaf_idx, members = explode_lists(leaves["members"])
        ids, sketches = members.flatten()
        tokens = _decode_sketches(sketches)
        next_idx = np.arange(1, len(leaf_idx) + 1)
        pair_counts = np.searchsorted(leaf_idx, leaf_idx, "right") - next_idx
        for chunk in chunk_slices(pair_counts * SKETCH_TOKENS):
            left, right = expand_ranges(next_idx[chunk], pair_counts[chunk])
            left += chunk.start
            is_close = (tokens[left] != tokens[right]).sum(axis=1) <= self.reach
            yield pa.record_batch(
                {"a": ids.take(left[is_close]), "b": ids.take(right[is_close])}
            )

    def _compare_with_pivot(
        self, partitions: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Prune members within a radius of the pivot and pass the rest to the next iteration.

        By the triangle inequality, every match of a pruned member is within ``radius + reach`` of
        the pivot. All members in that range are linked to the pivot, so no pair is missed.
        """
        partition_idx, members = explode_lists(partitions["members"])
        ids, sketches = members.flatten()
        tokens = _decode_sketches(sketches)
        pivots = partitions["pivot"].take(partition_idx)
        distance = (
            tokens != tokens[ids.to_numpy() == pivots.to_numpy()][partition_idx]
        ).sum(axis=1)
        radius = ((1 - self.threshold) * SKETCH_TOKENS + self.reach) / 2
        yield _candidate_batch(ids, pivots).filter(distance <= radius + self.reach)
        yield _candidate_batch(
            ids, ids, partitions["node"].take(partition_idx), sketches
        ).filter(distance > radius)


def _candidate_batch(*columns: pa.Array) -> pa.RecordBatch:
    nulls = (
        pa.nulls(len(columns[0]), dtype)
        for dtype in _CANDIDATE_SCHEMA.types[len(columns) :]
    )
    return pa.record_batch([*columns, *nulls], _CANDIDATE_SCHEMA)


def _group_node_members(
    children: DataFrame, sketches: DataFrame, leaf_size: int
) -> DataFrame:
    """Collect the ``members`` of each node, skipping singletons.

    Large nodes are split into partitions, with the pivot replicated to each one.
    """
    pivot = F.min_by("doc_id", F.xxhash64("doc_id", "node"))
    nodes = (
        children.groupBy("node")
        .agg(F.count("*").alias("size"), pivot.alias("pivot"))
        .where("size > 1")
        .selectExpr(
            "node",
            f"ceil(size / {leaf_size}) AS parts",
            f"IF(size > {leaf_size}, pivot, NULL) AS pivot",
        )
    )
    members = Lookup(nodes).join(children, ["node"])
    if "sketch" not in members.columns:
        members = members.join(sketches, "doc_id")
    partitions_sql = "IF(doc_id = pivot, sequence(0, parts - 1), array(pmod(xxhash64(doc_id), parts)))"
    return (
        members.withColumn("part", F.explode(F.expr(partitions_sql)))
        .groupBy("node", "part", "pivot")
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    )


def candidate_links(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges (``a``, ``b``) connecting similar sets in materialized (``doc_id``, ``sketch``) rows.

    The result may include false positives. The edge count is linear in the number of sets
    regardless of similarity, because each node emits only a spanning forest of its pairs. Nearly
    all sets end up in singleton nodes after the first step, so that step shuffles only ids.
    """
    edges = []
    roots = F.lit(list(range(forest.trees))).alias("nodes")
    members = sketches.select(roots, F.col("sketch").alias("tokens"), "doc_id")
    while True:
        passthrough_ddl = members.drop("nodes", "tokens").schema.toDDL()
        children = materialize(
            members.mapInArrow(forest.branch, f"node long, {passthrough_ddl}")
        )
        candidates = _group_node_members(children, sketches, forest.leaf_size)
        candidates = candidates.mapInArrow(
            forest.compare, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        candidates, metrics = materialize_with_metrics(
            candidates, going_on=F.count("node")
        )
        edges.append(candidates.select("a", "b"))
        if not metrics["going_on"]:
            return reduce(DataFrame.union, edges)
        active = candidates.where("node IS NOT NULL")
        members = active.selectExpr(
            "array(node) nodes", "sketch tokens", "a doc_id", "sketch"
        )
