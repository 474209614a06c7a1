"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. Chosen-path trees over the remaining
MinHash sketches then produce candidate groups. Only candidates are shuffled with their text, to be
verified on their full shingle sets. A group too large for one task is compared in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions.ragged import changes, offsets, expand_ranges
from mapstead.llm.chosen_path import (
    SKETCH_TOKENS,
    ChosenPathForest,
    candidate_links,
    minhash_sketches,
)
from mapstead.llm.corpus import deduplicate_documents
from mapstead.llm.findings import Findings
from mapstead.llm.text import chunks, matrix_column, hash_shingles
from mapstead.operators.components import connected_components
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.workspace import materialize

BLOCK_SHINGLES = 1 << 19

# Fixed overhead added to each document's shingle count, to bound the documents per block.
DOCUMENT_WEIGHT = 128


def _shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    row_indices, hashes = hash_shingles(texts, width)
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = changes(row_indices, hashes)
    return hashes[is_first], offsets(is_first)[bounds]


def _sketch_documents(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and MinHash sketch of each document's shingle set."""
    for documents in chunks(batches):
        shingles, bounds = _shingle_sets(documents["text"], width)
        sizes = np.diff(bounds)
        sketches = np.zeros((len(sizes), SKETCH_TOKENS), np.uint16)
        sketches[sizes > 0] = minhash_sketches(shingles, bounds[:-1][sizes > 0])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if start < end else None
            for start, end in pairwise(bounds.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "sketch": matrix_column(sketches),
            }
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches):
        shingles, bounds = _shingle_sets(documents["text"], width)
        row_indices = np.repeat(np.arange(len(documents)), np.diff(bounds))
        exploded = documents.drop_columns("text").take(row_indices)
        yield exploded.append_column("shingle", pa.array(shingles.view(np.int64)))


def _diff_from_majority(
    elements: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set as (set ids, element ids).

    The result is ordered by set. Two sets differ exactly where their diffs do, and near duplicates
    have very small diffs.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, element_ids, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(sizes)
    majority_ids = np.flatnonzero(is_majority)
    in_majority = is_majority[element_ids]
    is_missing = np.ones((len(sizes), len(majority_ids)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority_ids, element_ids[in_majority])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.concatenate((set_ids[~in_majority], missing_rows))
    order = np.argsort(set_ids, kind="stable")
    return (
        set_ids[order],
        np.concatenate((element_ids[~in_majority], majority_ids[missing_cols]))[order],
    )


def cluster_similar_sets(
    elements: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.diff(bounds)
    set_ids, element_ids = _diff_from_majority(elements, sizes)
    postings = set_ids[np.argsort(element_ids)]
    posting_bounds = offsets(np.bincount(element_ids))
    diff_sizes = np.bincount(set_ids, minlength=len(sizes))
    labels = np.arange(len(sizes))
    for set_id, (start, end) in enumerate(pairwise(offsets(diff_sizes).tolist())):
        if not labels.any():
            break
        starts = posting_bounds[element_ids[start:end]]
        _, posting_indices = expand_ranges(
            starts, posting_bounds[element_ids[start:end] + 1] - starts
        )
        diff_overlap = np.bincount(postings[posting_indices], minlength=len(sizes))
        distance = diff_sizes[set_id] + diff_sizes - 2 * diff_overlap
        overlap = (sizes[set_id] + sizes - distance) // 2
        is_similar = (
            overlap * threshold.denominator
            >= (overlap + distance) * threshold.numerator
        )
        if (matched_labels := labels[is_similar]).max() > (
            min_label := matched_labels.min()
        ):
            labels[np.isin(labels, matched_labels)] = min_label
    return labels


def _component_lookup(links_df: DataFrame, output_col: str) -> Lookup:
    return Lookup(connected_components(links_df).toDF("doc_id", output_col))


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_buckets_col))


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates by exact Jaccard similarity on their full shingle sets."""

    threshold: Fraction
    width: int
    block_shingles: int

    def components(self, candidates_df: DataFrame, documents: DataFrame) -> Lookup:
        """Return the exact ``component`` of each linked candidate.

        ``candidates_df`` has columns ``doc_id``, ``group`` and ``weight``. Each task compares two
        adjacent blocks of a group, which fully covers almost every group. In larger clusters of
        near duplicates, this pass still connects most members. Only groups with outliers (members
        left outside the largest component) need a second pass.
        """
        block_counts = candidates_df.groupBy("group").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        block_counts = Lookup(block_counts, most=F.expr("nvl(max(blocks), 0)"))
        members = Findings(block_counts.join(candidates_df, ["group"]))
        texts_df = members.join(documents).withColumn("block", _hash_bucket("blocks"))
        block_pair_expr = "explode(sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0))))"
        links_df = self._compare(
            texts_df.withColumn("link", F.expr(block_pair_expr)), "group", "link"
        )
        initial_components = _component_lookup(links_df, "component")
        if block_counts.metrics["most"] <= 2:
            return initial_components

        def with_component(df: DataFrame) -> DataFrame:
            df = initial_components.join(df, ["doc_id"], "left")
            return df.withColumn("component", F.coalesce("component", "doc_id"))

        split_groups = Lookup(
            self._with_strays(with_component(members.rows.where("blocks > 2")))
        )
        if split_groups.is_empty:
            return initial_components
        links_df = self._missed_links(
            materialize(with_component(split_groups.join(texts_df, ["group"])))
        )
        return _component_lookup(links_df.union(initial_components.rows), "component")

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)

    def _with_strays(self, members_df: DataFrame) -> DataFrame:
        """Return the groups that have members outside their largest (``main``) component."""
        main_component = F.max(F.struct("weight", "component"))["component"].alias(
            "main"
        )
        components_df = members_df.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        groups_df = components_df.groupBy("group").agg(
            main_component, F.count("*").alias("components")
        )
        return groups_df.where("components > 1").drop("components")

    def _linkable(self, texts_df: DataFrame) -> DataFrame:
        """Return the members that could reach the threshold, with ``stray`` and ``typical`` flags.

        ``stray`` marks members outside the main component. A shingle unique to one member lowers
        its similarity to every other member, so the threshold limits how many a linked pair can
        have. At least one of the two uses at most half of that limit and is marked ``typical``.
        """
        unique_counts_df = (
            texts_df.select("group", "doc_id", "text")
            .mapInArrow(
                partial(_list_shingles, width=self.width),
                "group long, doc_id long, shingle long",
            )
            .groupBy("group", "shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        members_df = texts_df.selectExpr(
            "doc_id", "group", "weight", "component != main AS stray"
        )
        penalty = F.col("own") * self.threshold.numerator
        shared_count = F.col("weight") - DOCUMENT_WEIGHT - F.col("own")
        max_penalty = shared_count * (
            self.threshold.denominator - self.threshold.numerator
        )
        return (
            members_df.join(unique_counts_df, "doc_id", "left")
            .fillna({"own": 0})
            .where(penalty <= max_penalty)
            .withColumn("typical", 2 * penalty <= max_penalty)
        )

    def _missed_links(self, texts_df: DataFrame) -> DataFrame:
        """Find the links missed by the adjacent-block pass.

        Every missed link has a ``stray`` endpoint and a ``typical`` endpoint, so only the smaller
        of those subsets is replicated to all blocks of a group. Near-duplicate clusters have few
        ``stray`` members, and groups that only share a template have few ``typical`` members.
        """

        def sum_weight_if(flag_col: str) -> Column:
            return F.sum(F.col(flag_col).cast("long") * F.col("weight"))

        linkable = Findings(self._linkable(texts_df))
        plans_df = linkable.rows.groupBy("group").agg(
            self._blocks(F.sum("weight")).alias("blocks"),
            self._blocks(
                F.least(sum_weight_if("stray"), sum_weight_if("typical"))
            ).alias("shifts"),
            (sum_weight_if("stray") <= sum_weight_if("typical")).alias("strays_visit"),
        )
        texts_df = linkable.join(texts_df.select("doc_id", "text"))
        texts_df = Lookup(plans_df.where("shifts > 0")).join(texts_df, ["group"])

        def bucket_and_replicate(
            df: DataFrame, bucket_col: str, replica_col: str
        ) -> DataFrame:
            replica_ids = F.expr(f"explode(sequence(0, {replica_col}s - 1))")
            return df.withColumn(bucket_col, _hash_bucket(f"{bucket_col}s")).withColumn(
                replica_col, replica_ids
            )

        base_df = bucket_and_replicate(texts_df, "block", "shift")
        probe_df = bucket_and_replicate(
            texts_df.where("IF(strays_visit, stray, typical)"), "shift", "block"
        )
        return self._compare(base_df.unionByName(probe_df), "group", "block", "shift")

    def _compare(self, texts_df: DataFrame, *group_cols: str) -> DataFrame:
        width, threshold = self.width, self.threshold

        def build_spanning_links(documents: pa.Table) -> pa.Table:
            root_indices = cluster_similar_sets(
                *_shingle_sets(documents["text"], width), threshold
            )
            return pa.table(
                {"a": documents["doc_id"], "b": documents["doc_id"].take(root_indices)}
            )

        grouped = texts_df.select(*group_cols, "doc_id", "text").groupBy(*group_cols)
        return grouped.applyInArrow(build_spanning_links, "a long, b long")


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents with Jaccard similarity >= ``threshold`` and label the connected components.

    Shingles are distinct runs of ``shingle_words`` words, with ASCII letters lowercased; a shorter
    text forms a single shingle. Every link is verified on the full sets of 64-bit shingle hashes.
    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. ``block_shingles`` controls task size and never affects the result.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``kept`` (whether the document has that id). Null texts and texts without words are never
    linked. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    are ignored. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    documents = deduplicate_documents(documents)
    verifier = _CandidateVerifier(
        Fraction(threshold).limit_denominator(), shingle_words, block_shingles
    )
    sketches_df = materialize(
        documents.mapInArrow(
            partial(_sketch_documents, width=shingle_words),
            "doc_id long, n_shingles long, digest binary, sketch binary",
        )
    )
    duplicate_digests_df = (
        sketches_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sketches_df = materialize(
        Lookup(duplicate_digests_df)
        .join(sketches_df, ["digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "sketch", "nvl(original, doc_id) AS original"
        )
    )
    canonical_df = sketches_df.where("doc_id = original AND n_shingles > 0")

    links_df = candidate_links(
        canonical_df.select("doc_id", "sketch"), ChosenPathForest(threshold, recall)
    )
    weights_df = canonical_df.select(
        "doc_id", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    components = verifier.components(
        _component_lookup(links_df, "group").join(weights_df, ["doc_id"]), documents
    )
    labelled_df = with_group_aggregates(
        components.rows, "component", F.min("doc_id").alias("least")
    )
    return (
        Lookup(labelled_df.selectExpr("doc_id AS original", "least"))
        .join(sketches_df.drop("sketch"), ["original"], "left")
        .selectExpr("doc_id", "n_shingles", "nvl(least, original) AS component_id")
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(documents: DataFrame, *carried: str, **options) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with their ``carried`` columns."""
    documents = deduplicate_documents(documents, *carried)
    duplicate_ids_df = (
        find_near_duplicates(documents, **options).where("NOT kept").select("doc_id")
    )
    return Findings(duplicate_ids_df).join(documents, "left_anti")
