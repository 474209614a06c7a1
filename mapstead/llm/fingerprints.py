"""Compact fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
hash per bin. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty
bin in its own pseudo-random probe sequence. Only a few low bits of each bin are stored (b-bit
MinHash; Li and König, 2010), and estimates are corrected for random collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mapstead.functions.batch import BINARY, DOUBLE, arrow_batch_udf
from mapstead.llm.text import Texts, matrix_column, mix64, hash_shingles, slice_by_bytes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares per-row MinHash fingerprints of ``bins * bits`` bits.

    Shingles are sequences of ``shingle_words`` words with A-Z lowercased; a shorter text is a
    single shingle. Identical texts have identical fingerprints, and all texts that are null or
    contain no words share one fingerprint. No other columns are read and rows are not deduplicated.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError(
                "Bins have 1, 2, 4 or 8 bits, and together they must fill whole bytes."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text."""

        @arrow_batch_udf(BINARY)
        def fingerprint(texts: pa.Array) -> pa.Array:
            slices = slice_by_bytes(texts, row_bytes=4 * self.bins)
            return pa.concat_arrays(
                [self._pack(self._minima(texts[chunk])) for chunk in slices]
            )

        return fingerprint(text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity in [0, 1]; null if either input is null or the wrong size."""

        @arrow_batch_udf(DOUBLE)
        def similarity(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
            size = self.bins * self.bits // 8
            sides = Texts.of(left_values), Texts.of(right_values)
            valid = (np.diff(sides[0].bounds) == size) & (
                np.diff(sides[1].bounds) == size
            )
            a, b = (
                side.data[side.bounds[:-1][valid, None] + np.arange(size)]
                for side in sides
            )
            masks = ((1 << self.bits) - 1 << shift for shift in range(0, 8, self.bits))
            match_rate = np.zeros(len(valid))
            match_rate[valid] = (
                sum(((a ^ b) & mask == 0).sum(axis=1) for mask in masks) / self.bins
            )
            collision_prob = 0.5**self.bits
            return pa.array(
                np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob),
                mask=~valid,
            )

        return similarity(left, right)

    def _minima(self, texts: pa.Array) -> np.ndarray:
        """Compute the minimum hash per bin for each text, filling empty bins by densification."""
        row_idx, hashes = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        bin_idx = ((hashes >> 32) * self.bins >> 32).view(np.int64)
        np.minimum.at(min_hashes.ravel(), row_idx * self.bins + bin_idx, hashes)
        filled = min_hashes != _EMPTY_BIN

        # Double the probes per iteration, so even single-shingle texts finish in a few iterations.
        row_idx, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        num_probed = 0
        while row_idx.size:
            attempts = np.arange(num_probed, 2 * num_probed + 1)
            probes = mix64(np.arange(self.bins)[:, None] << 32 | attempts) % self.bins
            candidate_bins = probes.astype(np.int32)[empty_bins]
            hits = filled[row_idx[:, None], candidate_bins]
            done = hits.any(axis=1)
            source_bins = candidate_bins[done, hits[done].argmax(axis=1)]
            min_hashes[row_idx[done], empty_bins[done]] = min_hashes[
                row_idx[done], source_bins
            ]
            row_idx = row_idx[~done]
            empty_bins = empty_bins[~done]
            num_probed = 2 * num_probed + 1
        return min_hashes

    def _pack(self, min_hashes: np.ndarray) -> pa.Array:
        # Rehash with the bin index so that bins filled from the same source collide independently.
        rehashed = mix64(min_hashes + np.arange(self.bins, dtype=np.uint64))
        low_bits = rehashed.astype(np.uint8) & (1 << self.bits) - 1
        bins_per_byte = 8 // self.bits
        return matrix_column(
            sum(
                low_bits[:, i::bins_per_byte] << i * self.bits
                for i in range(bins_per_byte)
            )
        )
