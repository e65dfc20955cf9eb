"""Shingling, b-bit MinHash signatures and near-duplicate detection within a tile of documents.

The signatures follow Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from kassebog.errors import SettingsError
from kassebog.llm.batches import flatten_lists, build_list_array, map_slices, offsets_of
from kassebog.llm.words import hash_ngrams, hash_words

EDGE_SCHEMA = "one bigint, other bigint"

# Skip exact verification if the estimate is over this many standard errors below the threshold.
_STANDARD_ERRORS = 6
_SHINGLE_BATCH_SIZE = 2048
_WORD_BITS = 64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if their ASCII-lowercased shingle sets have a Jaccard similarity of at least
    ``percent``. With the defaults, banding and the estimate filter have a combined false negative
    rate of one in ten million at exactly 80 percent, and far lower above it. A lower threshold
    needs more or narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_width: int = 4
    bits: int = 4
    seed: int = 42

    def __post_init__(self):
        if (
            min(
                self.shingle_words, self.bands, self.band_width, self.bits, self.percent
            )
            < 1
        ):
            raise SettingsError(
                "the sizes and the threshold of MinHash must be positive"
            )
        if self.n_minima % _WORD_BITS:
            raise SettingsError(
                f"bands times band_width must be a multiple of {_WORD_BITS}"
            )

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_width

    def sketches(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with the size and digest of its shingle set and its LSH band keys."""

        def compute_sketches(batch: pa.Array) -> list:
            shingle_sets = self.shingle_sets(batch)
            min_hashes = self.minima(shingle_sets).ravel().astype(np.uint64)
            band_keys = hash_ngrams(min_hashes, self.band_width)[
                :: self.band_width
            ].astype(np.int64)
            return [
                pa.array(map(len, shingle_sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                build_list_array(
                    np.arange(len(shingle_sets) + 1) * self.bands, band_keys
                ),
            ]

        output_ddl = "n_shingles bigint, digest binary, bands array<bigint>"
        return map_slices(df, ["text"], compute_sketches, output_ddl)

    def profiles(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its bit-packed signature and full shingle set."""

        def compute_profiles(batch: pa.Array) -> list:
            shingle_sets = self.shingle_sets(batch)
            return [
                pa.array(map(bytes, self.pack(self.minima(shingle_sets))), pa.binary()),
                build_list_array(
                    offsets_of(list(map(len, shingle_sets))),
                    np.concatenate(shingle_sets),
                ),
            ]

        return map_slices(
            df, ["text"], compute_profiles, "signature binary, shingles array<bigint>"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        shingle_sets = []
        for word_hashes in hash_words(pc.ascii_lower(texts)):
            ngram_hashes = hash_ngrams(
                word_hashes, min(self.shingle_words, len(word_hashes))
            )
            sorted_hashes = np.sort(ngram_hashes.view(np.int64))
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return shingle_sets

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values under ``n_minima`` permutations of 32-bit hashes."""
        multipliers = (
            np.random.PCG64(self.seed).random_raw((self.n_minima, 1)).astype(np.uint32)
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.n_minima), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return min_hashes

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into 64-bit words, one plane per bit."""
        bit_planes = (
            min_hashes[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None] & 1
        )
        return np.packbits(bit_planes.astype(np.uint8), axis=-1).view(np.uint64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the MinHash match rate, corrected for collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ candidates, axis=-2)
        ).sum(axis=-1)
        collision_prob = 0.5**self.bits
        return (1 - n_mismatches / self.n_minima - collision_prob) / (
            1 - collision_prob
        )

    @property
    def least_estimate(self) -> float:
        """The lower confidence bound on the similarity estimate for a pair at the threshold."""
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return threshold - _STANDARD_ERRORS * standard_error

    def link(self, tile: pa.Table) -> pa.Table:
        """Return enough verified edges to merge all components that share a near-duplicate pair.

        A tile holds either one ``block`` of profiles, compared with itself, or two, compared with
        each other. Already connected pairs are skipped, so duplicates cost one comparison each.
        """
        tile = tile.sort_by("block")
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy().copy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint64)
        signatures = signatures.reshape(len(tile), self.bits, -1)
        offsets, shingles = flatten_lists(tile["shingles"])
        shingle_sets = np.split(shingles, offsets[1:-1])
        last_block_start = np.searchsorted(blocks, blocks[-1])
        min_estimate = self.least_estimate
        edges = []
        for row in range(last_block_start or len(tile) - 1):
            start = max(row + 1, last_block_start)
            candidates = start + np.flatnonzero(components[start:] != components[row])
            candidates = candidates[
                self.estimate(signatures[row], signatures[candidates]) >= min_estimate
            ]
            if len(candidates):
                matches = candidates[
                    self._confirm(
                        shingle_sets[row], [shingle_sets[i] for i in candidates]
                    )
                ]
                for component in set(components[matches]):
                    edges.append((components[row], component))
                    components[components == component] = components[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    def _confirm(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        candidate_sizes = np.array(list(map(len, candidate_sets)))
        candidate_shingles = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, offsets_of(candidate_sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + candidate_sizes - intersection_sizes
        )
