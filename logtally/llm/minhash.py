"""Shingling, MinHash signatures, and candidate pruning with a sequential Bayesian test.

The test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from logtally.llm import ragged
from logtally.llm.words import hash_windows, split_lowered_words

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

# Signatures store 16 bits of each minimum hash. Collisions only add extra candidates.
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed by banding with probability 2e-6
    and pruned with probability about 1e-6. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    # Number of signature hashes compared per batch.
    batch_hashes: int = 32
    # False-negative budget, split evenly across batches. A pair is pruned when its posterior
    # probability of reaching the threshold falls below the per-batch budget.
    miss_probability: float = 1e-6

    def reaches_threshold(self, intersection, union):
        """Check the Jaccard threshold with exact integer math. Accepts arrays or Spark columns."""
        return 100 * intersection >= self.threshold_percent * union

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = split_lowered_words(texts)
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        shingles = hash_windows(words, self.shingle_words, counts)
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[ragged.run_offsets(shingles)] = is_first[offsets] = True
        return shingles[is_first[:-1]], ragged.lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the :data:`SKETCH_SCHEMA` columns. Identical sets share a 128-bit fingerprint."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        shingles_u32 = shingles.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        min_hashes = [
            np.minimum.reduceat(shingles_u32 * factor, starts)
            for factor in self._factors
        ]
        signatures = np.zeros((len(sizes), len(min_hashes)), SIGNATURE_TYPE)
        signatures[sizes > 0] = np.stack(min_hashes, axis=1)
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare ``candidates`` with ``row`` batch by batch and return those not pruned."""
        matches = np.zeros(len(candidates), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = slice(i * self.batch_hashes, (i + 1) * self.batch_hashes)
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid pruning."""
        n_batches = -(-self.bands * self.band_hashes // self.batch_hashes)
        hash_counts = [self.batch_hashes * i for i in range(1, n_batches + 1)]
        posteriors = (
            posterior_tail_probabilities(self.threshold_percent / 100, n)
            for n in hash_counts
        )
        return [
            int(np.searchsorted(p[:-1], self.miss_probability / n_batches))
            for p in posteriors
        ]

    @cached_property
    def _factors(self) -> np.ndarray:
        n_hashes = len(self.least_matches) * self.batch_hashes
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_hashes)],
            np.uint32,
        )


def posterior_tail_probabilities(threshold: float, n_hashes: int) -> np.ndarray:
    """Return P(similarity >= threshold) for each match count from 0 to ``n_hashes``.

    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its upper
    tail equals the probability of at most m successes under Binomial(n + 1, threshold).
    """
    trials = n_hashes + 1
    return np.cumsum(
        [
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(trials)
        ]
    )
