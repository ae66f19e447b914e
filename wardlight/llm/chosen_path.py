"""Random trees for a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature of 128 tokens. Every tree node samples ``1 / similarity`` of the 128
positions on average, and routes a set to one child per sampled token. Two sets exactly at the similarity threshold
therefore share one node per depth in expectation, while collisions between less similar sets decay exponentially.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from wardlight.llm.words import combine_hashes, mix64, concat_ranges

TOKENS = 128

# Number of low-order bits per token kept in a sketch. Each bit plane takes one 64-bit word per 64 tokens.
SKETCH_BITS = 4

_SHINGLE_BATCH_SIZE = 2048


def _binomial_pmf(prob: float) -> np.ndarray:
    """Return the probability that exactly n tokens match, for n from 0 to ``TOKENS``."""
    return np.array(
        [
            math.comb(TOKENS, n) * prob**n * (1 - prob) ** (TOKENS - n)
            for n in range(TOKENS + 1)
        ]
    )


class MinHasher:
    """Computes MinHash signatures. Two sets match on each token with probability equal to their Jaccard similarity."""

    def __init__(self, seed: int):
        self._masks, factors = np.random.default_rng(seed).integers(
            0, 1 << 32, (2, TOKENS, 1), np.uint32
        )
        self._factors = factors | 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each of 128 random permutations, XOR-folded to 16 bits."""
        min_hashes = np.full(TOKENS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                ^ self._masks
            )
            permuted *= self._factors
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes ^ (min_hashes >> 16)).astype("<u2")


def compute_sketches(tokens: np.ndarray) -> np.ndarray:
    """Compute the b-bit MinHash sketch of each row of ``tokens``."""
    bit_planes = [
        np.packbits((tokens >> bit & 1).astype(np.uint8), axis=1)
        for bit in range(SKETCH_BITS)
    ]
    return np.hstack(bit_planes).view(np.int64)


@dataclass(frozen=True)
class Forest:
    """Chosen-path trees of ``depth`` levels, enough to reach ``recall`` for pairs at the ``similarity`` threshold."""

    similarity: Fraction
    depth: int
    recall: float
    seed: int

    @cached_property
    def most_disagreements(self) -> int:
        """Maximum token mismatches allowed between two sketches. Uses a tenth of the false-negative budget."""
        match_cdf = np.cumsum(_binomial_pmf(float(self.similarity)))
        return TOKENS - int(
            np.searchsorted(match_cdf, (1 - self.recall) / 10, side="right")
        )

    @cached_property
    def trees(self) -> int:
        """Number of trees needed for ``recall``, from the branching process at each possible token match count."""
        match_rate = np.arange(TOKENS + 1) / TOKENS
        min_children, extra_child_prob = divmod(1 / float(self.similarity), 1)
        collision_prob = np.ones(TOKENS + 1)
        for _ in range(self.depth):
            miss_prob = 1 - match_rate * collision_prob
            collision_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        collision_prob[: TOKENS - self.most_disagreements] = 0
        match_pmf = _binomial_pmf(float(self.similarity))
        num_trees = 1
        while match_pmf @ (1 - collision_prob) ** num_trees > 1 - self.recall:
            num_trees += 1
        return num_trees

    def may_link(
        self,
        sizes: np.ndarray,
        sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of sets ``left[i]`` and ``right[i]`` passes the size and sketch filters."""
        min_size = np.minimum(sizes[left], sizes[right])
        max_size = np.maximum(sizes[left], sizes[right])
        diff_planes = (
            (sketches[left] ^ sketches[right])
            .view(np.uint64)
            .reshape(-1, SKETCH_BITS, TOKENS // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(
            axis=1
        )
        passes_size_filter = (
            min_size * self.similarity.denominator
            >= max_size * self.similarity.numerator
        )
        return passes_size_filter & (mismatches <= self.most_disagreements)

    def roots(self) -> np.ndarray:
        """Return the root node of each tree."""
        return np.random.SeedSequence(self.seed).generate_state(self.trees, np.uint64)

    def descend(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray, num_levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each set ``rows[i]`` down ``num_levels`` levels from ``nodes[i]`` and return the new rows and nodes.

        A node ID is a hash of its path and determines all of the node's random choices, so tasks need no coordination.
        """
        min_children, extra_child_prob = divmod(1 / self.similarity, 1)
        for _ in range(num_levels):
            fanout = min_children + (mix64(nodes) < int(extra_child_prob * 2**64))
            rows = np.repeat(rows, fanout)
            branches = combine_hashes(
                np.repeat(nodes, fanout), concat_ranges(0, fanout)
            )
            nodes = combine_hashes(
                branches, tokens[rows, (branches % TOKENS).view(np.int64)]
            )
        return rows, nodes
