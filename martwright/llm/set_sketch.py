"""SetSketch (Ertl, 2021): a compact, mergeable and locality-sensitive summary of a set.

Each register stores the minimum of an exponentially distributed hash over all elements, quantised to one of 65,536
levels spaced by the factor `BASE`. A higher level means a smaller hash, so the sketch of a union is the register-wise
maximum, and the probability that two sets match in a register is approximately their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import mix64

NUM_REGISTERS = 128
# Levels are spaced finely enough that unrelated sets collide in only about one register in 8,000.
BASE = 1.0005
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_SEEDS = mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS >> 32 | 1).astype(np.uint32)
_MASKS = _SEEDS.astype(np.uint32)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes delimited by `offsets`. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = (elements >> 32).astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((NUM_REGISTERS, len(non_empty)), np.uint32)
    for register, (multiplier, mask) in enumerate(zip(_MULTIPLIERS, _MASKS)):
        np.multiply(
            np.bitwise_xor(hashes, mask, out=permuted), multiplier, out=permuted
        )
        min_hashes[register] = np.minimum.reduceat(permuted, starts)

    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    sketches = np.zeros((len(offsets) - 1, NUM_REGISTERS), REGISTER_DTYPE)
    sketches[non_empty] = np.floor(1 - np.log(exponential) / np.log(BASE)).clip(
        0, np.iinfo(REGISTER_DTYPE).max
    )
    return sketches


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the sets."""
    return sketches.max(axis=0, initial=0)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches, given the cardinalities of their non-empty sets.

    Uses the counts of greater and smaller registers as well as equal ones, which helps when the sets differ in size.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = (left > right).sum(axis=1)
        self._less = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity, using the closed form for a base close to 1."""
        u, v = self._left_share, 1 - self._left_share
        left = u**2 * (NUM_REGISTERS - self._greater)
        right = v**2 * (NUM_REGISTERS - self._less)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._greater * self._less * (u * v) ** 2
        )
        return ((left + right - root) / (2 * NUM_REGISTERS * u * v)).clip(
            0, self._highest
        )

    def evidence_against(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio of the estimate to the most likely similarity at or above `threshold`.

        For a pair that does meet the threshold, the probability that this exceeds x is at most about exp(-x).
        """
        estimate = self.estimate()
        constrained_estimate = estimate.clip(threshold).clip(max=self._highest)
        return self._log_likelihood(estimate) - self._log_likelihood(
            constrained_estimate
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        relative_sizes = self._left_share, 1 - self._left_share
        p_greater, p_less = (
            _higher_level_probability(u - v * similarity)
            for u, v in (relative_sizes, relative_sizes[::-1])
        )
        num_equal = NUM_REGISTERS - self._greater - self._less
        outcomes = (
            (self._greater, p_greater),
            (self._less, p_less),
            (num_equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )


def _higher_level_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
