"""Word shingling, MinHash signatures, and BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from tabulith.llm.arrays import distinct, run_offsets, mix64
from tabulith.llm.texts import TokenizedTexts

# Number of signature values compared in each pruning step.
STEP = 32

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 2048


def hash_shingles(tokens: TokenizedTexts, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    padded = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], shingle_size), 0)
    shingles = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    starts = tokens.bounds[:-1] + shingle_size * np.arange(len(tokens.counts))
    for start, count in zip(starts.tolist(), tokens.counts.tolist()):
        yield distinct(
            shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
        )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    counts = np.diff(run_offsets(elements[order]))
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(counts) - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


@dataclass(frozen=True)
class MinHashFilter:
    """Uses MinHash signatures to select pairs that may have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` bounds the probability that such a pair shares no LSH band. It is also the pruning
    cutoff: a pair is dropped once its posterior probability of reaching the threshold falls below it.
    """

    threshold: float = 0.8
    tolerance: float = 1e-5
    n_values: int = 160

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_values % STEP or not self.band_size:
            raise ValueError(
                f"Give a threshold in (0, 1] and a multiple of {STEP} values that can meet the tolerance."
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size that keeps the false negative rate at the threshold within ``tolerance``."""
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.n_values // size)
            for size in range(1, self.n_values + 1)
        }
        return max(
            (size for size, rate in miss_rates.items() if rate <= self.tolerance),
            default=0,
        )

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability of reaching the threshold given 0, 1, ... matches among ``n_compared`` values.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative number of matching values a pair needs after each step to avoid pruning."""
        steps = range(STEP, self.n_values + 1, STEP)
        return [
            int(np.searchsorted(self.posteriors(n_compared), self.tolerance))
            for n_compared in steps
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.n_values + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set: the low 16 bits of its minimum under each permutation."""
        hashes = shingles.astype(np.uint32)
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        return np.minimum.reduce(
            [(self._multipliers * batch).min(axis=1) for batch in batches]
        ).astype("<u2")

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row index pairs that pass every pruning step."""
        chunks = signatures.reshape(-1, STEP)
        chunks_per_row = self.n_values // STEP
        n_matches = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.least_agreements):
            equal = chunks.take(left * chunks_per_row + step, axis=0) == chunks.take(
                right * chunks_per_row + step, axis=0
            )
            n_matches += np.bitwise_count(np.packbits(equal).view(np.uint32))
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right
