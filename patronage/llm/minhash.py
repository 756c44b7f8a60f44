"""MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity, computed within a single task.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pandas as pd

from patronage.llm.arrays import sizes_to_group_ids, reduce_groups, run_offsets, mix64

NUM_HASHES = 128
# Signature values are 16 bits wide, so a band of four fits in one 64-bit integer.
NUM_BANDS = NUM_HASHES // 4

_HASHES_PER_STEP = 16
_MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_BIT_COLUMNS_PER_BATCH = 2048


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of MinHash values per text."""
    hashes = shingles.astype(np.uint32)
    return np.column_stack(
        [
            reduce_groups(np.minimum, hashes * multiplier, offsets)
            for multiplier in _MULTIPLIERS
        ]
    ).astype(np.uint16)


def posterior_above(threshold: float, matches: int, num_compared: int) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, assuming a uniform prior.

    The posterior is Beta(matches + 1, num_compared - matches + 1), whose upper tail equals a binomial lower tail.
    """
    trials = num_compared + 1
    return sum(
        comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class BayesianPruner:
    """Compares signatures incrementally and prunes a pair as soon as it is unlikely to reach the threshold."""

    threshold: float
    tolerance: float

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the tolerance in [0, 1)"
            )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Minimum matches needed to keep a pair, by number of hashes compared. A full match is never pruned."""
        return {
            num_compared: sum(
                posterior_above(self.threshold, matches, num_compared) < self.tolerance
                for matches in range(num_compared)
            )
            for num_compared in range(
                _HASHES_PER_STEP, NUM_HASHES + 1, _HASHES_PER_STEP
            )
        }

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the columns of ``pairs``, a (2, n) array of signature row indices, that pass every pruning step."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for num_compared, min_matches in self.fewest_matches.items():
            hashes = signatures[:, num_compared - _HASHES_PER_STEP : num_compared]
            matches += (hashes[pairs[0]] == hashes[pairs[1]]).sum(axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs


class ShingleSets:
    """Shingle sets for a batch of texts, stored as a sparse bit matrix over the shingles found in more than one text."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        entries = np.sort(pd.factorize(shingles)[0] << 32 | sizes_to_group_ids(counts))
        entries = entries[run_offsets(entries)[:-1]]
        text_ids = entries.astype(np.int32)
        doc_freqs = np.diff(run_offsets(entries >> 32))
        self.sizes = np.bincount(text_ids, minlength=len(counts))
        self._rows = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
        self._columns = sizes_to_group_ids(doc_freqs[doc_freqs > 1])

    def jaccard(self, pairs: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity for each column of ``pairs``, a (2, n) array of text indices."""
        intersection_sizes = np.zeros(pairs.shape[1], np.int64)
        offsets = run_offsets(self._columns // _BIT_COLUMNS_PER_BATCH)
        for start, end in zip(offsets, offsets[1:]):
            columns = self._columns[start:end] % _BIT_COLUMNS_PER_BATCH
            membership = np.zeros((len(self.sizes), (columns[-1] // 64 + 1) * 64), bool)
            membership[self._rows[start:end], columns] = True
            bitsets = np.packbits(membership, axis=1).view(np.uint64)
            intersection_sizes += np.bitwise_count(
                bitsets[pairs[0]] & bitsets[pairs[1]]
            ).sum(axis=1, dtype=np.int64)
        return intersection_sizes / (self.sizes[pairs].sum(axis=0) - intersection_sizes)
