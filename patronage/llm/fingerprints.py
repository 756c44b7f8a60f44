"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each text is treated as a bag of terms weighted by term frequency. Each fingerprint position samples one (term, level)
pair from the bag, such that two texts produce the same sample with probability equal to their generalised Jaccard
similarity, sum(min(weights)) / sum(max(weights)). See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching" (2010).
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import sizes_to_group_ids, mix64
from patronage.llm.tasks import with_text_columns
from patronage.llm.words import HASH_BASE, Words

NUM_SAMPLES = 128

# Draw samples in fixed-size batches to bound task memory regardless of the total sample count.
_SAMPLES_PER_BATCH = 32
_TABLE_BITS = 14


def fingerprint_documents(
    docs: DataFrame, num_samples: int = NUM_SAMPLES, term_words: int = 1, seed: int = 0
) -> DataFrame:
    """Add a ``fingerprint`` column of ``num_samples`` integers sampled from the full text's ``term_words``-word shingles.

    A fingerprint depends only on the text, so fingerprints are comparable across corpora and runs. Null texts and
    texts with no words get an all-zero fingerprint. No shuffle is required.
    """

    def fingerprint_batch(texts: list[str]):
        return [
            pa.FixedSizeListArray.from_arrays(
                compute_fingerprints(texts, num_samples, term_words, seed).ravel(),
                num_samples,
            )
        ]

    return with_text_columns(docs, fingerprint_batch, "fingerprint array<int>")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of positions at which two fingerprints match."""
    matches = F.zip_with(left, right, lambda x, y: (x == y).cast("int"))
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(left)


def compute_fingerprints(
    texts: Sequence[str],
    num_samples: int = NUM_SAMPLES,
    term_words: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return a matrix with one fingerprint row per text."""
    hashes, offsets = Words.of(texts).shingles(term_words)
    term_ids, vocabulary = pd.factorize(hashes)
    text_term_keys, counts = np.unique(
        sizes_to_group_ids(np.diff(offsets)) << 32 | term_ids, return_counts=True
    )
    text_offsets = np.searchsorted(text_term_keys >> 32, np.arange(len(texts) + 1))
    # Most (term, weight) pairs repeat across texts, so deduplicate them and compute each only once.
    pair_ids, unique_pairs = pd.factorize(counts << 32 | text_term_keys & 0xFFFFFFFF)
    terms = vocabulary[unique_pairs & 0xFFFFFFFF]
    log_weights = np.log(unique_pairs >> 32).astype(np.float32)
    non_empty_indices = np.flatnonzero(np.diff(text_offsets))
    bags = [pair_ids[text_offsets[i] : text_offsets[i + 1]] for i in non_empty_indices]

    num_groups = -(-num_samples // _SAMPLES_PER_BATCH)
    fingerprints = np.zeros((len(texts), num_groups, _SAMPLES_PER_BATCH), np.int32)
    for group in range(num_groups if bags else 0):
        keys, levels = _compute_keys_and_levels(
            terms, log_weights, _build_variate_tables(seed, group)
        )
        sampled_pair_ids = np.array(
            [bag[keys.take(bag, axis=0).argmin(axis=0)] for bag in bags]
        )
        sampled_levels = np.take_along_axis(levels, sampled_pair_ids, axis=0).astype(
            np.uint64
        )
        fingerprints[non_empty_indices, group] = mix64(
            terms[sampled_pair_ids] + HASH_BASE * sampled_levels
        ).astype(np.int32)
    return fingerprints.reshape(len(texts), -1)[:, :num_samples]


@cache
def _build_variate_tables(seed: int, group: int) -> tuple[np.ndarray, ...]:
    """Build four lookup tables of variates (Gamma(2, 1), uniform and two exponential) with one column per sample.

    Values are derived from a hash because a random generator's stream may change between NumPy versions.
    """
    cell_ids = np.arange(
        5 * _SAMPLES_PER_BATCH << _TABLE_BITS, dtype=np.uint64
    ).reshape(5, -1, _SAMPLES_PER_BATCH)
    salt = mix64(np.array([seed << 16 | group + 1], np.uint64))
    uniform = ((mix64(cell_ids * HASH_BASE + salt) >> np.uint64(41)) + 0.5) / (1 << 23)
    tables = (
        -np.log(uniform[0] * uniform[1]),
        uniform[2],
        -np.log(uniform[3]),
        -np.log(uniform[4]),
    )
    return tuple(table.astype(np.float32) for table in tables)


def _compute_keys_and_levels(
    terms: np.ndarray, log_weights: np.ndarray, tables: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampling key and level for each weighted term and sample. A text samples its minimum-key term.

    Each table is indexed by a separate bit range of the term hash. Two exponential variates sum to a Gamma(2, 1).
    """
    row_indices = (
        terms >> np.uint64(_TABLE_BITS * i) & np.uint64((1 << _TABLE_BITS) - 1)
        for i in range(4)
    )
    step, shift, exp_a, exp_b = (
        table.take(indices.astype(np.intp), axis=0)
        for table, indices in zip(tables, row_indices)
    )
    levels = np.floor(log_weights[:, None] / step + shift)
    return np.log(exp_a + exp_b) - step * (levels - shift + 1), levels
