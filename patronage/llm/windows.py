"""Build compact min-hash windows and verify candidate passages for the rows of a single task.

In the Cartesian tree of a text's token hashes, a node's subtree is the widest span in which its token has the minimum
hash. All subsequences of that span containing the token have the same min-hash, so one *compact window* represents
all of them. Only about 2n/w windows contain a subsequence of w tokens. See Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

import numpy as np
import pandas as pd

from patronage.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_offsets,
)

# An odd multiplier and its inverse modulo 2^32, used to hash positions reversibly.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def build_cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return rows of left bounds, centres and exclusive right bounds for subtrees of at least ``width`` tokens.

    The trees of all texts are built together, level by level. Ties are broken by hashed position, which keeps the
    tree shallow for repetitive text.
    """
    position_hashes = np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    keys = np.append(
        hashes >> np.uint64(32) << np.uint64(32) | position_hashes, np.uint64(0)
    )
    # Order spans from right to left so that reduceat does not scan the gaps between them.
    spans = np.column_stack([offsets[:-1], offsets[1:]])[::-1]
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        centres = (
            np.minimum.reduceat(keys, spans.ravel())[::2].astype(np.uint32)
            * _HASH_MULTIPLIER_INVERSE
        ).astype(np.int64)
        lefts, rights = spans.T
        nodes.append(np.stack([lefts, centres, rights]))
        spans = np.column_stack([centres + 1, rights, lefts, centres]).reshape(-1, 2)
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each window's text index, min-hash, and the first and last start of its ``width``-token subsequences.

    Adjacent windows with the same min-hash are merged. Every start position belongs to exactly one window.
    """
    lefts, centres, rights = build_cartesian_tree_nodes(hashes, offsets, width)
    first_starts = np.maximum(lefts, centres - width + 1)
    last_starts = np.minimum(centres, rights - width)
    text_indices = np.searchsorted(offsets, centres, side="right") - 1
    min_hashes = hashes[centres]
    runs = run_offsets(text_indices, min_hashes)
    return (
        text_indices[runs[:-1]],
        min_hashes[runs[:-1]],
        first_starts[runs[:-1]],
        last_starts[runs[1:] - 1],
    )


def group_overlapping_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the offsets of each group of transitively overlapping intervals. Intervals must be sorted by start."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    return np.flatnonzero(is_boundary)


def find_shared_passages(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    width: int,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Return the pair index, start, end and similarity of each passage in ``left`` that is shared with ``right``.

    Each side is a (tokens, offsets) tuple with one span per pair. On both sides, passages are merged from runs of
    ``width`` tokens that start and end with a shared token and have enough shared tokens to reach the threshold.
    A pair's passages are kept if the Jaccard similarity of the two sides' passage token sets reaches the threshold.
    """
    token_codes = np.split(
        pd.factorize(np.concatenate([left[0], right[0]]))[0], [len(left[0])]
    )
    keys = [
        sizes_to_group_ids(np.diff(offsets)) << 32 | codes
        for codes, (_, offsets) in zip(token_codes, (left, right))
    ]
    left_starts, left_ends = _find_dense_runs(
        pd.Index(keys[0]).isin(keys[1]), left[1], width, threshold
    )
    right_starts, right_ends = _find_dense_runs(
        pd.Index(keys[1]).isin(keys[0]), right[1], width, threshold
    )

    left_keys = pd.unique(keys[0][concat_ranges(left_starts, left_ends - left_starts)])
    combined_keys = np.concatenate(
        [
            left_keys,
            pd.unique(keys[1][concat_ranges(right_starts, right_ends - right_starts)]),
        ]
    )
    pair_indices = keys[0][left_starts] >> 32
    total_sizes = np.bincount(combined_keys >> 32)[pair_indices]
    union_sizes = np.bincount(pd.unique(combined_keys) >> 32)[pair_indices]
    similarity = (total_sizes - union_sizes) / union_sizes
    return tuple(
        values[similarity >= threshold]
        for values in (pair_indices, left_starts, left_ends, similarity)
    )


def find_dense_run_starts(
    is_shared: np.ndarray, offsets: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return the starts of ``width``-token runs with shared tokens at both ends and enough overlap for the threshold."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    starts = starts[is_shared[starts] & is_shared[starts + width - 1]]
    prefix_sums = sizes_to_offsets(is_shared)
    overlaps = prefix_sums[starts + width] - prefix_sums[starts]
    return starts[overlaps / (2 * width - overlaps) >= threshold]


def _find_dense_runs(
    is_shared: np.ndarray, offsets: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_dense_run_starts(is_shared, offsets, width, threshold)
    group_offsets = group_overlapping_intervals(starts, starts + width)
    return starts[group_offsets[:-1]], starts[group_offsets[1:] - 1] + width
