"""An inverted index that uses block-max WAND to find all entries scoring at or above a threshold.

Posting lists are split into blocks of adjacent entries, and each block stores its maximum weight. Blocks whose maxima
sum to less than the threshold are skipped. In the remaining blocks, WAND advances the cursors to the pivot, the first
entry at which their upper bounds reach the threshold. See Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes" (2011), and Dimopoulos, Nepomnyachiy and Suel, "A Candidate Filtering Mechanism for Fast Top-k Query
Processing on Modern CPUs" (2013). Each step is vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from patronage.llm.arrays import (
    iter_bounded_slices,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    run_offsets,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_CELLS_PER_BATCH = 1 << 20
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-6


class BlockMaxIndex:
    """Index of (term, entry, weight) postings. An entry's score is the sum of its weights for the query's terms."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
        long_list_threshold: int = 256,
    ):
        # Term ids are assigned in descending order of frequency.
        self._vocabulary = pd.Series(terms).value_counts().index
        self._entry_count = int(entries.max()) + 1
        self._block_count = -(-self._entry_count // block_size)
        keys = self._vocabulary.get_indexer(terms) * self._entry_count + entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = entries[order]
        self._weights = weights[order]

        term_ids = self._keys // self._entry_count
        block_ids = self._entries // block_size
        self._block_offsets = run_offsets(term_ids, block_ids)
        term_ids = term_ids[self._block_offsets[:-1]]
        self._blocks = block_ids[self._block_offsets[:-1]]
        self._block_keys = pd.Index(term_ids * self._block_count + self._blocks)
        self._block_maxima = reduce_groups(
            np.maximum, self._weights, self._block_offsets
        )
        self._list_offsets = run_offsets(term_ids)
        self._list_blocks = np.diff(self._list_offsets)
        list_maxima = reduce_groups(np.maximum, self._block_maxima, self._list_offsets)
        self._long_list_maxima = list_maxima * (self._list_blocks > long_list_threshold)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Given (query id, term id) pairs, yield batches of all (query, entry, score) hits at or above the threshold."""
        pairs = np.sort((query_ids << 32 | term_ids)[term_ids >= 0])
        pairs = pairs[run_offsets(pairs)[:-1]]
        term_ids = pairs & 0xFFFFFFFF
        offsets = run_offsets(pairs >> 32)
        unique_query_ids = pairs[offsets[:-1]] >> 32
        query_sizes = np.diff(offsets)
        cell_counts = (
            reduce_groups(np.add, self._list_blocks[term_ids], offsets)
            + self._block_count
        )
        for batch in iter_bounded_slices(cell_counts, _CELLS_PER_BATCH):
            batch_term_ids = term_ids[offsets[batch.start] : offsets[batch.stop]]
            query_indices, block_ids = self._live_blocks(
                batch_term_ids, query_sizes[batch], threshold
            )
            query_indices += batch.start
            for sub_batch in iter_bounded_slices(
                query_sizes[query_indices], _CELLS_PER_BATCH
            ):
                term_counts = query_sizes[query_indices[sub_batch]]
                search_term_ids = term_ids[
                    concat_ranges(offsets[query_indices[sub_batch]], term_counts)
                ]
                for search_ids, entries, scores in self._wand(
                    search_term_ids, term_counts, block_ids[sub_batch], threshold
                ):
                    yield unique_query_ids[
                        query_indices[sub_batch][search_ids]
                    ], entries, scores

    def _live_blocks(
        self, term_ids: np.ndarray, query_sizes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, block) pairs whose score upper bound reaches the threshold.

        Long posting lists use their list-level maxima instead of being scanned, as long as those maxima sum to at
        most half the threshold.
        """
        query_indices = sizes_to_group_ids(query_sizes)
        skipped_maxima = self._long_list_maxima[term_ids]
        skipped_maxima *= _grouped_cumsum(skipped_maxima, query_sizes) <= threshold / 2
        block_counts = self._list_blocks[term_ids] * (skipped_maxima == 0)
        scanned_blocks = concat_ranges(self._list_offsets[term_ids], block_counts)
        cell_indices = (
            np.repeat(query_indices * self._block_count, block_counts)
            + self._blocks[scanned_blocks]
        )
        bounds = np.bincount(
            cell_indices,
            self._block_maxima[scanned_blocks],
            len(query_sizes) * self._block_count,
        ).reshape(len(query_sizes), -1)
        return np.nonzero(
            bounds + np.bincount(query_indices, skipped_maxima)[:, None]
            >= threshold - _SCORE_TOLERANCE
        )

    def _wand(
        self,
        term_ids: np.ndarray,
        query_sizes: np.ndarray,
        block_ids: np.ndarray,
        threshold: float,
    ) -> Iterator[Hits]:
        """Run one WAND search per candidate block, with a cursor for each query term that occurs in the block."""
        block_indices = self._block_keys.get_indexer(
            term_ids * self._block_count + np.repeat(block_ids, query_sizes)
        )
        search_ids = sizes_to_group_ids(query_sizes)[block_indices >= 0]
        block_indices = block_indices[block_indices >= 0]
        cursors = self._block_offsets[block_indices]
        while len(search_ids):
            order = np.argsort(
                search_ids * self._entry_count + self._entries[cursors], kind="stable"
            )
            search_ids = search_ids[order]
            block_indices = block_indices[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            offsets = run_offsets(search_ids)
            group_starts = offsets[:-1]
            cursor_counts = np.diff(offsets)
            reaches_threshold = (
                _grouped_cumsum(self._block_maxima[block_indices], cursor_counts)
                >= threshold - _SCORE_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, entries, self._entry_count), group_starts
            )

            is_aligned = entries[group_starts] == pivots
            scores = np.add.reduceat(
                self._weights[cursors] * (entries == np.repeat(pivots, cursor_counts)),
                group_starts,
            )
            is_hit = is_aligned & (scores >= threshold)
            yield search_ids[group_starts][is_hit], pivots[is_hit], scores[is_hit]

            skip_distances = np.repeat(pivots + is_aligned, cursor_counts) - entries
            is_active = np.repeat(pivots < self._entry_count, cursor_counts)
            should_advance = is_active & (skip_distances > 0)
            cursors[should_advance] = np.searchsorted(
                self._keys,
                self._keys[cursors[should_advance]] + skip_distances[should_advance],
            )
            is_active &= cursors < self._block_offsets[block_indices + 1]
            search_ids = search_ids[is_active]
            block_indices = block_indices[is_active]
            cursors = cursors[is_active]


def _grouped_cumsum(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum within each group. Groups must be non-empty."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        (sums - values)[np.cumsum(group_sizes) - group_sizes], group_sizes
    )
