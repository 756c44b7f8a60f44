"""Search all earlier text segments in a group for the sources of duplicate passages, within a single task.

A source for a window of shingles contains the window's first and last shingle and is missing only a few of the others.
It therefore appears in the posting list of either endpoint, and in the combined posting lists of the window's few
rarest shingles. The shortest of these candidate lists is scanned from the earliest segment onwards, until the window
is removed or the list is exhausted.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from patronage.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from patronage.llm.windows import find_dense_run_starts, find_shared_passages

_CELLS_PER_BATCH = 1 << 18


class PassageSearch:
    """Inverted index over text segments of ``sizes`` shingles each, which must be sorted by group and id.

    A segment can only be a source for segments with the same group and a larger id.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        groups: np.ndarray,
        ids: np.ndarray,
        width: int,
        threshold: float,
    ):
        self._width, self._threshold = width, threshold
        self._sizes = sizes
        self._offsets = sizes_to_offsets(sizes)
        self._owners = sizes_to_group_ids(sizes)
        self._keys = pd.factorize(
            shingles + mix64(groups.astype(np.uint64))[self._owners]
        )[0]

        packed_entries = np.sort(self._keys << 32 | np.arange(len(shingles)))
        keys = packed_entries >> 32
        order = packed_entries & 0xFFFFFFFF
        posting_offsets = run_offsets(keys, self._owners[order])
        keys = keys[posting_offsets[:-1]]
        self._holders = self._owners[order[posting_offsets[:-1]]]
        self._lists, same_id_offsets = run_offsets(keys), run_offsets(
            keys, ids[self._holders]
        )
        # For each position, the number of segments with a smaller id that contain the same shingle.
        self._earlier = np.empty(len(shingles), np.int64)
        self._earlier[order] = np.repeat(
            np.repeat(same_id_offsets[:-1], np.diff(same_id_offsets))
            - self._lists[keys],
            np.diff(posting_offsets),
        )

    def passages(
        self, retained_mask: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (segment, source, first word, last word, similarity) for passages with retained words."""
        word_shifts, retained_mask = (
            sizes_to_offsets(word_counts - self._sizes),
            retained_mask.copy(),
        )

        def to_word_ranges(
            range_starts: np.ndarray, range_ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                range_starts + word_shifts[self._owners[range_starts]],
                range_ends + word_shifts[self._owners[range_starts] + 1],
            )

        def has_retained_words(window_starts: np.ndarray) -> np.ndarray:
            prefix_sums, (range_starts, range_ends) = sizes_to_offsets(
                retained_mask
            ), to_word_ranges(window_starts, window_starts + self._width)
            return prefix_sums[range_ends] > prefix_sums[range_starts]

        window_starts = find_dense_run_starts(
            self._earlier > 0, self._offsets, self._width, self._threshold
        )
        window_starts = window_starts[has_retained_words(window_starts)]
        probes = self._probes(window_starts)
        num_scanned = 0
        while len(window_starts):
            pending_mask = np.zeros(len(self._keys), bool)
            pending_mask[window_starts] = True
            for queries, candidates in self._pairs(np.unique(probes), num_scanned):
                for sources, range_starts, range_ends, similarity in self._verified(
                    queries, candidates, pending_mask
                ):
                    segments, (range_starts, range_ends) = self._owners[
                        range_starts
                    ], to_word_ranges(range_starts, range_ends)
                    retained_mask[
                        concat_ranges(range_starts, range_ends - range_starts)
                    ] = False
                    yield segments, sources, range_starts, range_ends - 1, similarity
            num_scanned = 2 * num_scanned + 1
            is_pending = has_retained_words(window_starts) & (
                self._earlier[probes].max(axis=1) > num_scanned
            )
            window_starts, probes = window_starts[is_pending], probes[is_pending]

    def _probes(self, window_starts: np.ndarray) -> np.ndarray:
        """Return a row of probe positions per window, such that every source contains at least one probed shingle."""
        window_offsets = np.arange(self._width)
        num_probes = np.count_nonzero(
            (self._width - window_offsets) / (self._width + window_offsets)
            >= self._threshold
        )
        probes = np.empty((len(window_starts), num_probes), np.int32)
        for batch in iter_bounded_slices(
            np.full(len(window_starts), self._width), _CELLS_PER_BATCH
        ):
            posting_counts = self._earlier[window_starts[batch, None] + window_offsets]
            rarest = np.sort(posting_counts << 32 | window_offsets, axis=1)[
                :, :num_probes
            ]
            rarer_endpoint = np.where(
                posting_counts[:, :1] <= posting_counts[:, -1:], 0, self._width - 1
            )
            use_endpoint = np.minimum(
                posting_counts[:, :1], posting_counts[:, -1:]
            ) <= (rarest >> 32).sum(axis=1, keepdims=True)
            probes[batch] = window_starts[batch, None] + np.where(
                use_endpoint, rarer_endpoint, rarest & 0xFFFFFFFF
            )
        return probes

    def _pairs(
        self, positions: np.ndarray, num_scanned: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each position's segment with the next ``num_scanned + 1`` earlier postings of its shingle."""
        counts = (self._earlier[positions] - num_scanned).clip(0, num_scanned + 1)
        for batch in iter_bounded_slices(counts, _CELLS_PER_BATCH):
            postings = self._holders[
                concat_ranges(
                    self._lists[self._keys[positions[batch]]] + num_scanned,
                    counts[batch],
                )
            ]
            pairs = np.unique(
                np.repeat(self._owners[positions[batch]], counts[batch]) << 32
                | postings
            )
            queries = pairs >> 32
            candidates = pairs & 0xFFFFFFFF
            for pair_batch in iter_bounded_slices(
                self._sizes[queries] + self._sizes[candidates], _CELLS_PER_BATCH
            ):
                yield queries[pair_batch], candidates[pair_batch]

    def _verified(
        self, queries: np.ndarray, candidates: np.ndarray, pending_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (source, start shingle, end shingle, similarity) for passages in pairs that may share a pending window."""
        query_positions, candidate_positions = (
            concat_ranges(self._offsets[side], self._sizes[side])
            for side in (queries, candidates)
        )
        pair_ids = sizes_to_group_ids(self._sizes[queries])
        candidate_pair_ids = sizes_to_group_ids(self._sizes[candidates])
        is_shared = pd.Index(pair_ids << 32 | self._keys[query_positions]).isin(
            candidate_pair_ids << 32 | self._keys[candidate_positions]
        )
        window_starts = find_dense_run_starts(
            is_shared,
            sizes_to_offsets(self._sizes[queries]),
            self._width,
            self._threshold,
        )
        window_starts = window_starts[pending_mask[query_positions[window_starts]]]
        pair_ids = pair_ids[window_starts]
        window_starts = query_positions[window_starts]
        unmatched = np.ones(len(queries), bool)

        likely_pairs = np.unique(pair_ids)
        for match_indices, *passages in self._compared(
            self._offsets[queries[likely_pairs]],
            self._sizes[queries[likely_pairs]],
            candidates[likely_pairs],
        ):
            unmatched[likely_pairs[match_indices]] = False
            yield candidates[likely_pairs[match_indices]], *passages

        # Retry unmatched pairs per window: individual windows can meet the threshold even if the merged passage does not.
        window_starts = window_starts[unmatched[pair_ids]]
        sources = candidates[pair_ids[unmatched[pair_ids]]]
        for match_indices, *passages in self._compared(
            window_starts, np.full(len(window_starts), self._width), sources
        ):
            yield sources[match_indices], *passages

    def _compared(
        self, starts: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run :func:`find_shared_passages` in batches, comparing shingle ranges with whole candidate segments."""
        for batch in iter_bounded_slices(
            sizes + self._sizes[candidates], _CELLS_PER_BATCH
        ):
            positions = concat_ranges(starts[batch], sizes[batch])
            candidate_sizes = self._sizes[candidates[batch]]
            query_shingles = self._keys[positions], sizes_to_offsets(sizes[batch])
            candidate_shingles = self._keys[
                concat_ranges(self._offsets[candidates[batch]], candidate_sizes)
            ], sizes_to_offsets(candidate_sizes)
            pair_ids, passage_starts, passage_ends, similarity = find_shared_passages(
                query_shingles, candidate_shingles, self._width, self._threshold
            )
            yield batch.start + pair_ids, positions[passage_starts], positions[
                passage_ends - 1
            ] + 1, similarity
